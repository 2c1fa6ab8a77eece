"""Helpers for creating, unioning and range-partitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from literals, so reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [F.struct(*[F.lit(value) for value in row]).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*records).cast(f"array<{schema.simpleString()}>"))
    )


def value_range_filter(df: DataFrame, col_name: str) -> Column:
    """Return a filter on the min/max range of `col_name` in `df`, suitable for Parquet predicate pushdown."""
    data_type = df.schema[col_name].dataType
    low, high = df.agg(
        F.min(col_name).cast("string"), F.max(col_name).cast("string")
    ).first()
    return F.col(col_name).between(
        F.lit(low).cast(data_type), F.lit(high).cast(data_type)
    )


def range_partition_filters(
    df: DataFrame, col_name: str, num_partitions: int
) -> list[Column]:
    """Return filters that split `df` into up to `num_partitions` ordered, similarly sized ranges of `col_name`.

    Every row matches exactly one filter. Equal values share a partition, and nulls go to the first partition.
    """
    if num_partitions < 2:
        return [F.lit(True)]
    column = F.col(col_name)
    data_type = df.schema[col_name].dataType
    quantiles = F.percentile_approx(
        column, [index / num_partitions for index in range(1, num_partitions)], 100
    )
    quantile_values = df.agg(quantiles.cast("array<string>")).first()[0]
    if quantile_values is None:
        return [F.lit(True)]
    bounds = [F.lit(bound).cast(data_type) for bound in dict.fromkeys(quantile_values)]
    interior_filters = [
        (column > low) & (column <= high) for low, high in pairwise(bounds)
    ]
    return [
        column.isNull() | (column <= bounds[0]),
        *interior_filters,
        column > bounds[-1],
    ]
