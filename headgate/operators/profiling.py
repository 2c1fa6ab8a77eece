"""Column profiling and content fingerprints for tables of any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from headgate.functions.fingerprints import comparable, content_hash
from headgate.functions.ratios import rate
from headgate.functions.timestamps import as_utc, format_with_micros
from headgate.operators.frames import union_all
from headgate.operators.sketches import group_by_merge_group, distinct_sketch


def summarize_columns(table: DataFrame) -> DataFrame:
    """Profile each column: data type, row and null counts, exact distinct count, and min and max as strings.

    Each column is aggregated separately. With a columnar format this still reads every byte only once, and it avoids
    the per-column row expansion caused by multiple distinct counts in a single aggregation.
    """
    return union_all(_summarize_column(table, field) for field in table.schema)


def estimate_columns(table: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts per column in one pass, without shuffling the input rows."""
    partial_aggs, summaries = [], []
    for index, field in enumerate(table.schema):
        value = comparable(field)
        partial_aggs += [
            F.count_if(value.isNull()).alias(f"nulls_{index}"),
            distinct_sketch(value).alias(f"seen_{index}"),
        ]
        summaries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(f"nulls_{index}"), F.lit(0)).alias("null_count"),
                F.hll_sketch_estimate(F.hll_union_agg(f"seen_{index}")).alias(
                    "distinct_estimate"
                ),
            )
        )
    group_stats = group_by_merge_group(table).agg(
        F.count("*").alias("rows"), *partial_aggs
    )
    return group_stats.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )


def fingerprint(table: DataFrame) -> DataFrame:
    """Return one row with the row count and a content hash that changes if and only if the rows change."""
    return table.agg(
        F.count("*").alias("row_count"),
        content_hash(table.schema).alias("data_version"),
    )


def _summarize_column(table: DataFrame, field: StructField) -> DataFrame:
    value, frequency = F.col("value"), F.col("count")
    row_count = F.coalesce(F.sum(frequency), F.lit(0))
    null_count = F.coalesce(F.sum(F.when(value.isNull(), frequency)), F.lit(0))
    return (
        table.groupBy(comparable(field).alias("value"))
        .count()
        .agg(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            rate(null_count, row_count).alias("null_rate"),
            F.count(value).alias("distinct_count"),
            _as_text(F.min(value), field.dataType).alias("min_value"),
            _as_text(F.max(value), field.dataType).alias("max_value"),
        )
    )


def _as_text(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampNTZType():
            return format_with_micros(value)
        case TimestampType():
            return format_with_micros(as_utc(value))
        case BinaryType():
            return F.hex(value)
        case _:
            return value.cast("string")
