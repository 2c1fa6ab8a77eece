"""Jobs that profile and fingerprint any table by name."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.operators.frames import union_all
from headgate.operators.profiling import (
    estimate_columns,
    fingerprint,
    summarize_columns,
)
from headgate.sources.tables import read_table
from headgate.storage.warehouse import Warehouse

RAW_TABLES = ("customers_raw", "clickstream_raw")


def table_summary(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Profile each column of the given tables: type, row count, null count, exact distinct count and range.

    Each table's name, row count and schema are recorded as run metadata.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    summary = warehouse.publish(
        "table_summaries", _profile_each_table(spark, source, tables, summarize_columns)
    )
    row_counts = dict(summary.select("table_name", "row_count").collect())
    for name in tables:
        schema = read_table(spark, source, name).schema.simpleString()
        warehouse.log.report(
            "summarize_table",
            source_table=name,
            row_count=row_counts[name],
            schema=schema,
        )
    return summary


def table_summary_approx(
    spark: SparkSession, source: str, *, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Profile very large tables in one pass each, with exact row and null counts and approximate distinct counts."""
    return _profile_each_table(spark, source, tables, estimate_columns)


def table_fingerprint(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Compute and record each table's data version, a content fingerprint that is independent of row order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    fingerprints = warehouse.publish(
        "table_fingerprints", _profile_each_table(spark, source, tables, fingerprint)
    )
    for row in fingerprints.collect():
        warehouse.log.report("fingerprint_table", **row.asDict())
    return fingerprints


def _profile_each_table(
    spark: SparkSession,
    source: str,
    tables: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, source, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
