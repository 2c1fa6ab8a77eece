"""Ingestion of customer files from upstream systems."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.operators.frames import union_all, value_range_filter
from headgate.operators.hours import landing_hour
from headgate.operators.landings import json_fields_by_source
from headgate.sources.feeds import LOADED, parse_feed_lines, read_feed_files
from headgate.sources.schemas import CUSTOMER_COLUMNS
from headgate.sources.tables import LANDED_CUSTOMERS, read_since, read_table
from headgate.storage.scratch import cached
from headgate.storage.warehouse import Warehouse

LINE_QUARANTINE_TABLE = "customer_lines_quarantine"

# Composite key that identifies a line across runs. A file redelivered later under the same name is treated as new.
_LINE_METADATA_COLUMNS = (
    "line_id",
    "source_system",
    "file_name",
    "landed_at",
    "line_no",
)


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append each new line to `customers_landed` or `customer_lines_quarantine`, and return the union of both.

    Lines already in either table are skipped, so an interrupted run can be retried without a separate checkpoint.
    """
    landed = warehouse.table(LANDED_CUSTOMERS, partition_by="landing_hour")
    quarantine = warehouse.table(LINE_QUARANTINE_TABLE)

    pending = lines.select("*", landing_hour())
    if landed.exists() or quarantine.exists():
        hour_filter = value_range_filter(pending, "landing_hour")
        pending = quarantine.missing(
            landed.missing(pending, _LINE_METADATA_COLUMNS, hour_filter),
            _LINE_METADATA_COLUMNS,
            hour_filter,
        )

    with cached(parse_feed_lines(pending)) as parsed:
        is_loaded = F.col("outcome") == LOADED
        metadata_columns = (*_LINE_METADATA_COLUMNS, "landing_hour")
        staged_valid = landed.stage(
            parsed.filter(is_loaded).select(*metadata_columns, *CUSTOMER_COLUMNS)
        )
        staged_invalid = quarantine.stage(
            parsed.filter(~is_loaded)
            .select(*metadata_columns, "line_text", F.col("outcome").alias("reason"))
            .hint("rebalance")
        )
    landed.append(staged_valid)
    quarantine.append(staged_invalid)
    warehouse.log.report(
        "land_customers",
        loaded=staged_valid.rows.count(),
        quarantined=staged_invalid.rows.count(),
    )

    outcome = F.coalesce("reason", F.lit(LOADED)).alias("outcome")
    all_lines = union_all([landed.read(), quarantine.read()])
    return all_lines.select(
        "line_id", "source_system", "landed_at", outcome, *CUSTOMER_COLUMNS
    )


def customer_file_ingest(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    feed_folder: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load CSV and JSON customer files into a typed table partitioned by landing hour, quarantining malformed lines.

    Reads the files under `feed_folder` if it is set, otherwise the `customer_feed_lines` table. If `since` is set,
    files that landed earlier are skipped; run windows may overlap. Returns every line ingested so far with its
    outcome and, if it loaded successfully, its parsed values.
    """
    if feed_folder:
        lines = read_feed_files(spark, feed_folder, since)
    else:
        lines = read_since(spark, source, "customer_feed_lines", "landed_at", since)
    return ingest_lines(warehouse or Warehouse.scratch(spark), lines)


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """List the fields and types observed in each JSON source, with when each was first and last seen.

    Ingestion silently reads a renamed or retyped field as null; this report exposes that schema drift.
    """
    return json_fields_by_source(read_table(spark, source, "customer_feed_lines"))
