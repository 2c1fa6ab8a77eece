"""Deduplication, daily validation and change detection for the event table."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import timestamp_ntz_literal
from headgate.operators.events import (
    content_versions_by_date,
    event_date,
    deduplicate_by_event_id,
    validate_days,
)
from headgate.operators.keys import skew_safe_join
from headgate.operators.quality import MAX_NULL_RATE, MIN_ROWS, QualityGate
from headgate.sources.schemas import EVENT_COLUMNS
from headgate.sources.tables import read_since, read_table
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse

DAILY_VALIDATION_TABLE = "clickstream_day_verdicts"


class DeduplicatedEventTable:
    """An event table partitioned by event date, with one row per event id.

    Rows with a null id cannot be distinguished from their redeliveries. They go to a quarantine table that stores
    each distinct row once with its occurrence count, so merges are idempotent for the quarantine table too.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "clickstream_merged", partition_by="event_date", bucket_by=["event_id"]
        )
        self._without_id = warehouse.table(
            "clickstream_without_id", key=[*EVENT_COLUMNS, "arrived_at"]
        )

    def start(self, raw_events: DataFrame) -> None:
        """Initialize the table from the raw events if it does not exist yet."""
        if not self.table.exists():
            self._quarantine(
                raw_events.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz"))
            )
            self.table.append(
                _to_storage_schema(deduplicate_by_event_id(raw_events), "raw")
            )

    def merge(self, arrivals: DataFrame, load: Load | None = None) -> None:
        """Insert arrivals with a new event id, without rewriting existing files.

        A redelivered event may have a different timestamp, so ids are looked up across all date partitions. Only
        the id column is read, and bucketing avoids shuffling the stored ids.
        """
        self._quarantine(arrivals)
        new_events = self.table.missing(deduplicate_by_event_id(arrivals), ["event_id"])
        self.table.append(_to_storage_schema(new_events, "arrival"), load)

    def read(self) -> DataFrame:
        return self.table.read()

    def _quarantine(self, events: DataFrame) -> None:
        null_id_events = events.filter(F.col("event_id").isNull())
        self._without_id.upsert(
            null_id_events.groupBy(*EVENT_COLUMNS, "arrived_at").agg(
                F.count("*").alias("copies")
            )
        )


def clickstream_merge(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Merge new, late and redelivered events into the event table. Existing events are never overwritten.

    If `since` is set, events that arrived earlier are assumed to be merged already; run windows may overlap.
    """
    event_table = DeduplicatedEventTable(warehouse or Warehouse.scratch(spark))
    event_table.start(read_table(spark, source, "clickstream_raw"))
    event_table.merge(
        read_since(spark, source, "clickstream_arrivals", "arrived_at", since)
    )
    return event_table.read()


def clickstream_daily_validation(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    since: date | None = None,
) -> DataFrame:
    """Validate the row count and user id null rate of each event date, and write one result per date.

    If `since` is set, only dates on or after it and events with a null timestamp are revalidated.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    events = read_table(spark, source, "clickstream_raw")
    event_time = F.col("event_timestamp")
    if since:
        events = events.filter(
            event_time.isNull()
            | (event_time >= timestamp_ntz_literal(datetime.combine(since, time())))
        )
    results = validate_days(events, QualityGate(min_rows, max_null_rate))
    if since and warehouse.table(DAILY_VALIDATION_TABLE).exists():
        results = results.unionByName(
            warehouse.read(DAILY_VALIDATION_TABLE).filter(F.col("event_date") < since)
        )
    return warehouse.publish(DAILY_VALIDATION_TABLE, results)


def event_date_versions(
    spark: SparkSession, source: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute a content version per event date and flag the dates that changed, so that only those are rebuilt.

    The "after" columns cover the distinct events in the raw table and the arrivals. The "before" columns come from
    the previous run, or from the raw table alone on the first run. Exact duplicates do not change the version.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    version_table = warehouse.table("event_date_versions")
    versions = content_versions_by_date(
        *(
            read_table(spark, source, name)
            for name in ("clickstream_raw", "clickstream_arrivals")
        )
    )
    if version_table.exists():
        previous = version_table.read().selectExpr(
            "event_date", "rows_after AS rows_before", "version_after AS version_before"
        )
        versions = skew_safe_join(
            versions.drop("rows_before", "version_before"),
            previous,
            ["event_date"],
            "left",
        ).fillna(0)
    changed = ~F.col("version_after").eqNullSafe(F.col("version_before"))
    version_table.replace(
        versions.select(
            "event_date",
            "rows_before",
            "rows_after",
            changed.alias("changed"),
            "version_before",
            "version_after",
        )
    )
    return version_table.read()


def _to_storage_schema(events: DataFrame, origin: str) -> DataFrame:
    return events.select(*EVENT_COLUMNS, event_date(), F.lit(origin).alias("origin"))
