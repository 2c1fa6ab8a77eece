"""Read-only audits of clickstream events and their source stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.operators.events import (
    summarize_arrival_delays,
    count_by_type,
    offset_coverage,
    profile_events,
    detect_type_share_shifts,
)
from headgate.operators.quality import find_duplicate_keys
from headgate.operators.sketches import find_frequent_values
from headgate.sources.tables import read_table


def raw_scan_count(
    spark: SparkSession, source: str, *, table: str = "clickstream_raw"
) -> DataFrame:
    """Count raw events without reading any columns, as a cheap check that a load arrived."""
    return read_table(spark, source, table).agg(F.count("*").alias("row_count"))


def clickstream_profile(
    spark: SparkSession, source: str, *, table: str = "clickstream_raw"
) -> DataFrame:
    """Profile an event load with its event count and exact distinct counts of users and event types."""
    return profile_events(read_table(spark, source, table))


def event_type_counts(
    spark: SparkSession, source: str, *, table: str = "clickstream_raw"
) -> DataFrame:
    """Count events per type, including unknown types, in descending order of count."""
    return count_by_type(read_table(spark, source, table))


def event_type_drift(
    spark: SparkSession, source: str, *, baseline_days: int = 7, max_shift: float = 0.1
) -> DataFrame:
    """Flag days on which an event type's share differs from its trailing baseline by more than `max_shift`.

    When a site release renames an event type, its feature silently drops to zero while row counts stay the same.
    """
    return detect_type_share_shifts(
        read_table(spark, source, "clickstream_raw"), baseline_days, max_shift
    )


def event_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate event ids. Duplicates inflate the features, and a merge keeps only one row when they conflict."""
    return find_duplicate_keys(read_table(spark, source, "clickstream_raw"), "event_id")


def late_event_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure event arrival delays, to help choose streaming watermarks and refresh lookback windows."""
    return summarize_arrival_delays(read_table(spark, source, "clickstream_arrivals"))


def stream_offset_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check per shard whether the consumer skipped offsets or read records twice."""
    return offset_coverage(read_table(spark, source, "stream_records"))


def heavy_keys_approx(
    spark: SparkSession,
    source: str,
    *,
    columns: Sequence[str] = ("user_id", "page_url"),
    min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among users and pages, such as a shared kiosk that skews the features."""
    return find_frequent_values(
        read_table(spark, source, "clickstream_raw"), columns, min_share
    )
