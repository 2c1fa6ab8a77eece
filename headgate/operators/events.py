"""Profiling, validation and deduplication of clickstream events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.fingerprints import content_hash
from headgate.functions.timestamps import DAY, HOUR, MINUTE, SECOND, elapsed
from headgate.operators.keys import skew_safe_join, min_row_per_key, nulls_last
from headgate.operators.quality import QualityGate
from headgate.sources.schemas import EVENT_COLUMNS, EVENT_TYPES
from headgate.storage.scratch import materialize

# Inclusive upper bound of each arrival delay bucket.
DELAY_BUCKETS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Offsets are merged in blocks that grow by this many bits per level, so no window partition exceeds 65,536 rows.
_OFFSET_BLOCK_BITS = 16


def event_date() -> Column:
    return F.col("event_timestamp").cast("date").alias("event_date")


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `user_id` and `event_timestamp`."""
    return events.filter(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )


def profile_events(events: DataFrame) -> DataFrame:
    """Return one row with counts of events, distinct users and distinct event types."""
    return events.agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("event_type").alias("event_types"),
    )


def count_by_type(events: DataFrame) -> DataFrame:
    """Count events per type, sorted by descending count."""
    return (
        events.groupBy("event_type")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), "event_type")
    )


def detect_type_share_shifts(
    events: DataFrame, baseline_days: int, max_shift: float
) -> DataFrame:
    """Compare each event type's daily share with its share over the preceding `baseline_days` days.

    Daily counts are exploded to every date whose baseline includes them, so a type that disappears still gets a row.
    """
    daily_counts = (
        events.filter(F.col("event_timestamp").isNotNull())
        .groupBy(event_date(), "event_type")
        .count()
    )
    day_offset, count = F.col("age"), F.col("count")
    type_counts = materialize(
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("event_date", day_offset).alias("event_date"), "event_type")
        .agg(
            F.sum(F.when(day_offset == 0, count).otherwise(0)).alias("event_count"),
            F.sum(F.when(day_offset > 0, count).otherwise(0)).alias("baseline_count"),
        )
    )
    daily_totals = type_counts.groupBy("event_date").agg(
        F.sum("event_count").alias("day_total"),
        F.sum("baseline_count").alias("baseline_total"),
    )
    shift = F.col("share") - F.col("baseline_share")
    verdict = (
        F.when(shift.isNull(), "no_baseline")
        .when(shift > max_shift, "rose")
        .when(shift < -max_shift, "fell")
    )
    return (
        skew_safe_join(
            type_counts, daily_totals.filter(F.col("day_total") > 0), ["event_date"]
        )
        .select(
            "event_date",
            "event_type",
            "event_count",
            F.try_divide("event_count", "day_total").alias("share"),
            F.try_divide("baseline_count", "baseline_total").alias("baseline_share"),
        )
        .withColumn("verdict", verdict.otherwise("normal"))
    )


def deduplicate_by_event_id(events: DataFrame) -> DataFrame:
    """Keep the first row per non-null `event_id`, ordered by arrival time (if available) and then by content."""
    arrival_cols = ["arrived_at"] if "arrived_at" in events.columns else []
    order_by = [
        *arrival_cols,
        *nulls_last("event_timestamp", "user_id", "event_type", "page_url"),
    ]
    return min_row_per_key(
        events.filter(F.col("event_id").isNotNull()), ["event_id"], order_by
    )


def validate_days(events: DataFrame, quality_gate: QualityGate) -> DataFrame:
    """Apply the quality gate to each date's row and null user counts, and count duplicate ids and unknown types."""
    counts = events.groupBy(event_date()).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("user_id").isNull()).alias("null_users"),
        (F.count("event_id") - F.count_distinct("event_id")).alias("repeated_ids"),
        (F.count("*") - F.count_if(F.col("event_type").isin(*EVENT_TYPES))).alias(
            "unknown_types"
        ),
    )
    return quality_gate.judge(counts, nulls="null_users").select(
        "event_date",
        "row_count",
        "null_users",
        "null_rate",
        "repeated_ids",
        "unknown_types",
        "validation",
    )


def summarize_arrival_delays(events: DataFrame) -> DataFrame:
    """Count events and distinct event dates per arrival date and delay bucket."""
    event_time = F.col("event_timestamp")
    arrival_time = F.col("arrived_at")
    delay = F.col("delay_seconds")
    bucket = F.when(delay.isNull(), "unknown").when(delay < 0, "early")
    for name, max_delay in DELAY_BUCKETS.items():
        bucket = bucket.when(delay <= max_delay.total_seconds(), name)
    counts = (
        events.withColumn("delay_seconds", elapsed(event_time, arrival_time, SECOND))
        .groupBy(
            arrival_time.cast("date").alias("arrival_date"),
            bucket.otherwise("older").alias("band"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(event_time.cast("date")).alias("event_dates"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    share = F.col("event_count") / F.sum("event_count").over(
        Window.partitionBy("arrival_date")
    )
    return counts.select(
        "arrival_date",
        "band",
        "event_count",
        share.alias("share"),
        "event_dates",
        "max_delay_seconds",
    )


def offset_coverage(records: DataFrame) -> DataFrame:
    """Count each shard's distinct records, duplicate reads and gaps between its first and last offset.

    To avoid sorting a whole shard in one task, offsets are merged hierarchically: first into ranges within small
    blocks, then within progressively larger blocks until one range per shard remains.
    """
    ranges = records.groupBy(
        "shard_id", F.col("shard_offset").alias("first_offset")
    ).agg(
        F.lit(1).alias("records"),
        (F.count("*") - 1).alias("rereads"),
        F.max("shard_offset").alias("last_offset"),
        *[
            F.lit(0).alias(name)
            for name in ("holes", "missing_offsets", "longest_hole")
        ],
        F.max("arrived_at").alias("last_arrived"),
    )
    for bits in range(_OFFSET_BLOCK_BITS, 64, _OFFSET_BLOCK_BITS):
        ranges = _merge_ranges(
            ranges.withColumn("block", F.shiftright("first_offset", bits)),
            "shard_id",
            "block",
        )
    return _merge_ranges(ranges, "shard_id")


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    gap_size = F.col("hole_before")
    return (
        ranges.withColumn(
            "hole_before",
            F.coalesce(F.col("first_offset") - previous_end - 1, F.lit(0)),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("records"),
            F.sum("rereads").alias("rereads"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("holes") + F.count_if(gap_size > 0)).alias("holes"),
            F.sum(F.col("missing_offsets") + gap_size).alias("missing_offsets"),
            F.max(F.greatest("longest_hole", gap_size)).alias("longest_hole"),
            F.max("last_arrived").alias("last_arrived"),
        )
    )


def content_versions_by_date(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the count and content hash of each date's distinct events, before and after adding `incoming`."""
    existing = existing.select(*EVENT_COLUMNS)
    incoming = incoming.select(*EVENT_COLUMNS)
    is_existing = F.col("known")
    return (
        existing.withColumn("known", F.lit(True))
        .unionByName(incoming.withColumn("known", F.lit(False)))
        .groupBy(*EVENT_COLUMNS)
        .agg(F.bool_or(is_existing).alias("known"))
        .groupBy(event_date())
        .agg(
            F.count_if(is_existing).alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.when(
                F.bool_or(is_existing), content_hash(existing.schema, is_existing)
            ).alias("version_before"),
            content_hash(existing.schema).alias("version_after"),
        )
    )
