"""Estimates from mergeable sketches: every row is read once, and only summaries of bounded size are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from headgate.operators.events import filter_attributable_events, event_date

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# Values tracked per frequent-items sketch; the count error is at most 0.09% of the row count.
MAX_TRACKED_VALUES = 3_000
# Each scan task produces its own sketches, too many for one task to merge, so they are pre-merged in this many groups.
MERGE_GROUPS = 256


def group_by_merge_group(df: DataFrame) -> GroupedData:
    """Group rows for the first stage of a two-stage sketch aggregation over a whole table."""
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    The values are hashed first because the sketch supports few data types and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a sketch of distinct users for each event date."""
    return (
        filter_attributable_events(events)
        .groupBy(event_date())
        .agg(
            F.count("*").alias("event_count"),
            distinct_sketch(F.col("user_id")).alias("users"),
        )
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct users over rolling calendar-day windows ending on each date in `daily_user_sketches`."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("users")))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            F.max(F.when(age == 0, F.col("event_count"))).alias("event_count"),
            *estimates,
        )
        .filter(F.col("event_count").isNotNull())
    )


def estimate_quantiles(
    features: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles across users for each of the given count columns.

    Uses an exact histogram, which stays small: counts that sum to n have at most sqrt(2n) distinct values.
    """
    feature_window = Window.partitionBy("feature")
    cumulative_count = F.sum("count").over(feature_window.orderBy("value"))
    return (
        features.unpivot([], list(columns), "feature", "value")
        .groupBy("feature", "value")
        .count()
        .withColumns(
            {"reached": cumulative_count, "users": F.sum("count").over(feature_window)}
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("reached") >= F.col("percentile") * F.col("users"))
        .groupBy("feature", "percentile", "users")
        .agg(F.min("value").alias("estimate"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's heavy hitters: all values above `min_share` of its non-null rows, and none below half that.

    Top-k counts are computed per merge group and then summed, so the window runs only over the top-k entries.
    """
    max_tracked = F.lit(max(MAX_TRACKED_VALUES, int(30 / min_share)))
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("rows"),
            F.call_function(
                "approx_top_k", F.col(name).cast("string"), max_tracked, max_tracked
            ).alias("top"),
        )
        for name in columns
    ]
    # Count each group's rows exactly once, including groups whose top-k list is empty.
    group_row_count = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("rows"))
    return (
        group_by_merge_group(df)
        .agg(F.array(*summaries).alias("columns"))
        .select(F.inline("columns"))
        .select(
            "column_name", "rows", F.posexplode_outer("top").alias("place", "entry")
        )
        .groupBy("column_name", F.col("entry.item").alias("key_value"))
        .agg(
            F.sum("entry.count").alias("count_estimate"),
            F.sum(group_row_count).alias("counted_rows"),
        )
        .withColumn(
            "counted_rows",
            F.sum("counted_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("count_estimate") > 0.75 * min_share * F.col("counted_rows"))
        )
    )
