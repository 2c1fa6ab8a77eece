"""Readiness checks, change detection and drift monitoring for feature tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.text import join_matching_names
from headgate.functions.timestamps import timestamp_ntz_literal
from headgate.operators.events import filter_attributable_events
from headgate.operators.features import COUNT_FEATURES, FEATURES, build_features
from headgate.operators.frames import literal_frame, union_all
from headgate.operators.keys import skew_safe_join

# Inclusive lower bounds of the bins used to compare count feature distributions.
DRIFT_BINS = (0, 1, 2, 4, 8, 16, 32, 64)


def evaluate_feature_readiness(
    features: DataFrame, events: DataFrame, max_lag: timedelta
) -> DataFrame:
    """Return one row indicating whether `features` is fresh and covers every user and row in `events`."""
    event_rows = events.select(
        "user_id",
        F.lit(1).alias("uncounted"),
        F.col("event_timestamp").alias("raw_max"),
    )
    feature_rows = features.select(
        "user_id",
        (-F.col("total_events")).alias("uncounted"),
        F.col("last_seen").alias("feature_max"),
        F.lit(True).alias("has_row"),
    )
    max_timestamps = [F.max(name).alias(name) for name in ("raw_max", "feature_max")]
    is_fresh = F.coalesce(
        F.col("feature_max") + F.lit(max_lag) >= F.col("raw_max"),
        F.col("raw_max").isNull(),
    )
    return (
        union_all([event_rows, feature_rows])
        .groupBy("user_id")
        .agg(
            *max_timestamps,
            F.sum("uncounted").alias("uncounted"),
            F.count("has_row").alias("feature_rows"),
        )
        .agg(
            *max_timestamps,
            F.count_if(F.col("feature_rows") == 0).alias("missing_users"),
            F.coalesce(F.sum("uncounted"), F.lit(0)).alias("event_gap"),
        )
        .withColumns(
            {
                "fresh": is_fresh,
                "complete": (F.col("missing_users") == 0) & (F.col("event_gap") == 0),
            }
        )
        .withColumn("ready", F.col("fresh") & F.col("complete"))
    )


def get_changed_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows of `new_df` inserted or updated relative to `old_df`, with details of each change."""
    before = F.col("before")
    change_flags = {name: ~F.col(name).eqNullSafe(before[name]) for name in FEATURES}
    return (
        skew_safe_join(
            new_df,
            old_df.select("user_id", F.struct(*FEATURES).alias("before")),
            ["user_id"],
            "left",
        )
        .filter(~before.eqNullSafe(F.struct(*FEATURES)))
        .select(
            "user_id",
            F.when(before.isNull(), "inserted").otherwise("updated").alias("action"),
            F.when(before.isNotNull(), join_matching_names(change_flags)).alias(
                "changed_features"
            ),
            (
                F.col("total_events") - F.coalesce(before["total_events"], F.lit(0))
            ).alias("added_events"),
            (
                F.col("unique_pages") - F.coalesce(before["unique_pages"], F.lit(0))
            ).alias("added_pages"),
            *FEATURES,
        )
    )


def population_stability_index(
    events: DataFrame, end: datetime, duration: timedelta, max_psi: float
) -> DataFrame:
    """Compute each count feature's PSI between two consecutive windows of `duration`, the later ending at `end`."""
    event_time = F.col("event_timestamp")
    value = F.col("value")
    periods = ("baseline", "current")
    period_events = filter_attributable_events(events).filter(
        (event_time > timestamp_ntz_literal(end - 2 * duration))
        & (event_time <= timestamp_ntz_literal(end))
    )
    period = F.when(
        event_time > timestamp_ntz_literal(end - duration), "current"
    ).otherwise("baseline")
    binned_values = (
        build_features(period_events.withColumn("side", period), "side")
        .unpivot("side", list(COUNT_FEATURES), "feature", "value")
        .withColumn(
            "bin",
            F.greatest(
                *[
                    F.when(value >= lower_bound, lower_bound)
                    for lower_bound in DRIFT_BINS
                ]
            ),
        )
    )
    # Include empty bins, since add-one (Laplace) smoothing applies to every bin.
    all_bins = literal_frame(
        events.sparkSession, zip(COUNT_FEATURES), "feature string"
    ).withColumn("bin", F.explode(F.lit(list(DRIFT_BINS))))
    value_by_period = {name: F.when(F.col("side") == name, value) for name in periods}
    bins = (
        union_all([binned_values, all_bins])
        .groupBy("feature", "bin")
        .agg(
            *[
                F.count(period_value).alias(f"{name}_users")
                for name, period_value in value_by_period.items()
            ],
            *[
                F.sum(period_value).alias(f"{name}_total")
                for name, period_value in value_by_period.items()
            ],
        )
    )
    smoothed = {name: F.col(f"{name}_users") + 1 for name in periods}
    shares = {
        name: count / F.sum(count).over(Window.partitionBy("feature"))
        for name, count in smoothed.items()
    }
    baseline, current = map(F.col, periods)
    return (
        bins.withColumns(shares)
        .groupBy("feature")
        .agg(
            *[F.sum(f"{name}_users").alias(f"{name}_users") for name in periods],
            *[
                F.try_divide(F.sum(f"{name}_total"), F.sum(f"{name}_users")).alias(
                    f"{name}_mean"
                )
                for name in periods
            ],
            F.sum((current - baseline) * F.log(current / baseline)).alias("psi"),
        )
        .withColumn("drifted", F.col("psi") > max_psi)
    )
