"""Lifetime, trailing-window and point-in-time computation of the eight per-user features.

Seven features can be merged with sum, min or max. `unique_pages` is also additive once each page is counted only on
the user's first visit. Pages are always deduplicated by grouping on (user, page), which spreads a hot user across
many tasks and avoids collecting sets of pages in memory.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY, ceil_to, elapsed, timestamp_ntz_literal
from headgate.operators.events import filter_attributable_events
from headgate.operators.frames import alias_columns, union_all
from headgate.operators.keys import skew_safe_join
from headgate.operators.running import OrderedRows, RunningAggregate
from headgate.sources.schemas import EVENT_TYPES
from headgate.storage.scratch import materialize

# Maps each per-type count feature to the event type it counts.
EVENT_TYPE_BY_FEATURE = dict(
    zip(("page_views", "clicks", "signups", "purchases"), EVENT_TYPES, strict=True)
)
COUNT_FEATURES = ("total_events", *EVENT_TYPE_BY_FEATURE, "unique_pages")

# Aggregate function used to merge the partial values of each feature.
MERGE_AGGREGATES = {
    **dict.fromkeys(COUNT_FEATURES, F.sum),
    "first_seen": F.min,
    "last_seen": F.max,
}
FEATURES = tuple(MERGE_AGGREGATES)

FEATURE_TABLE_SCHEMA = (
    f"user_id string, {', '.join(f'{name} bigint' for name in COUNT_FEATURES)}, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def feature_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Return the aggregate expression for each feature, optionally restricted to events matching `condition`."""

    def mask(value: Column) -> Column:
        return value if condition is None else F.when(condition, value)

    event_time = mask(F.col("event_timestamp"))
    return {
        "total_events": F.count(mask(F.lit(1))),
        **{
            name: F.count_if(mask(F.col("event_type") == event_type))
            for name, event_type in EVENT_TYPE_BY_FEATURE.items()
        },
        "unique_pages": F.count_distinct(mask(F.col("page_url"))),
        "first_seen": F.min(event_time),
        "last_seen": F.max(event_time),
    }


def build_features(events: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate events into one feature row per user and `group_cols` group, including the null `user_id`."""
    return events.groupBy(*group_cols, "user_id").agg(
        *alias_columns(feature_aggregates())
    )


def event_increments(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the feature increments for each event. `unique_pages` is handled by `page_increments`."""
    type_flags = {
        name: F.col("event_type").eqNullSafe(event_type)
        for name, event_type in EVENT_TYPE_BY_FEATURE.items()
    }
    counts = {"total_events": F.lit(1), **type_flags, "unique_pages": F.lit(0)}
    return events.select(
        "user_id",
        *group_cols,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
        F.col("event_timestamp").alias("first_seen"),
        F.col("event_timestamp").alias("last_seen"),
    )


def page_increments(first_visits: DataFrame, *group_cols: str) -> DataFrame:
    """Return a `unique_pages` increment of 1 for each user's first visit to a page."""
    return first_visits.select(
        "user_id", *group_cols, F.lit(1).cast("bigint").alias("unique_pages")
    )


def merge_features(dfs: Sequence[DataFrame], *group_cols: str) -> DataFrame:
    """Merge feature rows and increments into one row per user and `group_cols` group."""
    return (
        union_all(dfs)
        .groupBy("user_id", *group_cols)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in MERGE_AGGREGATES.items()])
    )


def build_feature_snapshots(
    events: DataFrame, first_run: datetime, num_runs: int, step: timedelta = DAY
) -> DataFrame:
    """Build point-in-time features for every user seen so far, at each of `num_runs` runs spaced `step` apart.

    Each event is counted once, in the first run at or after its timestamp. Snapshots are running totals over at most
    `num_runs` rows per user, forward-filled across runs with no new events.
    """
    start = timestamp_ntz_literal(first_run)
    end = timestamp_ntz_literal(first_run + num_runs * step)
    eligible_events = events.filter(F.col("event_timestamp") <= end - F.lit(step))
    increments = _increments_at(
        eligible_events,
        F.greatest(ceil_to(F.col("event_timestamp"), step, first_run), start),
    )
    user_window = Window.partitionBy("user_id").orderBy("moment")
    runs_valid = elapsed(
        F.col("moment"), F.coalesce(F.lead("moment").over(user_window), end), step
    ).cast("int")
    running_totals = {
        name: agg_fn(name).over(user_window)
        for name, agg_fn in MERGE_AGGREGATES.items()
    }
    return (
        increments.withColumns({**running_totals, "runs_valid": runs_valid})
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.col("runs_valid") - 1)))
        .select(
            (F.col("moment") + F.lit(step) * F.col("run")).alias("as_of"),
            "user_id",
            *FEATURES,
        )
    )


def build_pre_purchase_features(events: DataFrame) -> DataFrame:
    """Build features per user and purchase timestamp from that user's strictly earlier events."""
    events = filter_attributable_events(events)
    buyers = materialize(
        events.filter(F.col("event_type") == EVENT_TYPE_BY_FEATURE["purchases"])
        .select("user_id")
        .distinct()
    )
    increments = materialize(
        _increments_at(
            skew_safe_join(events, buyers, ["user_id"]), F.col("event_timestamp")
        )
    )
    return (
        OrderedRows.of(
            increments.withColumn("purchased", F.col("purchases") > 0),
            ["user_id"],
            ["moment"],
        )
        .with_running(
            {
                name: RunningAggregate(agg_fn, name)
                for name, agg_fn in MERGE_AGGREGATES.items()
            }
        )
        .rows.filter("purchased")
        .select("user_id", F.col("moment").alias("purchase_at"), *FEATURES)
    )


def build_trailing_window_features(
    events: DataFrame, run_time: datetime, window_days: Sequence[int]
) -> DataFrame:
    """Build one feature row per trailing window ending at `run_time`, for each user seen by then.

    All windows are computed as columns of the same two aggregations, so events are neither duplicated nor rescanned.
    """
    event_time = F.col("event_timestamp")
    window_filters = {
        days: event_time > timestamp_ntz_literal(run_time - days * DAY)
        for days in window_days
    }
    recent_page = F.when(window_filters[max(window_days)], F.col("page_url"))
    page_aggs, user_aggs = [], []
    for days, in_window in window_filters.items():
        visited = F.max((in_window & F.col("page_url").isNotNull()).cast("bigint"))
        page_aggs.append(
            F.struct(
                *alias_columns(
                    feature_aggregates(in_window) | {"unique_pages": visited}
                )
            ).alias(f"last_{days}")
        )
        merged = [
            agg_fn(f"last_{days}.{name}").alias(name)
            for name, agg_fn in MERGE_AGGREGATES.items()
        ]
        user_aggs.append(F.struct(F.lit(days).alias("window_days"), *merged))
    return (
        filter_attributable_events(events)
        .filter(event_time <= timestamp_ntz_literal(run_time))
        .groupBy("user_id", recent_page.alias("recent_page"))
        .agg(*page_aggs)
        .groupBy("user_id")
        .agg(F.array(*user_aggs).alias("windows"))
        .select("user_id", F.inline("windows"))
    )


def _increments_at(events: DataFrame, time_bucket: Column) -> DataFrame:
    """Aggregate feature increments per user and `time_bucket`, which is returned as the `moment` column."""
    events = events.withColumn("moment", time_bucket)
    visits = events.filter(F.col("page_url").isNotNull())
    first_visits = visits.groupBy("user_id", "page_url").agg(
        F.min("moment").alias("moment")
    )
    return merge_features(
        [event_increments(events, "moment"), page_increments(first_visits, "moment")],
        "moment",
    )
