"""Sessionization of user events based on an inactivity gap."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.timestamps import (
    DAY,
    SECOND,
    elapsed,
    floor_to,
    timestamp_ntz_literal,
)
from headgate.operators.events import filter_attributable_events

SESSION_GAP = timedelta(minutes=30)

SESSION_SCHEMA = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint, purchases bigint"

_MAX_FILTER_RANGES = 8


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into one partial session per user and time slot of length `gap`.

    Events in the same slot are less than `gap` apart, so they always belong to the same session. Even the most
    active user is reduced to one row per slot, which makes a window partitioned by user safe from skew.
    """
    event_time = F.col("event_timestamp")
    return (
        filter_attributable_events(events)
        .groupBy("user_id", floor_to(event_time, gap).alias("slot"))
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .drop("slot")
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's full or partial sessions that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    session_expiry = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("session_start") > session_expiry
        )
        .withColumn("session_no", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session_no")
    )


def affected_sessions_filter(events: DataFrame, gap: timedelta) -> Column:
    """Build a pushdown-friendly predicate that matches every session these events could extend or merge.

    A single range from the first event to the last could span all history if one device's clock is wrong.
    The event dates are therefore split into a few ranges at the largest gaps between them.
    """
    days = events.select(
        floor_to(F.col("event_timestamp"), DAY).alias("day")
    ).distinct()
    previous_day = F.lag("day").over(Window.orderBy("day"))
    last_day = F.max("day").over(Window.partitionBy())
    day_gaps = days.select(
        "day", previous_day.alias("previous"), last_day.alias("last_day")
    )
    boundaries = sorted(
        day_gaps.orderBy((F.col("day") - F.col("previous")).desc_nulls_first()).take(
            _MAX_FILTER_RANGES
        )
    )
    range_starts = [row.day for row in boundaries]
    range_ends = [row.previous for row in boundaries[1:]] + [
        row.last_day for row in boundaries[:1]
    ]
    range_filters = [
        (F.col("session_end") >= timestamp_ntz_literal(start) - F.lit(gap))
        & (F.col("session_start") <= timestamp_ntz_literal(end) + F.lit(DAY + gap))
        for start, end in zip(range_starts, range_ends, strict=True)
    ]
    return reduce(or_, range_filters, F.lit(False))


def build_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events into one row per user and session. Inactivity of exactly `gap` does not end a session."""
    return merge_partial_sessions(build_partial_sessions(events, gap), gap)


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Compute each user's total, bounced and purchase session counts, max events per session and mean duration."""
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("event_count") == 1).alias("bounces"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"),
        F.max("event_count").alias("max_session_events"),
        F.avg(elapsed(F.col("session_start"), F.col("session_end"), SECOND)).alias(
            "mean_session_seconds"
        ),
    )


def build_inactivity_alerts(
    sessions: DataFrame, timeout: timedelta, as_of: datetime
) -> DataFrame:
    """Return the inactivity alerts triggered by `as_of`. `sessions` must be built with `timeout` as the gap."""
    next_start = F.lead("session_start").over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    return (
        sessions.filter(F.col("session_start") <= timestamp_ntz_literal(as_of))
        .select(
            "user_id",
            F.col("session_end").alias("last_event_at"),
            (F.col("session_end") + F.lit(timeout)).alias("alert_at"),
            next_start.alias("returned_at"),
        )
        .filter(F.col("alert_at") <= timestamp_ntz_literal(as_of))
    )
