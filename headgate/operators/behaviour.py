"""Conversion funnel and cohort retention analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.timestamps import week_start
from headgate.operators.events import filter_attributable_events
from headgate.operators.frames import union_all
from headgate.operators.keys import skew_safe_join
from headgate.storage.scratch import materialize


def funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the users who reach each event type in `steps`, with each step strictly later than the previous one.

    Each step joins only its own events to the users remaining in the funnel. This avoids sorting user histories,
    and the join spreads a hot key across many tasks.
    """
    event_time = F.col("event_timestamp")
    step_dfs: list[DataFrame] = []
    for event_type in steps:
        candidates = filter_attributable_events(events).filter(
            F.col("event_type") == event_type
        )
        if step_dfs:
            candidates = skew_safe_join(candidates, step_dfs[-1], ["user_id"]).filter(
                event_time > F.col("reached_at")
            )
        step_dfs.append(
            materialize(
                candidates.groupBy("user_id").agg(F.min(event_time).alias("reached_at"))
            )
        )

    user_counts = [F.count_if(F.col("index") == index) for index in range(len(steps))]
    step_metrics = [
        F.struct(
            F.lit(index + 1).alias("step_no"),
            F.lit(event_type).alias("event_type"),
            user_counts[index].alias("users"),
            F.try_divide(
                user_counts[index], user_counts[index - 1] if index else F.lit(0)
            ).alias("conversion"),
        )
        for index, event_type in enumerate(steps)
    ]
    completed_steps = union_all(
        df.select(F.lit(index).alias("index")) for index, df in enumerate(step_dfs)
    )
    return completed_steps.agg(F.array(*step_metrics).alias("steps")).select(
        F.inline("steps")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention by cohort (week of first activity) and week offset.

    Each partition of either window contains at most one row per calendar week.
    """
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    # Every user is active in their first week, so the maximum weekly active count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_attributable_events(events)
        .select("user_id", week_start(F.col("event_timestamp")).alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week", "week_no", cohort_size.alias("cohort_users"), "active_users"
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
