"""Step outcomes and missed runs, derived from the messages emitted by job runs."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.timestamps import (
    EPOCH,
    HOUR,
    SECOND,
    elapsed,
    floor_to,
    timestamp_ntz_literal,
)
from headgate.operators.keys import skew_safe_join


def step_outcomes(classified_messages: DataFrame) -> DataFrame:
    """Return the first and last message timestamps and the `outcome` for each run and step.

    The latest failure or report sets the outcome to 'failed' or 'reported', so a successful retry overrides an
    earlier error. A step that emitted neither is 'silent'.
    """
    status = F.when(F.col("is_failure"), "failed").when(F.col("is_report"), "reported")
    latest_status = F.max_by(
        status, F.when(status.isNotNull(), F.struct("recorded_at", "message_id"))
    )
    outcome = F.coalesce(latest_status, F.lit("silent"))
    return classified_messages.groupBy("tenant_id", "run_id", "step").agg(
        F.min("recorded_at").alias("started_at"),
        F.max("recorded_at").alias("finished_at"),
        outcome.alias("outcome"),
    )


def step_health(outcomes: DataFrame) -> DataFrame:
    """Summarize failed and silent run counts, mean duration and last success time per tenant and step."""
    outcome = F.col("outcome")
    return outcomes.groupBy("tenant_id", "step").agg(
        F.count("*").alias("runs"),
        F.count_if(outcome == "failed").alias("failed_runs"),
        F.count_if(outcome == "silent").alias("silent_runs"),
        F.avg(elapsed(F.col("started_at"), F.col("finished_at"), SECOND)).alias(
            "mean_seconds"
        ),
        F.max("finished_at").alias("last_run_at"),
        F.max(F.when(outcome == "reported", F.col("finished_at"))).alias(
            "last_success_at"
        ),
    )


def steps_after_failure(
    outcomes: DataFrame, chains: Sequence[Sequence[str]]
) -> DataFrame:
    """Find steps that reported a result even though an upstream step in their chain failed in the same run.

    Steps outside `chains` are filtered out first, so a window partition has at most one row per step of a chain.
    """
    step = F.col("step")
    chain = F.coalesce(
        *[F.when(step.isin(*steps), F.lit(list(steps))) for steps in chains]
    )
    upstream_window = (
        Window.partitionBy("tenant_id", "run_id", "chain")
        .orderBy(F.array_position("chain", step))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_failure = F.first(
        F.when(F.col("outcome") == "failed", step), ignorenulls=True
    ).over(upstream_window)
    return (
        outcomes.withColumn("chain", chain)
        .filter(F.col("chain").isNotNull())
        .withColumn("failed_step", first_failure)
        .filter((F.col("outcome") == "reported") & F.col("failed_step").isNotNull())
        .select("tenant_id", "run_id", "step", "finished_at", "failed_step")
    )


def run_starts(messages: DataFrame, chains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the first message timestamp per tenant, run and chain. Steps outside `chains` are excluded."""
    chain = F.coalesce(
        *[F.when(F.col("step").isin(*steps), name) for name, steps in chains.items()]
    )
    chain_messages = messages.withColumn("chain", chain).filter(
        F.col("chain").isNotNull()
    )
    return chain_messages.groupBy("tenant_id", "run_id", "chain").agg(
        F.min("recorded_at").alias("started_at")
    )


def with_nearby_starts(
    schedules: DataFrame, span_hours: Column, starts: DataFrame
) -> DataFrame:
    """Join each schedule to its tenant and chain's `started_at` times in or near the `span_hours` from `first_due`.

    A binned range join avoids pairing every schedule of a busy tenant with every run. Slots are at least an hour long,
    so the first and last start of each clock hour are sufficient. Each schedule's bin size in hours is the next power
    of two above its span, so it is joined to the starts of only one or two bins.
    """
    join_keys = ["tenant_id", "chain"]

    def to_epoch_hour(timestamp_col: str) -> Column:
        return F.call_function(
            "div",
            floor_to(F.col(timestamp_col), HOUR) - timestamp_ntz_literal(EPOCH),
            F.lit(HOUR),
        )

    def to_bin_index(hour: Column) -> Column:
        return F.call_function("shiftright", hour, F.col("scale"))

    scaled_schedules = schedules.withColumn("scale", F.length(F.bin(span_hours)))
    first_hour = to_epoch_hour("first_due")
    binned_schedules = scaled_schedules.withColumn(
        "bin",
        F.explode(
            F.sequence(to_bin_index(first_hour), to_bin_index(first_hour + span_hours))
        ),
    )
    min_max_starts = F.array_distinct(
        F.array(F.min("started_at"), F.max("started_at"))
    ).alias("ends")
    hourly_starts = starts.groupBy(
        *join_keys, to_epoch_hour("started_at").alias("hour")
    ).agg(min_max_starts)
    starts_per_scale = skew_safe_join(
        hourly_starts,
        scaled_schedules.select(*join_keys, "scale").distinct(),
        join_keys,
    )
    joined_df = skew_safe_join(
        starts_per_scale.withColumn("bin", to_bin_index(F.col("hour"))),
        binned_schedules,
        [*join_keys, "scale", "bin"],
    )
    return joined_df.select(*schedules.columns, F.explode("ends").alias("started_at"))


def find_missed_runs(
    schedules: DataFrame, starts: DataFrame, until: datetime
) -> DataFrame:
    """Find each schedule's maximal ranges of consecutive slots in which no run of its tenant and chain started.

    Gaps are derived from the slots that had a run rather than by enumerating all slots, so the cost does not grow
    with the age of the schedule.
    """
    first_due = F.col("first_due")
    last_due = F.col("last_due")
    period = F.col("period_hours")

    def to_slot_index(timestamp: Column) -> Column:
        return F.call_function(
            "div",
            F.call_function("div", timestamp - first_due, F.lit(HOUR)),
            F.nullif(period, F.lit(0)),
        )

    has_been_due = (
        (period >= 1)
        & (first_due <= timestamp_ntz_literal(until))
        & (last_due.isNull() | (last_due >= first_due))
    )
    due_schedules = schedules.filter(has_been_due).withColumn(
        "slots",
        F.least(
            to_slot_index(timestamp_ntz_literal(until)), to_slot_index(last_due) + 1
        ),
    )
    slots_with_runs = (
        with_nearby_starts(due_schedules, period * F.col("slots"), starts)
        .withColumn("slot", to_slot_index(F.col("started_at")))
        .filter((F.col("started_at") >= first_due) & (F.col("slot") < F.col("slots")))
    )
    # Add a sentinel slot after the last one to close any trailing gap.
    gap_bounds = (
        slots_with_runs.select(*due_schedules.columns, "slot")
        .union(due_schedules.withColumn("slot", F.col("slots")))
        .distinct()
    )
    gap_start = (
        F.lag("slot", 1, -1).over(Window.partitionBy("schedule_id").orderBy("slot")) + 1
    )
    return (
        gap_bounds.withColumn("opens", gap_start)
        .filter(F.col("opens") < F.col("slot"))
        .select(
            "schedule_id",
            "tenant_id",
            "chain",
            (first_due + F.lit(HOUR) * (period * F.col("opens"))).alias("first_missed"),
            (first_due + F.lit(HOUR) * (period * (F.col("slot") - 1))).alias(
                "last_missed"
            ),
            (F.col("slot") - F.col("opens")).alias("missed_runs"),
        )
    )
