"""Jobs that parse run messages into a metrics table and report on pipeline health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headgate.functions.timestamps import DAY
from headgate.operators.frames import value_range_filter
from headgate.operators.metrics import get_latest_metric_values, row_count_changes
from headgate.operators.runs import (
    find_missed_runs,
    run_starts,
    step_health,
    step_outcomes,
    steps_after_failure,
)
from headgate.plans.defaults import RUN_TIME
from headgate.sources.messages import (
    classify_messages,
    extract_metrics,
    filter_malformed_messages,
)
from headgate.sources.tables import read_since, read_table
from headgate.storage.warehouse import Warehouse

# Step names of the hourly and daily pipelines as they appear in run messages, in dependency order.
PIPELINE_STEPS = {
    "customers": ("land_customers", "validate_customers", "customer_report"),
    "clickstream": ("land_events", "build_features", "train_model"),
}


def collect_metrics(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Append metrics from new messages to `run_metrics`, quarantine malformed messages, and return all metrics.

    Message ids already in each table are skipped, with the lookup limited to the time range of these messages.
    Messages are parsed before deduplication, so log lines are never shuffled.
    """
    metrics = warehouse.table("run_metrics")
    quarantine = warehouse.table("run_messages_quarantine")
    time_filter = (
        value_range_filter(messages, "recorded_at") if metrics.exists() else None
    )
    for table, df in (
        (metrics, extract_metrics(messages)),
        (quarantine, filter_malformed_messages(messages)),
    ):
        table.append(table.missing(df.distinct(), ["message_id"], time_filter))
    return metrics.read()


def run_metrics_collect(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    since: datetime | None = None
) -> DataFrame:
    """Parse run reports into an append-only table with one typed row per metric.

    If `since` is set, earlier messages are skipped. Runs may overlap, since reprocessing a message is idempotent.
    """
    messages = read_since(spark, source, "run_messages", "recorded_at", since)
    return collect_metrics(warehouse or Warehouse.scratch(spark), messages)


def latest_run_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest value of every metric for each tenant and step."""
    return get_latest_metric_values(
        extract_metrics(read_table(spark, source, "run_messages"))
    )


def run_row_count_changes(
    spark: SparkSession, source: str, *, min_ratio: float = 0.5
) -> DataFrame:
    """Detect runs whose reported row count fell below `min_ratio` times that of the previous run."""
    return row_count_changes(
        extract_metrics(read_table(spark, source, "run_messages")), min_ratio
    )


def run_step_health(spark: SparkSession, source: str) -> DataFrame:
    """Summarize per tenant and step how often runs fail or end without a report, and the last success time."""
    return step_health(
        step_outcomes(classify_messages(read_table(spark, source, "run_messages")))
    )


def run_gate_breaches(spark: SparkSession, source: str) -> DataFrame:
    """List the steps that ran despite an upstream failure, whose reports and models may be based on bad data."""
    outcomes = step_outcomes(
        classify_messages(read_table(spark, source, "run_messages"))
    )
    return steps_after_failure(outcomes, list(PIPELINE_STEPS.values()))


def run_schedule_gaps(
    spark: SparkSession, source: str, *, until: datetime = RUN_TIME + 4 * DAY
) -> DataFrame:
    """Find each tenant's missed runs, grouped into ranges of consecutive scheduled times.

    A scheduled run is missed if its pipeline does not start within one schedule interval. Only intervals that end by
    `until` are checked.
    """
    starts = run_starts(read_table(spark, source, "run_messages"), PIPELINE_STEPS)
    return find_missed_runs(read_table(spark, source, "run_schedules"), starts, until)
