"""Queries over the typed metrics reported by job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.operators.keys import max_row_per_key
from headgate.operators.running import OrderedRows, RunningAggregate
from headgate.storage.scratch import materialize

_MESSAGE_ORDER = ("recorded_at", "message_id")


def get_latest_metric_values(metrics: DataFrame) -> DataFrame:
    """Return the latest reported value (even if null) and the report count per tenant, step and metric."""
    key_cols = ("tenant_id", "step", "metric")
    deduplicated_df = metrics.select(
        *key_cols, "run_id", *_MESSAGE_ORDER, "value_number", "value_text"
    ).distinct()
    return max_row_per_key(
        deduplicated_df, key_cols, _MESSAGE_ORDER, F.count("*").alias("reports")
    ).drop("message_id")


def row_count_changes(metrics: DataFrame, min_ratio: float) -> DataFrame:
    """Compare each run's last reported `row_count` with that of the previous run for the same tenant and step."""
    key_cols = ("tenant_id", "step")
    row_counts = metrics.filter(
        (F.col("metric") == "row_count") & F.col("value_number").isNotNull()
    ).select(
        *key_cols, "run_id", *_MESSAGE_ORDER, F.col("value_number").alias("row_count")
    )
    runs = materialize(
        max_row_per_key(row_counts, [*key_cols, "run_id"], _MESSAGE_ORDER).drop(
            "message_id"
        )
    )
    return (
        OrderedRows.of(runs, key_cols, ["recorded_at", "run_id"])
        .with_running(
            {
                "before": RunningAggregate(
                    F.max, F.struct("recorded_at", "run_id", "row_count")
                )
            }
        )
        .rows.select(*runs.columns, F.col("before.row_count").alias("previous_count"))
        .withColumn("ratio", F.try_divide("row_count", "previous_count"))
        .withColumn("dropped", F.coalesce(F.col("ratio") < min_ratio, F.lit(False)))
    )
