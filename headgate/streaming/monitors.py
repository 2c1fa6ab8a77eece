"""Windowed counts maintained in Spark's state store.

The state holds one small row per window and group, and each task partially aggregates before the shuffle. In update
mode Spark emits the new totals for the windows that a micro-batch updated, so upserting them is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.ratios import rate
from headgate.functions.timestamps import HOUR, floor_to
from headgate.operators.quality import MAX_NULL_RATE, email_counts
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from headgate.streaming.consumer import REPLAY_BATCHES, Consumer


class HourlyEventCounts(Consumer):
    """Counts events by event-time hour and type. An event is late if its arrival delay exceeds `late_after`."""

    name = "hourly_event_counts"
    inputs = ("event_type", "event_timestamp", "arrived_at")
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, late_after: timedelta = HOUR):
        super().__init__(warehouse)
        self._late_after = late_after
        schema = "event_hour timestamp_ntz, event_type string, on_time_events bigint, late_events bigint"
        self.counts = warehouse.table(
            self.name, key=["event_hour", "event_type"], columns=schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.col("event_timestamp")
        is_late = F.col("arrived_at") > event_time + F.lit(self._late_after)
        return (
            stream.filter(event_time.isNotNull())
            .groupBy(floor_to(event_time, HOUR).alias("event_hour"), "event_type")
            .agg(
                F.count_if(~is_late).alias("on_time_events"),
                F.count_if(is_late).alias("late_events"),
            )
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        self.counts.upsert(batch)


class NullRateMonitor(Consumer):
    """Tracks each source's email null rate over sliding windows of `window_hours` that start every hour on the hour."""

    name = "null_rate_windows"
    inputs = ("source_system", "landed_at", "email")
    output_mode = "update"

    def __init__(
        self,
        warehouse: Warehouse,
        window_hours: int = 3,
        max_null_rate: float = MAX_NULL_RATE,
    ):
        super().__init__(warehouse)
        self._window_hours = window_hours
        self._max_null_rate = max_null_rate
        schema = (
            "source_system string, window_start timestamp_ntz, row_count bigint, null_emails bigint, "
            "null_rate double, alert boolean"
        )
        self.windows = warehouse.table(
            self.name, key=["source_system", "window_start"], columns=schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(
                "source_system",
                F.window("landed_at", f"{self._window_hours} hours", "1 hour"),
            )
            .agg(*email_counts())
            .select(
                "source_system",
                F.col("window.start").alias("window_start"),
                "row_count",
                "null_emails",
            )
            .withColumn("null_rate", rate("null_emails", "row_count"))
            .withColumn("alert", F.col("null_rate") > self._max_null_rate)
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        self.windows.upsert(batch)


def stream_hourly_event_counts(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    late_after: timedelta = HOUR,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Count incoming events by event-time hour and type, with separate counts for on-time and late events."""
    monitor = HourlyEventCounts(warehouse or Warehouse.scratch(spark), late_after)
    monitor.consume_table(source, "clickstream_arrivals", "arrived_at", replay_batches)
    return monitor.counts.read()


def stream_null_rate_monitor(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    window_hours: int = 3,
    max_null_rate: float = MAX_NULL_RATE,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Monitor each source's email null rate over sliding windows and flag windows that exceed `max_null_rate`."""
    monitor = NullRateMonitor(
        warehouse or Warehouse.scratch(spark), window_hours, max_null_rate
    )
    monitor.consume_table(source, "customer_landings", "landing_id", replay_batches)
    return monitor.windows.read()
