"""Streaming sessionization and inactivity alerts. Late events can extend or merge sessions and retract alerts.

Spark's `session_window` finalizes a session once the watermark passes it. Here, sessions are stored in a table
instead, and each micro-batch is merged with the same users' existing sessions that are close in event time.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import WEEK, timestamp_ntz_literal
from headgate.operators.events import filter_attributable_events
from headgate.operators.frames import union_all
from headgate.operators.keys import diff_snapshots
from headgate.operators.sessions import (
    SESSION_SCHEMA,
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
    build_inactivity_alerts,
    affected_sessions_filter,
)
from headgate.plans.defaults import RUN_TIME
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from headgate.streaming.consumer import REPLAY_BATCHES, Consumer

_SESSION_KEY = ("user_id", "session_start")
_ALERT_KEY = ("user_id", "last_event_at")


class StreamingSessions(Consumer):
    """Maintains one row per user session, writing only the sessions that a batch changes or replaces."""

    name = "user_sessions"
    inputs = ("user_id", "event_type", "event_timestamp")

    def __init__(self, warehouse: Warehouse, gap: timedelta = SESSION_GAP):
        super().__init__(warehouse)
        self.gap = gap
        self.sessions = warehouse.table(
            self.name, key=_SESSION_KEY, bucket_by=["user_id"], columns=SESSION_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_attributable_events(stream_df)

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        existing_df = self.sessions.lookup(
            batch_df, ["user_id"], affected_sessions_filter(batch_df, self.gap)
        )
        merged_df = merge_partial_sessions(
            existing_df.unionByName(build_partial_sessions(batch_df, self.gap)),
            self.gap,
        )
        self.sessions.upsert(diff_snapshots(existing_df, merged_df, _SESSION_KEY), load)


class InactivityAlerts(StreamingSessions):
    """Maintains one alert per user inactivity period, using the inactivity threshold as the session gap.

    Sessions include all events regardless of `clock`; only alerts depend on it. A future-dated event caused by
    device clock skew is therefore retained, but does not affect alerts until `clock` reaches its timestamp.
    """

    name = "user_activity_spans"

    def __init__(
        self,
        warehouse: Warehouse,
        clock: Callable[[], datetime],
        silence: timedelta = WEEK,
    ):
        super().__init__(warehouse, gap=silence)
        self._clock = clock
        schema = "user_id string, last_event_at timestamp_ntz, alert_at timestamp_ntz, returned_at timestamp_ntz"
        self.alerts = warehouse.table(
            "inactivity_alerts", key=_ALERT_KEY, bucket_by=["user_id"], columns=schema
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        super().apply(batch_df, load)
        self.refresh(batch_df)

    def refresh(self, *active_user_dfs: DataFrame) -> None:
        """Update alerts for users in `active_user_dfs` and users affected by the clock change since the last refresh.

        Spark does not trigger a micro-batch without new events, so call this to raise alerts while the stream is idle.
        """
        now = self._clock()
        last_refresh = self.alerts.version().notes.get("clock")
        user_dfs = [df.select("user_id") for df in active_user_dfs]
        if last_refresh != now.isoformat() and self.alerts.exists():
            user_dfs.append(
                self._users_due_between(
                    *sorted([datetime.fromisoformat(last_refresh), now])
                )
            )
        if not user_dfs:
            return
        affected_users_df = union_all(user_dfs)
        due_alerts_df = build_inactivity_alerts(
            self.sessions.lookup(affected_users_df, ["user_id"]), self.gap, now
        )
        changes_df = diff_snapshots(
            self.alerts.lookup(affected_users_df, ["user_id"]),
            due_alerts_df,
            _ALERT_KEY,
        )
        self.alerts.upsert(changes_df, clock=now.isoformat())

    def _users_due_between(self, start: datetime, end: datetime) -> DataFrame:
        becomes_inactive = F.col("session_end").between(
            timestamp_ntz_literal(start - self.gap),
            timestamp_ntz_literal(end - self.gap),
        )
        becomes_active = F.col("session_start").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
        return (
            self.sessions.read()
            .filter(becomes_inactive | becomes_active)
            .select("user_id")
        )


def stream_user_sessions(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    gap: timedelta = SESSION_GAP,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Build user sessions, including open ones, from streaming events. Late events can extend or merge sessions."""
    consumer = StreamingSessions(warehouse or Warehouse.scratch(spark), gap)
    consumer.consume_table(source, "clickstream_arrivals", "arrived_at", replay_batches)
    return consumer.sessions.read()


def stream_inactivity_alerts(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    clock: datetime = RUN_TIME,
    silence: timedelta = WEEK,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Alert on users inactive for `silence` (seven days by default) as of `clock`, and record when they returned."""
    consumer = InactivityAlerts(
        warehouse or Warehouse.scratch(spark), lambda: clock, silence
    )
    consumer.consume_table(source, "clickstream_raw", "event_timestamp", replay_batches)
    consumer.refresh()
    return consumer.alerts.read()
