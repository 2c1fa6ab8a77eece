"""Point-in-time, trailing-window and session features."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY
from headgate.operators.features import (
    build_feature_snapshots,
    build_pre_purchase_features,
    build_trailing_window_features,
)
from headgate.operators.sessions import SESSION_GAP, build_sessions, summarize_sessions
from headgate.plans.defaults import RUN_TIME
from headgate.sources.tables import read_table
from headgate.storage.warehouse import Warehouse


def user_features_backfill(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    last_run: datetime = RUN_TIME,
    days: int = 30,
) -> DataFrame:
    """Backfill and return feature snapshots as of each of the `days` daily runs up to `last_run`.

    Snapshots are partitioned by run day. Partitions outside the backfill range are left unchanged.
    """
    first_run = last_run - (days - 1) * DAY
    snapshots = build_feature_snapshots(
        read_table(spark, source, "clickstream_raw"), first_run, days
    )
    table = (warehouse or Warehouse.scratch(spark)).table(
        "clickstream_feature_snapshots", partition_by="run_day"
    )
    staged = table.stage(snapshots.withColumn("run_day", F.col("as_of").cast("date")))
    table.replace_partitions(staged, first_run.date(), last_run.date())
    return staged.rows.drop("run_day")


def user_features_recent(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = RUN_TIME,
    window_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute per-user features over trailing windows (1, 7 and 30 days by default) to reveal declining activity."""
    return build_trailing_window_features(
        read_table(spark, source, "clickstream_raw"), run_time, window_days
    )


def user_features_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Compute point-in-time user features for each purchase, using only events strictly before it."""
    return build_pre_purchase_features(read_table(spark, source, "clickstream_raw"))


def user_session_features(
    spark: SparkSession, source: str, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Summarize each user's sessions: count, bounces, purchases, depth and duration."""
    return summarize_sessions(
        build_sessions(read_table(spark, source, "clickstream_raw"), gap)
    )
