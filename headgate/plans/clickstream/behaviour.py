"""User behaviour reports: conversion, retention and active users."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from headgate.operators.behaviour import funnel, weekly_retention
from headgate.operators.sketches import daily_user_sketches, estimate_rolling_users
from headgate.sources.schemas import EVENT_TYPES
from headgate.sources.tables import read_since, read_table
from headgate.storage.warehouse import Warehouse


def conversion_funnel(
    spark: SparkSession, source: str, *, steps: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Count the users who reach each funnel step in order: by default page view, click, signup and purchase."""
    return funnel(read_table(spark, source, "clickstream_raw"), steps)


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users. Weeks start on Monday."""
    return weekly_retention(read_table(spark, source, "clickstream_raw"))


def active_users_approx(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    span_days: Sequence[int] = (1, 7, 30),
    since: date | None = None,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one small stored sketch per day.

    If `since` is set, only sketches on or after that date are recomputed; earlier ones come from the stored table.
    """
    events = read_since(
        spark,
        source,
        "clickstream_raw",
        "event_timestamp",
        since and datetime.combine(since, time()),
    )
    sketch_table = (warehouse or Warehouse.scratch(spark)).table(
        "daily_user_sketches", key=["event_date"]
    )
    sketch_table.upsert(daily_user_sketches(events))
    return estimate_rolling_users(sketch_table.read(), span_days)
