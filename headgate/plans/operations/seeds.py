"""Seed demo tables for running the other jobs at production scale without personal data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headgate.operators.customers import profile_customers
from headgate.operators.events import count_by_type, profile_events
from headgate.operators.quality import CheckFailed
from headgate.plans.defaults import RUN_TIME
from headgate.sources.demo import (
    NAMES,
    NULL_EMAIL_EVERY,
    USERS,
    generate_demo_customers,
    generate_demo_events,
)
from headgate.sources.tables import read_table
from headgate.storage.warehouse import Warehouse

DEMO_SCHEMA = "headgate_demo"
MIN_CUSTOMERS = 1500
MIN_EVENTS = 5000


def customers_seed_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    rows: int | None = None,
    anchor: datetime = RUN_TIME,
    names: Sequence[str] = NAMES,
) -> DataFrame:
    """Create or replace a demo `customers_raw` table in the warehouse schema, validating the staged data first.

    `rows` defaults to the source table's row count or 1,500, whichever is larger.
    """
    warehouse = warehouse or Warehouse.scratch(spark, schema=DEMO_SCHEMA)
    table_name = "customers_raw"
    rows = (
        max(read_table(spark, source, table_name).count(), MIN_CUSTOMERS)
        if rows is None
        else rows
    )
    staged = warehouse.table(table_name).stage(
        generate_demo_customers(spark, rows, anchor, names)
    )

    profile = profile_customers(staged.rows).first()
    warehouse.log.report("seed_customers", table=table_name, **profile.asDict())
    if (profile.total_rows, profile.null_emails) != (rows, rows // NULL_EMAIL_EVERY):
        raise CheckFailed(f"Wanted {rows:,} demo customers but wrote {profile}")
    return warehouse.publish(table_name, staged)


def clickstream_seed_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    rows: int | None = None,
    anchor: datetime = RUN_TIME,
    users: int = USERS,
) -> DataFrame:
    """Create or replace a demo `clickstream_raw` table in the warehouse schema, validating the staged data first.

    `rows` defaults to the source table's row count or 5,000, whichever is larger.
    """
    warehouse = warehouse or Warehouse.scratch(spark, schema=DEMO_SCHEMA)
    table_name = "clickstream_raw"
    rows = (
        max(read_table(spark, source, table_name).count(), MIN_EVENTS)
        if rows is None
        else rows
    )
    staged = warehouse.table(table_name).stage(
        generate_demo_events(spark, rows, anchor, users)
    )

    profile = profile_events(staged.rows).first()
    counts_by_type = {
        f"{row.event_type}_events": row.cnt
        for row in count_by_type(staged.rows).collect()
    }
    warehouse.log.report(
        "seed_clickstream", table=table_name, **profile.asDict(), **counts_by_type
    )
    if (profile.total_events, profile.unique_users) != (rows, min(rows, users)):
        raise CheckFailed(f"Wanted {rows:,} demo events but wrote {profile}")
    return warehouse.publish(table_name, staged)
