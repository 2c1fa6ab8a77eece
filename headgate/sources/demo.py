"""Generate demo customers and click events. Rows are deterministic by index, so scaling up only adds rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY, MINUTE, timestamp_ntz_literal

# Fictional names for demo customers.
NAMES = (
    "Amara Okafor",
    "Bruno Keller",
    "Chloe Marchand",
    "Devi Raman",
    "Emil Sorensen",
    "Farah Haddad",
    "Goran Petrov",
    "Hana Sato",
    "Ines Duarte",
    "Jonas Lindqvist",
    "Kiri Ngata",
    "Luca Ferrari",
    "Mei Zhang",
    "Nadia Kowalski",
    "Omar Farouk",
)

# Demo events cycle through these (event type, page) pairs: mostly page views, with few purchases.
EVENT_TYPE_PAGE_PAIRS = (
    ("page_view", "/home"),
    ("page_view", "/pricing"),
    ("page_view", "/features"),
    ("click", "/blog"),
    ("click", "/about"),
    ("signup", "/register"),
    ("purchase", "/checkout"),
)

# About 3% of demo customers have a null email, which is within the quality gate's threshold, and 20% are inactive.
NULL_EMAIL_EVERY = 33
INACTIVE_EVERY = 5
USERS = 200

ROWS_PER_TASK = 5_000_000


def generate_demo_customers(
    spark: SparkSession, num_rows: int, anchor: datetime, names: Sequence[str] = NAMES
) -> DataFrame:
    """Generate customers created in the 90 days up to `anchor`. Every 33rd has a null email; every 5th is inactive."""
    row_id = F.col("id")
    email_local_part = F.concat(
        _cycle([name.split()[0].lower() for name in names], row_id),
        row_id.cast("string"),
    )
    return _numbers(spark, num_rows).select(
        _format_id("cust_", row_id, 4).alias("customer_id"),
        _cycle(names, row_id).alias("name"),
        F.when(
            row_id % NULL_EMAIL_EVERY != 0,
            F.concat(email_local_part, F.lit("@example.com")),
        ).alias("email"),
        F.when(row_id % INACTIVE_EVERY == 0, "inactive")
        .otherwise("active")
        .alias("status"),
        (timestamp_ntz_literal(anchor) - F.lit(DAY) * (row_id % 90)).alias(
            "created_at"
        ),
    )


def generate_demo_events(
    spark: SparkSession, num_rows: int, anchor: datetime, num_users: int = USERS
) -> DataFrame:
    """Generate events over the 30 days up to `anchor`, assigned round-robin to `num_users` users."""
    row_id = F.col("id")
    event_types, pages = zip(*EVENT_TYPE_PAGE_PAIRS, strict=True)
    return _numbers(spark, num_rows).select(
        _format_id("evt_", row_id, 5).alias("event_id"),
        _format_id("user_", row_id % num_users + 1, 3).alias("user_id"),
        _cycle(event_types, row_id).alias("event_type"),
        _cycle(pages, row_id).alias("page_url"),
        (
            timestamp_ntz_literal(anchor)
            - (F.lit(DAY) * (row_id % 30) + F.lit(MINUTE) * (row_id % 1440))
        ).alias("event_timestamp"),
    )


def _numbers(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(
        1,
        num_rows + 1,
        numPartitions=max(
            spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
        ),
    )


def _cycle(values: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(values)), (index % len(values)).cast("int"))


def _format_id(prefix: str, number: Column, width: int) -> Column:
    """Format a prefixed, zero-padded ID. Longer numbers bypass `lpad`, whose truncation would cause ID collisions."""
    text = number.cast("string")
    return F.concat(
        F.lit(prefix),
        F.when(number < 10**width, F.lpad(text, width, "0")).otherwise(text),
    )
