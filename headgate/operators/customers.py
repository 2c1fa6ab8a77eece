"""Profiling and row-level validation of customer records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.functions.ratios import percent, rate
from headgate.functions.text import is_blank, join_matching_names
from headgate.functions.timestamps import timestamp_ntz_literal
from headgate.operators.quality import email_counts

KNOWN_STATUSES = ("active", "inactive")

REPORT_SCHEMA = (
    "status string, customers bigint, null_emails bigint, null_rate double, "
    "first_created timestamp_ntz, last_created timestamp_ntz, share double"
)


def profile_customers(customers: DataFrame) -> DataFrame:
    """Return one row with the row count, null email count and percentage, and distinct status count."""
    counts = customers.agg(
        *email_counts("total_rows"), F.count_distinct("status").alias("status_values")
    )
    null_pct = percent(F.col("null_emails"), F.col("total_rows"), 2)
    return counts.select(
        "total_rows", "null_emails", null_pct.alias("null_pct"), "status_values"
    )


def status_counts(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count, null email count and `created_at` range per status for the quality gate and report."""
    return customers.groupBy(*group_cols, "status").agg(
        *email_counts("customers"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def quality_gate_aggregates() -> list[Column]:
    """Return aggregates that roll `status_counts` up into the totals checked by the quality gate."""
    return [
        F.coalesce(F.sum("customers"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("null_emails"), F.lit(0)).alias("null_emails"),
    ]


def status_report(counts: DataFrame, total: Column | None = None) -> DataFrame:
    """Add `null_rate` and `share` to per-status counts. `share` is relative to `total`, which defaults to their sum."""
    total = counts.agg(F.sum("customers")).scalar() if total is None else total
    insert_index = counts.columns.index("null_emails") + 1
    return counts.select(
        *counts.columns[:insert_index],
        rate("null_emails", "customers").alias("null_rate"),
        *counts.columns[insert_index:],
        rate("customers", total).alias("share"),
    )


def failed_row_rules(run_time: datetime) -> Column:
    """Return the comma-separated names of the validation rules a customer row fails, or '' for a valid row."""
    customer_id, email, status, created_at = map(
        F.col, ("customer_id", "email", "status", "created_at")
    )
    return join_matching_names(
        {
            "missing_id": customer_id.isNull() | is_blank(customer_id),
            "null_email": email.isNull(),
            "bad_email": ~email.rlike(r"\A[^@ ]++@[^@ ]++\z"),
            "unknown_status": status.isNull() | ~status.isin(*KNOWN_STATUSES),
            "bad_created_at": created_at.isNull()
            | (created_at > timestamp_ntz_literal(run_time)),
        }
    )
