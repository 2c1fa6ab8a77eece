"""Monitoring jobs that trace data quality issues to their upstream source."""

from pyspark.sql import DataFrame, SparkSession

from headgate.operators.landings import (
    null_rates_by_source,
    reconcile_deliveries,
    find_delivery_gaps,
    detect_volume_anomalies,
)
from headgate.operators.quality import MAX_NULL_RATE
from headgate.sources.tables import read_table


def delivery_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Check that each file with a delivery notice landed with its declared row count, and list unexpected files."""
    notices, landings = (
        read_table(spark, source, name)
        for name in ("customer_deliveries", "customer_landings")
    )
    return reconcile_deliveries(notices, landings)


def source_null_rates(
    spark: SparkSession, source: str, *, max_null_rate: float = MAX_NULL_RATE
) -> DataFrame:
    """Report null and blank values in each customer column, per source and across all sources."""
    return null_rates_by_source(
        read_table(spark, source, "customer_landings"), max_null_rate
    )


def source_delivery_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find consecutive hours with no deliveries from a source, and flag the gaps that are ongoing."""
    return find_delivery_gaps(read_table(spark, source, "customer_landings"))


def landing_volume_anomalies(
    spark: SparkSession,
    source: str,
    *,
    baseline_hours: int = 24,
    low_factor: float = 0.5,
    high_factor: float = 3.0
) -> DataFrame:
    """Flag hourly volumes far below or above the source's rolling median, which a fixed minimum would miss."""
    return detect_volume_anomalies(
        read_table(spark, source, "customer_landings"),
        baseline_hours,
        low_factor,
        high_factor,
    )
