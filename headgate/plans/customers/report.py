"""The customer summary report, published only from data that passed the quality gate."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headgate.operators.customers import (
    REPORT_SCHEMA,
    quality_gate_aggregates,
    status_counts,
    status_report,
)
from headgate.operators.frames import literal_frame
from headgate.operators.keys import skew_safe_join
from headgate.operators.landings import evaluate_gate_per_run, status_counts_per_run
from headgate.operators.quality import (
    MAX_NULL_RATE,
    MIN_ROWS,
    PASSED,
    CheckFailed,
    QualityGate,
)
from headgate.plans.customers.validation import evaluate_quality_gate
from headgate.sources.tables import read_base, read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse

REPORT = "customer_summary_latest"
_VALIDATED_COUNTS_TABLE = "customer_status_counts_validated"


def validate_for_report(
    warehouse: Warehouse, source: str, table: str, gate: QualityGate
) -> Row:
    """Count customers per status, run the quality gate on the totals, and save the counts if they pass.

    This is the only scan of the table. The report is built from the saved counts, so it reflects exactly the rows
    that were validated even if it runs later.
    """
    validated_table = warehouse.table(_VALIDATED_COUNTS_TABLE)
    staged_counts = validated_table.stage(
        status_counts(read_table(warehouse.spark, source, table))
    )
    result = evaluate_quality_gate(
        warehouse, table, staged_counts.rows.agg(*quality_gate_aggregates()), gate
    )
    if result.validation == PASSED:
        validated_table.replace(staged_counts, row_count=result.row_count)
    return result


def publish_report(warehouse: Warehouse) -> DataFrame:
    """Publish the report from the latest counts that passed `validate_for_report`."""
    validated_table = warehouse.table(_VALIDATED_COUNTS_TABLE)
    version = validated_table.version()
    report = status_report(
        validated_table.read(version.number), total=F.lit(version.notes["row_count"])
    )
    published = warehouse.publish_versioned(REPORT, report)
    warehouse.log.report("customer_report", report=REPORT, status="generated")
    return published


def customer_report_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = "customers_raw",
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    strict: bool = False,
) -> DataFrame:
    """Run the hourly job: validate the raw customers and publish the summary per status only if they pass.

    Returns the published report. If validation fails, the result is empty and readers still see the previous report.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    result = validate_for_report(
        warehouse, source, table, QualityGate(min_rows, max_null_rate)
    )
    if result.validation == PASSED:
        return publish_report(warehouse)
    warehouse.log.report(
        "customer_report", report=REPORT, status="blocked", passed=False
    )
    if strict:
        raise CheckFailed(result.message)
    return literal_frame(spark, [], REPORT_SCHEMA)


def customer_summary(
    spark: SparkSession, source: str, *, table: str = "customers_raw"
) -> DataFrame:
    """Summarize customers per status without the quality gate, for example to debug a load that failed it."""
    return status_report(materialize(status_counts(read_table(spark, source, table))))


def hourly_report_backfill(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Backfill all past hourly runs at once, each over the raw customers plus the landings appended by then.

    Writes a validation result for every run and a report for every passing run. Returns the validation results, each
    with the timestamp and key metrics of the report that consumers saw after that run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    customers = read_base(spark, source, "customers_raw")
    landings = read_table(spark, source, "customer_landings")
    counts = materialize(status_counts_per_run(customers, landings))
    results = warehouse.publish(
        "customer_run_verdicts",
        evaluate_gate_per_run(counts, QualityGate(min_rows, max_null_rate)),
    )
    passing_runs = results.filter(F.col("validation") == PASSED).select(
        "run_at", "row_count"
    )
    reports = status_report(
        skew_safe_join(counts, passing_runs, ["run_at"]), total=F.col("row_count")
    )
    warehouse.publish("customer_summary_by_run", reports.drop("row_count"))
    return results
