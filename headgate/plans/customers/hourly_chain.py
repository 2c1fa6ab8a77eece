"""End-to-end hourly pipeline, from customer files to the published report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headgate.operators.customer_records import LANDING_ORDER
from headgate.operators.customers import status_counts, status_report
from headgate.operators.frames import alias_columns, union_all
from headgate.operators.hours import landing_hour
from headgate.operators.keys import max_row_per_key
from headgate.operators.quality import (
    MAX_NULL_RATE,
    MIN_ROWS,
    PASSED,
    QualityGate,
    email_counts,
)
from headgate.plans.customers.ingest import LINE_QUARANTINE_TABLE, ingest_lines
from headgate.plans.customers.records import CurrentCustomers
from headgate.plans.customers.report import REPORT
from headgate.sources.schemas import CUSTOMER_COLUMNS
from headgate.sources.tables import LANDED_CUSTOMERS, to_landings, read_table
from headgate.storage.scratch import materialize
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse

_SUMMARY_METRICS = ("customers", "active_customers", "customers_without_email")
_RUN_SCHEMA = (
    "landing_hour timestamp_ntz, loaded_rows bigint, quarantined_rows bigint, row_count bigint, null_rate double, "
    f"validation string, {', '.join(f'{name} bigint' for name in _SUMMARY_METRICS)}"
)


class HourlyCustomerPipeline:
    """A pipeline with one run per landing hour. Pending hours are batched, so a backlog takes a single pass.

    Runs are committed first, with metadata on the data approved by the last passing run. The current customer table
    and the report are then updated from that metadata, a step that is safe to retry after an interruption.
    """

    def __init__(self, warehouse: Warehouse, quality_gate: QualityGate):
        self._warehouse = warehouse
        self._gate = quality_gate
        self._raw = warehouse.table("customers_raw_loaded")
        self._landed = warehouse.table(LANDED_CUSTOMERS)
        self._current = CurrentCustomers(warehouse)
        self.runs = warehouse.table("customer_hourly_runs", columns=_RUN_SCHEMA)

    def run(self, initial_customers: DataFrame, lines: DataFrame) -> None:
        """Ingest and process new `lines`. The first call seeds the tables from `initial_customers`."""
        self._raw.append(initial_customers, Load("start"))
        self._current.start(initial_customers)
        self._publish_approved()

        ingest_lines(self._warehouse, lines)
        landed_version = self._landed.version().number
        new_rows = self._landed.appended(
            self._raw.last_sequence("landed") + 1, landed_version
        )
        self._raw.append(
            new_rows.select(*CUSTOMER_COLUMNS), Load("landed", landed_version)
        )

        self._record_runs(lines, landed_version)
        self._publish_approved()

    def _record_runs(self, lines: DataFrame, landed_version: int) -> None:
        new_hours = materialize(
            self.runs.missing(lines.select(landing_hour()).distinct(), ["landing_hour"])
        )
        if new_hours.isEmpty():
            return
        start_version = self.runs.version().notes.get("unapproved_from", 1)
        pending = to_landings(
            self._landed.appended(start_version, landed_version)
        ).select("*", landing_hour())
        staged = self.runs.stage(self._judge(new_hours, pending))
        last_passed = F.max(
            F.when(F.col("validation") == PASSED, F.col("landing_hour"))
        )
        passed_hour, last_hour = staged.rows.agg(
            last_passed.cast("string"), F.max("landing_hour").cast("string")
        ).first()
        if passed_hour is None:
            self.runs.append(staged)
        else:
            approved = {
                "run": staged.base.number + 1,
                "first": start_version,
                "last": landed_version,
                "hour": passed_hour,
            }
            self.runs.append(
                staged,
                approved=approved,
                unapproved_from=(
                    landed_version + 1 if passed_hour == last_hour else start_version
                ),
            )
        self._warehouse.log.report(
            "validate_customers",
            landing_hour=last_hour,
            passed=passed_hour == last_hour,
        )

    def _judge(self, new_hours: DataFrame, pending: DataFrame) -> DataFrame:
        """Validate each new hour and return its run record. Pending lines of processed hours go to the first new run."""
        hour_to_run = new_hours.withColumn("run", F.col("landing_hour"))
        first_run = new_hours.agg(F.min("landing_hour")).scalar()
        pending = pending.join(hour_to_run, "landing_hour", "left").withColumn(
            "run", F.coalesce("run", first_run)
        )
        quarantined = self._warehouse.read(LINE_QUARANTINE_TABLE).groupBy(
            "landing_hour"
        )
        hourly_stats = (
            new_hours.join(
                pending.groupBy("landing_hour").agg(*email_counts("loaded_rows")),
                "landing_hour",
                "left",
            )
            .join(
                quarantined.agg(F.count("*").alias("quarantined_rows")),
                "landing_hour",
                "left",
            )
            .join(self._changes_per_run(pending), "landing_hour", "left")
            .fillna(0)
        )

        asc_window = Window.orderBy("landing_hour")
        desc_window = Window.orderBy(F.desc("landing_hour"))
        total_rows, total_null_emails = self._raw.read().agg(*email_counts()).first()
        cumulative_counts = {
            "row_count": total_rows
            - F.sum("loaded_rows").over(desc_window)
            + F.col("loaded_rows"),
            "null_emails": total_null_emails
            - F.sum("null_emails").over(desc_window)
            + F.col("null_emails"),
        }
        current_totals = (
            self._current.table.read()
            .agg(
                *alias_columns(
                    {
                        name: F.sum(expr)
                        for name, expr in _summary_metric_columns().items()
                    }
                )
            )
            .first()
        )
        has_report = "approved" in self.runs.version().notes

        def get_published_metric(name: str) -> Column:
            baseline = F.lit(current_totals[name] or 0).cast("bigint")
            total_if_passed = F.when(
                F.col("validation") == PASSED, baseline + F.sum(name).over(asc_window)
            )
            return F.coalesce(
                F.last(total_if_passed, ignorenulls=True).over(asc_window),
                F.when(F.lit(has_report), baseline),
            )

        validated = self._gate.judge(hourly_stats.withColumns(cumulative_counts))
        return validated.withColumns(
            {name: get_published_metric(name) for name in _SUMMARY_METRICS}
        ).select(self.runs.read().columns)

    def _changes_per_run(self, pending: DataFrame) -> DataFrame:
        """Compute the summary metric deltas for each run, after deduplicating to one row per customer and run."""
        record = F.struct(
            *LANDING_ORDER, *alias_columns(_summary_metric_columns())
        ).alias("record")
        latest = max_row_per_key(
            pending.filter(F.col("customer_id").isNotNull()),
            ["customer_id", "run"],
            LANDING_ORDER,
        )
        existing = self._current.table.lookup(pending, ["customer_id"]).select(
            "customer_id", record
        )
        preceding_window = (
            Window.partitionBy("customer_id")
            .orderBy("run")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        after = F.greatest("record", "before")
        before = F.col("before")
        return (
            union_all([latest.select("customer_id", "run", record), existing])
            .withColumn("before", F.max("record").over(preceding_window))
            .groupBy(F.col("run").alias("landing_hour"))
            .agg(
                *[
                    F.sum(after[name] - F.coalesce(before[name], F.lit(0))).alias(name)
                    for name in _SUMMARY_METRICS
                ]
            )
        )

    def _publish_approved(self) -> None:
        approved = self.runs.version().notes.get("approved")
        if not approved:
            return
        if (
            self._warehouse.table(REPORT).version().notes.get("hourly_run")
            == approved["run"]
        ):
            self._warehouse.register(REPORT)
            return
        failed_hours = self.runs.appended(approved["run"], approved["run"]).select(
            "landing_hour"
        )
        failed_hours = failed_hours.filter(
            F.col("landing_hour") > F.lit(approved["hour"]).cast("timestamp_ntz")
        )
        lines = self._landed.appended(approved["first"], approved["last"]).join(
            failed_hours, "landing_hour", "left_anti"
        )
        self._current.merge(to_landings(lines))
        report = status_report(materialize(status_counts(self._current.table.read())))
        self._warehouse.publish_versioned(REPORT, report, hourly_run=approved["run"])
        self._warehouse.log.report("customer_report", report=REPORT, status="generated")


def customer_files_to_report_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Load customer files, validate the updated raw table and, if it passes, refresh the customer table and report.

    Returns one row per landing hour with its line counts, the raw table's validation result as of that hour and the
    summary metrics visible in the report afterwards. Failed hours and late files are deferred to the next passing run.
    """
    pipeline = HourlyCustomerPipeline(
        warehouse or Warehouse.scratch(spark), QualityGate(min_rows, max_null_rate)
    )
    pipeline.run(
        read_table(spark, source, "customers_raw"),
        read_table(spark, source, "customer_feed_lines"),
    )
    return pipeline.runs.read()


def _summary_metric_columns() -> dict[str, Column]:
    """Return a 0/1 column per summary metric, indicating whether a current record counts towards it."""
    conditions = (
        F.lit(True),
        F.col("status").eqNullSafe("active"),
        F.col("email").isNull(),
    )
    return {
        name: flag.cast("bigint")
        for name, flag in zip(_SUMMARY_METRICS, conditions, strict=True)
    }
