"""Data quality checks that keep invalid customer data from reaching downstream consumers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headgate.functions.ratios import rate
from headgate.operators.customers import failed_row_rules, profile_customers
from headgate.operators.hours import Period, landing_hour
from headgate.operators.quality import (
    MAX_NULL_RATE,
    MIN_ROWS,
    PASSED,
    CheckFailed,
    QualityGate,
    Rule,
    email_counts,
    evaluate_rules,
    max_null_rate_rule,
    min_rows_rule,
    find_duplicate_keys,
    unique_key_rule,
)
from headgate.plans.defaults import RUN_TIME
from headgate.sources.tables import read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse

CUSTOMER_RULES = (
    min_rows_rule(),
    max_null_rate_rule("email"),
    unique_key_rule("customer_id", blocking=False),
)

GATE_RESULT_TABLE = "customer_gate_verdict"


def evaluate_quality_gate(
    warehouse: Warehouse, table: str, counts: DataFrame, gate: QualityGate
) -> Row:
    """Evaluate the quality gate on a table's single row of counts, then publish and log the result."""
    result = warehouse.publish(GATE_RESULT_TABLE, gate.explain(counts)).first()
    warehouse.log.report(
        "validate_customers",
        table=table,
        passed=result.validation == PASSED,
        **result.asDict(),
    )
    return result


def customer_validation_gate(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = "customers_raw",
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    strict: bool = False,
) -> DataFrame:
    """Validate the raw customer table against a minimum row count and a maximum email null rate.

    Returns one row with the counts, the validation result and, on failure, a message. Only SQL null counts as null.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = read_table(spark, source, table).agg(*email_counts())
    result = evaluate_quality_gate(
        warehouse, table, counts, QualityGate(min_rows, max_null_rate)
    )
    if strict and result.validation != PASSED:
        raise CheckFailed(result.message)
    return warehouse.read(GATE_RESULT_TABLE)


def customer_validation_stats(
    spark: SparkSession, source: str, *, table: str = "customers_raw"
) -> DataFrame:
    """Return the quality gate's input metrics without evaluating or logging them."""
    counts = read_table(spark, source, table).agg(*email_counts())
    return counts.withColumn("null_rate", rate("null_emails", "row_count"))


def customers_profile(
    spark: SparkSession, source: str, *, table: str = "customers_raw"
) -> DataFrame:
    """Profile a customer load: row count, null email count and percentage, and distinct statuses."""
    return profile_customers(read_table(spark, source, table))


def gated_publish(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = "customers_raw",
    target: str = "customers_validated",
    rules: Sequence[Rule] = CUSTOMER_RULES,
    strict: bool = False,
) -> DataFrame:
    """Publish a table as `target` only if it passes every blocking rule, and store one result per rule.

    Uses write-audit-publish: the rows are staged first and the rules run on the staged files, so the published data
    is exactly what was validated, even if the source changes concurrently. On failure, readers still see the previous
    version and the staged files are removed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target_table = warehouse.table(target)
    staged = target_table.stage(read_table(spark, source, table))
    results = warehouse.publish(
        f"{target}_verdicts", evaluate_rules(staged.rows, rules)
    )
    errors = [
        result.message for result in results.filter("blocking AND NOT passed").collect()
    ]

    published_rows = 0 if errors else warehouse.publish(target, staged).count()
    target_table.remove_own_unused()
    warehouse.log.report(
        "publish_validated", table=target, passed=not errors, row_count=published_rows
    )
    if strict and errors:
        raise CheckFailed("; ".join(errors))
    return results.select(
        *results.drop("message").columns,
        F.lit(published_rows).cast("bigint").alias("published_rows"),
        "message",
    )


def hourly_validation(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    first_hour: datetime | None = None,
    hours: int = 1,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Validate each hour's landings independently; publish the hours that pass and quarantine the rest.

    Covers `hours` hours from `first_hour` or, if it is unset, every hour from the first landing to the last. Only
    those hours are overwritten in the results, published and held tables. Returns one validation result per hour,
    including empty hours.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landings = read_table(spark, source, "customer_landings").select(
        "*", landing_hour()
    )
    period = Period(first_hour, hours) if first_hour else None
    if period:
        landings = landings.filter(period.contains(F.col("landed_at")))
    counts = materialize(landings.groupBy("landing_hour").agg(*email_counts()))
    period = period or Period.covering(counts)

    gate = QualityGate(min_rows, max_null_rate)
    # Safe to broadcast: one timestamp per hour (under 9,000 a year), regardless of landing volume.
    passing_hours = F.broadcast(
        gate.judge(counts).filter(F.col("validation") == PASSED).select("landing_hour")
    )
    published = warehouse.table("customer_hours_published", partition_by="landing_hour")
    held = warehouse.table("customer_hours_held", partition_by="landing_hour")
    staged = published.stage(landings.join(passing_hours, "landing_hour", "left_semi"))
    held.replace_partitions(
        landings.join(passing_hours, "landing_hour", "left_anti"),
        period.start,
        period.last_start,
    )
    published.replace_partitions(staged, period.start, period.last_start)

    published_counts = staged.rows.groupBy("landing_hour").agg(
        F.count("*").alias("published_rows")
    )
    results_table = warehouse.table("customer_hour_verdicts", key=["landing_hour"])
    results_table.upsert(
        gate.judge(
            period.fill(counts.join(published_counts, "landing_hour", "left"))
        ).select(
            "landing_hour",
            "row_count",
            "null_emails",
            "null_rate",
            "validation",
            "published_rows",
        )
    )
    return results_table.read().filter(period.contains(F.col("landing_hour")))


def customer_row_quarantine(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Split the raw customers into valid and quarantined rows, and return the latter with all failure reasons.

    A valid row has an id, a plausible email, a known status and a `created_at` no later than `run_time`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    checked = read_table(spark, source, "customers_raw").withColumn(
        "reasons", failed_row_rules(run_time)
    )
    staged_valid = warehouse.table("customers_usable").stage(
        checked.filter(F.col("reasons") == "").drop("reasons")
    )
    quarantined = warehouse.publish(
        "customers_quarantine", checked.filter(F.col("reasons") != "").hint("rebalance")
    )
    warehouse.publish("customers_usable", staged_valid)
    return quarantined


def customer_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate customer ids, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_keys(
        read_table(spark, source, "customers_raw"), "customer_id"
    )
