"""Test the customer quality gate and verify that a failed gate blocks publishing."""

from datetime import datetime

import pytest

from headgate.functions.timestamps import HOUR
from headgate.operators.quality import CheckFailed, QualityGate, Rule, min_rows_rule
from headgate.plans.customers.report import (
    REPORT,
    customer_report_job,
    customer_summary,
    hourly_report_backfill,
)
from headgate.plans.customers.validation import (
    customer_row_quarantine,
    customer_validation_gate,
    gated_publish,
    hourly_validation,
)
from headgate.sources.tables import read_table
from tests.support import assert_same_rows, make_df, sort_rows, collect_sorted

START = datetime(2024, 2, 1)


def make_customers(count, null_emails=0, status="active"):
    return [
        (f"c{i}", "Ann", None if i < null_emails else "", status, START)
        for i in range(count)
    ]


def make_landings(*hourly_batches):
    rows = [
        (START + hour * HOUR, *customer)
        for hour, batch in enumerate(hourly_batches)
        for customer in batch
    ]
    return [(i, 1, "crm", *row) for i, row in enumerate(rows)]


def test_gate_thresholds_and_messages(spark):
    cases = {
        (0, 0): ("failed_row_count", "Row count 0 is below minimum threshold of 1,000"),
        (999, 999): (
            "failed_row_count",
            "Row count 999 is below minimum threshold of 1,000",
        ),
        (1000, 50): ("passed", None),
        (1000, 51): ("failed_null_rate", "Null rate 5.1% exceeds maximum of 5%"),
        (2000, 145): ("failed_null_rate", "Null rate 7.3% exceeds maximum of 5%"),
        (10**13, 5 * 10**11 + 1): (
            "failed_null_rate",
            "Null rate 5.0% exceeds maximum of 5%",
        ),
    }
    results = (
        QualityGate()
        .explain(make_df(spark, list(cases), "row_count bigint, null_emails bigint"))
        .collect()
    )
    assert {
        (row.row_count, row.null_emails): (row.validation, row.message)
        for row in results
    } == cases


def test_strict_gate_logs_result_before_raising(spark, make_source, warehouse):
    source = make_source(customers_raw=make_customers(1200, 30))
    with pytest.raises(
        CheckFailed, match="^Row count 1,200 is below minimum threshold of 2,000$"
    ):
        customer_validation_gate(
            spark, source, warehouse=warehouse, min_rows=2000, strict=True
        )
    (report,) = warehouse.log.reports("validate_customers")
    assert (report["row_count"], report["null_rate"], report["validation"]) == (
        1200,
        0.025,
        "failed_row_count",
    )


def test_failed_gate_preserves_previous_report(spark, make_source, warehouse):
    published = collect_sorted(
        customer_report_job(
            spark,
            make_source(customers_raw=make_customers(1000, 50)),
            warehouse=warehouse,
        )
    )
    assert published == [("active", 1000, 50, 0.05, START, START, 1.0)]

    assert customer_report_job(
        spark, make_source(customers_raw=make_customers(1000, 51)), warehouse=warehouse
    ).isEmpty()
    assert collect_sorted(warehouse.read(REPORT)) == published
    assert [
        report["status"] for report in warehouse.log.reports("customer_report")
    ] == ["generated", "blocked"]


def test_only_blocking_rules_prevent_publishing(spark, make_source, warehouse):
    duplicated_rows = make_customers(500) * 2
    results_df = gated_publish(
        spark, make_source(customers_raw=duplicated_rows), warehouse=warehouse
    )
    warnings_df = results_df.filter("NOT passed").select(
        "rule", "observed", "published_rows"
    )
    assert collect_sorted(warnings_df) == [("unique_key", 500, 1000)]

    rules = [min_rows_rule(1), Rule("no_pending", "count_if(status = 'pending')", 0)]
    source = make_source(customers_raw=make_customers(3, status="pending"))
    with pytest.raises(CheckFailed, match="no_pending"):
        gated_publish(spark, source, warehouse=warehouse, rules=rules, strict=True)
    assert collect_sorted(warehouse.read("customers_validated")) == sort_rows(
        duplicated_rows
    )
    stored_results_df = warehouse.read("customers_validated_verdicts")
    assert collect_sorted(stored_results_df.select("rule", "passed")) == [
        ("min_rows", True),
        ("no_pending", False),
    ]


def test_rerun_overwrites_only_requested_hours(spark, make_source, warehouse):
    def count_rows_by_hour(table):
        return {
            hour.hour: row_count
            for hour, row_count in warehouse.read(table)
            .groupBy("landing_hour")
            .count()
            .collect()
        }

    source = make_source(
        customer_landings=make_landings(
            make_customers(3),
            make_customers(3),
            make_customers(1),
            [],
            make_customers(4),
        )
    )
    hourly_validation(spark, source, warehouse=warehouse, min_rows=3)
    assert count_rows_by_hour("customer_hours_published") == {0: 3, 1: 3, 4: 4}
    assert count_rows_by_hour("customer_hours_held") == {2: 1}

    source = make_source(
        customer_landings=make_landings(
            make_customers(9), make_customers(4, 1), make_customers(5)
        )
    )
    rerun_df = hourly_validation(
        spark, source, warehouse=warehouse, min_rows=3, first_hour=START + HOUR, hours=2
    )
    assert collect_sorted(rerun_df.select("validation", "published_rows")) == [
        ("failed_null_rate", 0),
        ("passed", 5),
    ]
    assert count_rows_by_hour("customer_hours_published") == {0: 3, 2: 5, 4: 4}
    assert count_rows_by_hour("customer_hours_held") == {1: 4}
    assert [
        row[1] for row in collect_sorted(warehouse.read("customer_hour_verdicts"))
    ] == [3, 4, 5, 0, 4]


def test_backfill_writes_reports_for_passing_runs(spark, make_source, warehouse):
    raw_rows = make_customers(2, status=None)
    batches = [
        make_customers(1),
        make_customers(2, status="inactive"),
        [],
        make_customers(1, 1),
    ]
    source = make_source(
        customers_raw=raw_rows, customer_landings=make_landings(*batches)
    )
    results = (
        hourly_report_backfill(spark, source, warehouse=warehouse, min_rows=4)
        .orderBy("run_at")
        .collect()
    )
    assert [row.report_as_of and row.report_as_of.hour for row in results] == [
        None,
        2,
        3,
        3,
    ]

    report = customer_summary(
        spark, make_source(customers_raw=raw_rows + batches[0] + batches[1])
    ).collect()
    expected = [(START + hour * HOUR, *row) for hour in (2, 3) for row in report]
    assert_same_rows(warehouse.read("customer_summary_by_run").collect(), expected)


def test_valid_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, awkward_source, warehouse
):
    for _ in range(2):
        quarantined_df = customer_row_quarantine(
            spark, awkward_source, warehouse=warehouse
        )
    combined_df = warehouse.read("customers_usable").unionByName(
        quarantined_df.drop("reasons")
    )
    assert collect_sorted(combined_df) == collect_sorted(
        read_table(spark, awkward_source, "customers_raw")
    )
