"""Test the demo tables and the expected output of the main jobs on them."""

from collections import Counter

import pytest

from headgate import jobs
from headgate.functions.timestamps import MINUTE
from headgate.plans.defaults import RUN_TIME
from headgate.sources.demo import generate_demo_customers, generate_demo_events
from headgate.storage.warehouse import Warehouse
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def demo(spark, empty_source, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("demo")), schema="demo_tables"
    )
    jobs.customers_seed_job(spark, empty_source, warehouse=warehouse, rows=10)
    jobs.customers_seed_job(spark, empty_source, warehouse=warehouse)
    jobs.clickstream_seed_job(spark, empty_source, warehouse=warehouse)
    return "catalog:demo_tables"


def test_reseeded_customers_overwrite_table_and_pass_validation(spark, demo):
    assert collect_sorted(jobs.customers_profile(spark, demo)) == [(1500, 45, 3.0, 2)]
    assert collect_sorted(jobs.customer_validation_gate(spark, demo)) == [
        (1500, 45, 0.03, "passed", None)
    ]
    report_df = jobs.customer_report_job(spark, demo).select(
        "status", "customers", "null_emails"
    )
    assert collect_sorted(report_df) == [("active", 1200, 36), ("inactive", 300, 9)]


def test_demo_event_type_counts_and_sort_order(spark, demo):
    assert collect_sorted(jobs.clickstream_profile(spark, demo)) == [(5000, 200, 4)]
    counts = jobs.event_type_counts(spark, demo).collect()
    assert counts == [
        ("page_view", 2144),
        ("click", 1428),
        ("purchase", 714),
        ("signup", 714),
    ]


def test_demo_user_features(spark, demo, warehouse):
    features = collect_sorted(jobs.feature_table_job(spark, demo, warehouse=warehouse))
    assert Counter((row[1], row[6]) for row in features) == {(25, 7): 200}
    assert features[0] == (
        "user_001",
        25,
        11,
        7,
        4,
        3,
        7,
        RUN_TIME - 30_200 * MINUTE,
        RUN_TIME - 120 * MINUTE,
    )
    assert features[-1] == (
        "user_200",
        25,
        11,
        8,
        3,
        3,
        7,
        RUN_TIME - 43_079 * MINUTE,
        RUN_TIME - 13_119 * MINUTE,
    )
    (report,) = warehouse.log.reports("build_features")
    assert (report["row_count"], report["feature_count"], report["total_events"]) == (
        200,
        8,
        5000,
    )


def test_ids_exceeding_pad_width_are_not_truncated(spark):
    assert [
        row.customer_id
        for row in generate_demo_customers(spark, 10_000, RUN_TIME).tail(2)
    ] == ["cust_9999", "cust_10000"]
    assert [
        row.event_id for row in generate_demo_events(spark, 100_000, RUN_TIME).tail(2)
    ] == ["evt_99999", "evt_100000"]
