"""Tests that run each job on a small synthetic dataset and check hand-calculated results."""

from datetime import date, datetime
from math import log

import pytest

from headgate import jobs
from headgate.functions.timestamps import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK
from headgate.plans.defaults import CUTOFF, RUN_TIME
from tests.support import collect_sorted

MONDAY = datetime(2024, 1, 8)


def make_event(user="u", time=MONDAY, kind="click", page="/", event_id="e"):
    return event_id, user, kind, page, time


def make_customer(customer_id="c", email=None, name="Ann", status="active"):
    return customer_id, name, email, status, None


def make_landings(*rows):
    """Build customer landing rows from `(delivery, source, hour, customer)` tuples."""
    return [
        (index, *metadata, MONDAY + hour * HOUR, *record)
        for index, (*metadata, hour, record) in enumerate(rows)
    ]


def test_schema_drift(spark, make_source):
    payloads = [
        '{"status": "active"}',
        '{"status": 1, "tier": {"name": "gold"}}',
        "[1]",
    ]
    lines = [
        (hour, "app", "a.json", "json", MONDAY + hour * HOUR, 1, payload)
        for hour, payload in enumerate(payloads)
    ]
    assert collect_sorted(
        jobs.feed_schema_drift(spark, make_source(customer_feed_lines=lines)).drop(
            "last_landed"
        )
    ) == [
        ("app", "status", "number", 1, 0.5, MONDAY + HOUR, "wrong_type"),
        ("app", "status", "string", 1, 0.5, MONDAY, "expected"),
        ("app", "tier", "object", 1, 0.5, MONDAY + HOUR, "new_field"),
    ]


def test_delivery_reconciliation(spark, make_source):
    declared_counts = [
        (1, 0, 9),
        (1, 1, 2),
        (2, 0, 3),
        (3, 0, 2),
        (4, 0, 0),
        (5, 0, None),
    ]
    source = make_source(
        customer_deliveries=[
            (delivery_id, "crm", MONDAY + hour * HOUR, row_count)
            for delivery_id, hour, row_count in declared_counts
        ],
        customer_landings=make_landings(
            *[
                (delivery_id, "crm", 0, make_customer())
                for delivery_id in (1, 1, 3, 4, 5, 6)
            ]
        ),
    )
    assert collect_sorted(jobs.delivery_reconciliation(spark, source)) == [
        (1, 2, 2, 2, 0, "complete"),
        (2, 1, 3, 0, -3, "missing"),
        (3, 1, 2, 1, -1, "short"),
        (4, 1, 0, 1, 1, "excess"),
        (5, 1, None, 1, None, "undeclared"),
        (6, 0, None, 1, None, "unannounced"),
    ]


def test_source_null_rates(spark, make_source):
    rows = make_landings(
        (1, "app", 0, make_customer()),
        (1, "app", 0, make_customer(email="  ")),
        (2, "crm", 0, make_customer(email="\t")),
    )
    rates_df = jobs.source_null_rates(spark, make_source(customer_landings=rows))
    assert collect_sorted(
        rates_df.filter("column_name = 'email'").drop("column_name")
    ) == [
        ("app", 2, 1, 1, 0.5, True),
        ("crm", 1, 0, 0, 0.0, False),
        (None, 3, 1, 1, 1 / 3, True),
    ]


def test_source_delivery_gaps(spark, make_source):
    rows = make_landings(
        (1, "app", 0, make_customer()),
        (2, "app", 3.5, make_customer()),
        (3, "crm", 1, make_customer()),
    )
    assert collect_sorted(
        jobs.source_delivery_gaps(spark, make_source(customer_landings=rows))
    ) == [
        ("app", MONDAY + HOUR, MONDAY + 3 * HOUR, 2, False),
        ("crm", MONDAY, MONDAY + HOUR, 1, False),
        ("crm", MONDAY + 2 * HOUR, MONDAY + 4 * HOUR, 2, True),
    ]


def test_landing_volume_anomalies(spark, make_source):
    counts = [2] * 24 + [0, 1, 6, 7]
    rows = make_landings(
        *[
            (1, "crm", hour, make_customer())
            for hour, count in enumerate(counts)
            for _ in range(count)
        ]
    )
    results = sorted(
        jobs.landing_volume_anomalies(
            spark, make_source(customer_landings=rows)
        ).collect()
    )
    expected = [
        (2, None, "no_baseline"),
        (0, 2.0, "low"),
        (1, 2.0, "normal"),
        (6, 2.0, "normal"),
        (7, 2.0, "high"),
    ]
    assert [row[2:] for row in results[23:]] == expected


def test_identity_clusters(spark, make_source):
    raw_customers = [
        make_customer(*fields)
        for fields in [
            ("c", "x@y"),
            ("b", " X@Y "),
            ("a", "z@y"),
            ("d", "n/a"),
            ("a", "n/a"),
        ]
    ]
    source = make_source(
        customers_raw=raw_customers,
        customer_landings=make_landings((1, "crm", 0, make_customer("b", "z@y"))),
    )
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    assert collect_sorted(jobs.customer_identity_clusters(spark, source)) == expected


def test_duplicate_keys(spark, make_source):
    customers = [make_customer(""), make_customer(None)] * 2 + [
        make_customer("b"),
        make_customer("b", "", status=None),
        make_customer("c"),
    ]
    events = [make_event(event_id="a")] * 2 + [
        make_event(event_id="b"),
        make_event(event_id="b", page="/x"),
        make_event(event_id="c"),
    ]
    source = make_source(customers_raw=customers, clickstream_raw=events)
    exact = (2, 1, "exact", "")
    conflicting = ("b", 2, 2, "conflicting")
    assert collect_sorted(jobs.customer_duplicate_keys(spark, source)) == [
        ("", *exact),
        (*conflicting, "email,status"),
    ]
    assert collect_sorted(jobs.event_duplicate_keys(spark, source)) == [
        ("a", *exact),
        (*conflicting, "page_url"),
    ]


def test_late_event_audit(spark, make_source):
    event_times = [
        None,
        MONDAY + SECOND,
        MONDAY,
        MONDAY - MINUTE,
        MONDAY - DAY - 0.5 * SECOND,
    ]
    audit_df = jobs.late_event_audit(
        spark,
        make_source(
            clickstream_arrivals=[(*make_event(time=ts), MONDAY) for ts in event_times]
        ),
    )
    assert collect_sorted(audit_df.drop("arrival_date")) == [
        ("early", 1, 0.2, 1, -1.0),
        ("minute", 2, 0.4, 2, 60.0),
        ("older", 1, 0.2, 1, 86400.5),
        ("unknown", 1, 0.2, 0, None),
    ]


def test_conversion_funnel(spark, make_source):
    steps = [
        ("a", 0, "page_view"),
        ("a", 1, "click"),
        ("a", 2, "purchase"),
        ("b", 0, "page_view"),
        ("b", 0, "click"),
    ]
    source = make_source(
        clickstream_raw=[
            make_event(user, MONDAY + hour * HOUR, event_type)
            for user, hour, event_type in steps
        ]
    )
    expected = [
        (1, "page_view", 2, None),
        (2, "click", 1, 0.5),
        (3, "signup", 0, 0.0),
        (4, "purchase", 0, None),
    ]
    assert collect_sorted(jobs.conversion_funnel(spark, source)) == expected


def test_retention_cohorts(spark, make_source):
    events = [
        make_event("a"),
        make_event("a", MONDAY + 2 * WEEK),
        make_event("b", MONDAY + 6 * DAY),
        make_event("c", MONDAY - SECOND),
    ]
    assert collect_sorted(
        jobs.retention_cohorts(spark, make_source(clickstream_raw=events))
    ) == [
        (date(2024, 1, 1), 0, 1, 1, 1.0),
        (date(2024, 1, 8), 0, 2, 2, 1.0),
        (date(2024, 1, 8), 2, 2, 1, 0.5),
    ]


def test_feature_drift(spark, make_source):
    events = [
        make_event(time=CUTOFF - WEEK),
        make_event(time=CUTOFF),
        make_event(time=RUN_TIME),
        make_event(time=RUN_TIME),
    ]
    drift = {
        row.feature: row[1:]
        for row in jobs.feature_drift(
            spark, make_source(clickstream_raw=events)
        ).collect()
    }
    assert drift["clicks"] == (1, 1, 1.0, 2.0, pytest.approx(2 / 9 * log(2)), False)
    assert drift["signups"] == (1, 1, 0.0, 0.0, 0.0, False)


def test_partial_backfill_overwrites_only_requested_days(spark, make_source, warehouse):
    events = [
        make_event(time=RUN_TIME - 2 * DAY),
        make_event(time=RUN_TIME - DAY + MICROSECOND, page="/x"),
    ]
    jobs.user_features_backfill(
        spark, make_source(clickstream_raw=events), warehouse=warehouse, days=4
    )
    source = make_source(clickstream_raw=events * 3)
    jobs.user_features_backfill(
        spark, source, warehouse=warehouse, last_run=RUN_TIME - DAY, days=1
    )
    snapshots_df = warehouse.read("clickstream_feature_snapshots").selectExpr(
        "day(as_of)", "total_events", "unique_pages"
    )
    assert collect_sorted(snapshots_df) == [(29, 1, 1), (30, 3, 1), (31, 2, 2)]


def test_feature_preview(spark, make_source):
    source = make_source(
        clickstream_raw=[
            make_event(user) for user in [*"lkjihgfedcba", "Z", None, None]
        ]
    )
    preview = jobs.feature_preview(spark, source).collect()
    assert [row.user_id for row in preview] == [None, "Z", *"abcdefgh"]
    assert preview[0] == (None, 2, 0, 2, 0, 0, 1, MONDAY, MONDAY)


def test_feature_table_replace(spark, make_source):
    source = make_source(
        clickstream_raw=[make_event()],
        clickstream_arrivals=[(*make_event(), MONDAY), (*make_event(None), MONDAY)],
    )
    assert collect_sorted(jobs.feature_table_replace(spark, source)) == [
        (1, 1, 8, 1, False),
        (2, 2, 8, 3, True),
    ]


def test_churn_training_set(spark, make_source):
    post_cutoff_events = [
        make_event("stays", RUN_TIME, page="/x"),
        make_event("leaves", RUN_TIME + MICROSECOND),
        make_event("new", RUN_TIME),
    ]
    source = make_source(
        clickstream_raw=[
            make_event("stays", CUTOFF),
            make_event("leaves", kind="signup"),
            make_event(None),
            *post_cutoff_events,
        ]
    )
    assert collect_sorted(jobs.churn_training_set(spark, source)) == [
        ("leaves", 1, 0, 0, 1, 0, 1, MONDAY, MONDAY, 1),
        ("stays", 1, 0, 1, 0, 0, 1, CUTOFF, CUTOFF, 0),
    ]


def test_feature_label_statistics(spark, make_source):
    events = [
        make_event("a", CUTOFF - DAY),
        make_event("b", CUTOFF - 3 * DAY),
        make_event("c", CUTOFF - DAY),
        make_event("c", RUN_TIME),
    ]
    rows = jobs.feature_label_statistics(
        spark, make_source(clickstream_raw=events)
    ).collect()
    statistics = {row.feature: row[1:] for row in rows}
    assert statistics["idle_days"] == (2, 1, 2.0, 1.0, 0.75)
    assert statistics["clicks"] == (2, 1, 1.0, 1.0, 0.5)
