"""Tests for the jobs that monitor runs and event types. All messages, including malformed ones, are synthetic."""

from datetime import datetime

from headgate import jobs
from headgate.functions.timestamps import DAY, MINUTE
from headgate.operators.runs import step_outcomes
from headgate.sources.messages import classify_messages
from tests.support import assert_matches_sql, collect_sorted

START = datetime(2024, 2, 1)

REPORT = '{"kind":"report","metadata":{}}'
ERROR = '{"kind":"log","level":"ERROR"}'
INFO = '{"kind":"log","level":"INFO","metadata":{"passed":false}}'


def make_validation_report(passed):
    return f'{{"kind":"report","metadata":{{"passed":{passed}}}}}'


def run_messages(*runs):
    messages = [
        (run_id, step, body)
        for run_id, run in enumerate(runs)
        for step, bodies in run.items()
        for body in bodies
    ]
    return [
        (index, 1, run_id, step, START + index * MINUTE, body)
        for index, (run_id, step, body) in enumerate(messages)
    ]


def test_gate_breaches_require_an_upstream_failure_in_the_same_chain(
    spark, make_source
):
    messages = run_messages(
        {
            "land_customers": [ERROR],
            "validate_customers": [make_validation_report("false")],
            "customer_report": [INFO, REPORT],
        },
        {
            "validate_customers": [
                make_validation_report('{"raw_value":false,"type":"bool"}')
            ],
            "customer_report": [REPORT],
        },
        {
            "validate_customers": [make_validation_report('"false"'), INFO],
            "customer_report": [REPORT],
        },
        {
            "validate_customers": [ERROR],
            "customer_report": [INFO, None, REPORT[:-1]],
            "train_model": [REPORT],
        },
        {
            "land_events": [REPORT],
            "build_features": [ERROR],
            "unknown": [REPORT],
            "other": [ERROR],
        },
        {"build_features": [ERROR, REPORT, INFO], "train_model": [REPORT]},
    )
    source = make_source(run_messages=messages * 2)
    breaches_df = jobs.run_gate_breaches(spark, source)
    assert collect_sorted(breaches_df.select("run_id", "step", "failed_step")) == [
        (0, "customer_report", "land_customers"),
        (1, "customer_report", "validate_customers"),
    ]
    assert_matches_sql(breaches_df, jobs.run_gate_breaches, source)

    health_df = jobs.run_step_health(spark, source)
    counts = {
        row.step: (row.runs, row.failed_runs, row.silent_runs)
        for row in health_df.collect()
    }
    assert (counts["validate_customers"], counts["customer_report"]) == (
        (4, 3, 0),
        (4, 0, 1),
    )
    assert_matches_sql(health_df, jobs.run_step_health, source)


def test_failed_validation_gate_is_logged_as_a_failed_step(
    spark, empty_source, warehouse
):
    jobs.customer_validation_gate(spark, empty_source, warehouse=warehouse)
    outcomes_df = step_outcomes(classify_messages(warehouse.log.all_messages()))
    assert collect_sorted(outcomes_df.select("step", "outcome")) == [
        ("validate_customers", "failed")
    ]


def test_report_detection_handles_json_escapes(spark, make_source):
    bodies = [
        r'{"kind":"r\u0065port","metadata":{"rows":1}}',
        '{"kind":"log","text":"report","metadata":{"rows":2}}',
    ]
    metrics_df = jobs.latest_run_metrics(
        spark, make_source(run_messages=run_messages({"load": bodies}))
    )
    assert collect_sorted(metrics_df.select("metric", "value_number", "reports")) == [
        ("rows", 1.0, 1)
    ]


def test_renamed_event_type_is_flagged_as_drift_under_both_names(spark, make_source):
    types_by_day = [
        ["click", "page_view"],
        ["click", "page_view"],
        ["tap", "page_view"],
    ]
    events = [
        ("e", "u", event_type, "/", START + day * DAY)
        for day, types in enumerate(types_by_day)
        for event_type in types
    ]
    drift_df = jobs.event_type_drift(spark, make_source(clickstream_raw=events)).filter(
        "verdict IN ('rose', 'fell')"
    )
    last_day = (START + 2 * DAY).date()
    assert collect_sorted(drift_df) == [
        (last_day, "click", 0, 0.0, 0.5, "fell"),
        (last_day, "tap", 1, 0.5, 0.0, "rose"),
    ]
