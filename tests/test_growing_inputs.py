"""Test rerunning jobs against an existing warehouse after new input arrives."""

from unittest.mock import patch

import pytest

from headgate import jobs
from headgate.functions.timestamps import DAY, HOUR, SECOND, WEEK
from headgate.ml.examples import build_features_as_of
from headgate.ml.registry import ModelRegistry
from headgate.operators.quality import CheckFailed
from headgate.plans.defaults import CUTOFF, RUN_TIME
from headgate.plans.features.table import FEATURE_TABLE
from headgate.plans.operations import scheduled_run
from headgate.sources.tables import read_all_events
from headgate.storage.tables import Table
from headgate.storage.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import Stopped, StreamStopped, assert_same_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("two_partitions")

STREAMS = {
    jobs.clickstream_stream_ingest: "stream_records",
    jobs.stream_customer_summary: "customer_landings",
    jobs.stream_hourly_event_counts: "clickstream_arrivals",
    jobs.stream_inactivity_alerts: "clickstream_raw",
    jobs.stream_null_rate_monitor: "customer_landings",
    jobs.stream_user_features: "clickstream_arrivals",
    jobs.stream_user_sessions: "clickstream_arrivals",
}


def make_event(time, user="u", page="/"):
    return "e", user, "click", page, time


def test_incremental_features_include_arrivals_at_or_before_high_water_mark(
    spark, growing_source, warehouse
):
    for arrival_times in ([RUN_TIME], [RUN_TIME, RUN_TIME - SECOND], []):
        source = growing_source.add(
            clickstream_arrivals=[(*make_event(RUN_TIME), ts) for ts in arrival_times]
        )
        features_df = jobs.user_features_incremental(spark, source, warehouse=warehouse)
    assert collect_sorted(features_df.select("total_events", "unique_pages")) == [
        (3, 1)
    ]


def test_streaming_scores_update_when_scoring_time_advances(
    spark, growing_source, warehouse
):
    def run_scoring(days):
        options = {
            "warehouse": warehouse,
            "scoring_time": RUN_TIME + days * DAY,
            "replay_batches": 0,
        }
        return jobs.stream_churn_scores(spark, growing_source.path, **options)

    def make_arrivals(*events):
        return [
            (*make_event(RUN_TIME + days * DAY, user, f"/{days}"), RUN_TIME)
            for user, days in events
        ]

    history = [
        *generate_edge_case_tables()["clickstream_raw"],
        make_event(RUN_TIME + DAY, "early", "/history"),
    ]
    growing_source.add(
        clickstream_raw=history,
        clickstream_arrivals=make_arrivals(("early", 0), ("idle", 0), ("fast", 2)),
    )
    assert collect_sorted(run_scoring(0).select("user_id", "total_events")) == [
        ("early", 1),
        ("idle", 1),
    ]

    growing_source.add(
        8, clickstream_arrivals=make_arrivals(("early", 1), ("early", 2), ("never", 9))
    )
    original_upsert = Table.upsert

    def fail_on_scores_upsert(table, df, load=None, **kwargs):
        if load and load.name == "churn_scores_live":
            raise StreamStopped
        original_upsert(table, df, load, **kwargs)

    with patch.object(Table, "upsert", fail_on_scores_upsert), pytest.raises(
        Exception, match="StreamStopped"
    ):
        run_scoring(1)
    stream_scores_df = run_scoring(3)
    features_df = build_features_as_of(
        read_all_events(spark, growing_source.path), RUN_TIME + 3 * DAY
    )
    batch_scores_df = (
        ModelRegistry(warehouse)
        .load()
        .score(features_df)
        .select(stream_scores_df.columns)
    )
    assert collect_sorted(stream_scores_df.select("user_id", "total_events")) == [
        ("early", 4),
        ("fast", 1),
        ("idle", 1),
    ]
    assert_same_rows(
        stream_scores_df.collect(),
        batch_scores_df.join(stream_scores_df, "user_id", "left_semi").collect(),
    )
    with pytest.raises(ValueError, match="cannot go back"):
        run_scoring(2)


@pytest.mark.parametrize("step", ["publish_features", "retrain"])
def test_run_resumed_after_new_events_matches_uninterrupted_run(
    spark, growing_source, warehouse, step
):
    def run():
        reopened_warehouse = Warehouse(spark, warehouse.root, run_id=1)
        return jobs.scheduled_run_resume(
            spark,
            growing_source.path,
            warehouse=reopened_warehouse,
            chains=["clickstream"],
        )

    growing_source.add(
        clickstream_raw=[
            make_event(CUTOFF, "leaves"),
            make_event(CUTOFF, "stays"),
            make_event(RUN_TIME, "stays"),
        ]
    )
    with patch.object(scheduled_run, step, side_effect=Stopped), pytest.raises(Stopped):
        run()
    growing_source.add(clickstream_raw=[make_event(CUTOFF - HOUR, "late")])
    expected = [
        ("raw", "succeeded", 3),
        ("features", "succeeded", 2),
        ("train", "succeeded", 2),
    ]
    assert [row[1:] for row in run().collect()] == expected


def test_step_health_reports_failed_and_blocked_steps(spark, empty_source, warehouse):
    jobs.scheduled_run_resume(
        spark, empty_source, warehouse=warehouse, chains=["customers"]
    )
    health_df = jobs.run_step_health(spark, f"warehouse:{warehouse.root}")
    assert collect_sorted(
        health_df.selectExpr("step", "failed_runs", "last_success_at IS NOT NULL")
    ) == [
        ("customer_report", 1, False),
        ("land_customers", 0, True),
        ("validate_customers", 1, False),
    ]


def test_stale_feature_table_fails_freshness_check_and_is_not_modified(
    spark, growing_source, warehouse
):
    jobs.feature_table_job(
        spark,
        growing_source.add(clickstream_raw=[make_event(CUTOFF)]),
        warehouse=warehouse,
    )
    source = growing_source.add(
        clickstream_arrivals=[(*make_event(RUN_TIME), RUN_TIME)]
    )
    with pytest.raises(CheckFailed, match="not ready"):
        jobs.feature_freshness_check(spark, source, warehouse=warehouse, strict=True)
    rerun_df = jobs.feature_freshness_check(spark, source, warehouse=warehouse)
    assert collect_sorted(rerun_df) == [
        ("current", RUN_TIME, RUN_TIME, 0, 0, True, True, True),
        ("previous", RUN_TIME, CUTOFF, 0, 1, False, False, False),
    ]
    assert warehouse.table(FEATURE_TABLE).version().number == 1
    assert [report["passed"] for report in warehouse.log.reports("check_features")] == [
        False,
        False,
    ]


def test_promotion_skips_placeholder_model_and_rejects_label_leakage(
    spark, empty_source, awkward_source, warehouse
):
    jobs.churn_model_promotion(spark, empty_source, warehouse=warehouse)
    assert ModelRegistry(warehouse).in_use() is None
    scores_df = jobs.churn_batch_scores(spark, awkward_source, warehouse=warehouse)
    assert scores_df.select("probability").distinct().count() > 1

    with pytest.raises(CheckFailed, match=f"labels up to {CUTOFF + WEEK}"):
        jobs.churn_model_promotion(spark, awkward_source, warehouse=warehouse)


def test_fit_raises_on_non_convergence(spark, awkward_source, monkeypatch):
    monkeypatch.setattr("headgate.ml.model.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        jobs.churn_odds_ratios(spark, awkward_source)
