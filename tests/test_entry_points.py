"""Test the CLI and scheduled runs."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from headgate import jobs
from headgate.cli import main
from headgate.ml.registry import ModelRegistry
from headgate.plans.customers.report import REPORT
from headgate.plans.operations import scheduled_run
from headgate.storage.warehouse import Warehouse
from tests.support import Stopped, assert_matches_sql, collect_sorted


def test_failed_gate_exits_with_error_message(spark, empty_source, warehouse, capsys):
    args = [
        "customer_report_job",
        "--source",
        empty_source,
        "--warehouse",
        warehouse.root,
    ]
    assert main(args) == 1
    assert capsys.readouterr().err.endswith(
        "Row count 0 is below minimum threshold of 1,000\n"
    )
    assert not warehouse.table(REPORT).exists()

    assert main([*args, "--min-rows", "0"]) == 0
    assert warehouse.table(REPORT).exists()


def test_cli_passes_options_to_job_and_writes_output(spark, awkward_source, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "user_session_features",
                "--source",
                awkward_source,
                "--gap",
                "2h",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    expected_df = jobs.user_session_features(
        spark, awkward_source, gap=timedelta(hours=2)
    )
    assert collect_sorted(spark.read.parquet(output_path)) == collect_sorted(
        expected_df
    )


def test_cli_accepts_json_rules(spark, awkward_source, warehouse, capsys):
    rule = """{"name": "no_pending", "observed": "count_if(status = 'pending')", "threshold": 0}"""
    assert (
        main(
            [
                "gated_publish",
                "--source",
                awkward_source,
                "--warehouse",
                warehouse.root,
                "--rules",
                rule,
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.endswith("no_pending should be at most 0\n")


def test_streaming_command_processes_each_source_file_once(
    spark, awkward_source, warehouse
):
    for _ in range(2):
        assert (
            main(
                [
                    "stream_hourly_event_counts",
                    "--source",
                    awkward_source,
                    "--warehouse",
                    warehouse.root,
                ]
            )
            == 0
        )
    assert_matches_sql(
        warehouse.read("hourly_event_counts"),
        jobs.stream_hourly_event_counts,
        awkward_source,
    )
    assert warehouse.table("hourly_event_counts").version().number == 1


def test_scheduled_job_requires_run_time(capsys):
    with pytest.raises(SystemExit):
        main(["churn_daily_job", "--source", "in", "--warehouse", "out"])
    assert "required: --run-time" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", [[], *([job.__name__] for job in jobs.JOBS)], ids=str
)
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0


def test_resumed_run_skips_completed_steps(spark, sample_source, warehouse):
    def run():
        return jobs.scheduled_run_resume(
            spark, sample_source, warehouse=Warehouse(spark, warehouse.root, run_id=1)
        )

    for step in (
        "validate_for_report",
        "publish_report",
        "publish_features",
        "retrain",
    ):
        with patch.object(scheduled_run, step, side_effect=Stopped), pytest.raises(
            Stopped
        ):
            run()
    assert_matches_sql(run(), jobs.scheduled_run_resume, sample_source)
    assert_matches_sql(run(), jobs.scheduled_run_resume, sample_source)

    assert_matches_sql(warehouse.read(REPORT), jobs.customer_report_job, sample_source)
    assert [
        warehouse.table(name).version().number
        for name in (REPORT, "clickstream_features")
    ] == [1, 1]
    assert ModelRegistry(warehouse).in_use() == 1


def test_failed_step_blocks_only_downstream_steps_and_is_retried(
    spark, empty_source, warehouse
):
    def run_and_get_states(**options):
        result = jobs.scheduled_run_resume(
            spark, empty_source, warehouse=warehouse, min_rows=0, **options
        )
        return [row.state for row in result.collect()]

    with patch.object(
        scheduled_run, "publish_features", side_effect=OSError("disk full")
    ):
        assert run_and_get_states(chains=["clickstream", "customers"]) == [
            "succeeded",
            "failed",
            "blocked",
            *["succeeded"] * 3,
        ]
    assert run_and_get_states(chains=["clickstream"]) == [
        "succeeded",
        "succeeded",
        "skipped",
    ]
