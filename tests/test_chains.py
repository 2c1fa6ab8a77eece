"""Tests for end-to-end pipelines and table maintenance jobs. All input, including malformed lines, is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from headgate import jobs
from headgate.cli import main
from headgate.equivalent_sql import get_equivalent_sql
from headgate.functions.timestamps import DAY, HOUR, MICROSECOND
from headgate.operators.quality import QualityGate
from headgate.plans.operations.refresh import refresh_tables
from headgate.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_duckdb_query,
    collect_sorted,
    run_with_crash_after_each_commit,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

START = datetime(2024, 2, 3, 6)


def make_feed_line(line_id, hour_offset, text):
    return line_id, "crm", f"{line_id}.csv", "csv", START + hour_offset * HOUR, 2, text


def make_stream_record(offset, event_id, page_url, arrived_at=START):
    payload = {
        "event_id": event_id,
        "user_id": "u",
        "page_url": page_url,
        "event_timestamp": "2024-02-03T06:00:00Z",
    }
    return 0, offset, arrived_at, json.dumps(payload)


def test_hourly_pipeline_on_sample_matches_sequential_hourly_runs(spark, sample_source):
    lines = run_duckdb_query(
        sample_source,
        f"FROM ({get_equivalent_sql(jobs.customer_file_ingest)}) ORDER BY 3, 1",
    ).fetchall()
    raw = run_duckdb_query(
        sample_source,
        "FROM customers_raw ORDER BY created_at DESC, email DESC, name DESC, status DESC",
    )
    raw, report, expected = raw.fetchall()[::-1], (None,) * 3, []
    for hour in sorted(
        {row[2].replace(minute=0, second=0, microsecond=0) for row in lines}
    ):
        batch = [row for row in lines if hour <= row[2] < hour + HOUR]
        raw += (loaded := [row[4:] for row in batch if row[3] == "loaded"])
        null_rate = sum(row[2] is None for row in raw) / len(raw)
        quality_status = (
            "failed_row_count"
            if len(raw) < 12_300
            else "failed_null_rate" if null_rate > 0.05 else "passed"
        )
        if quality_status == "passed":
            latest = {row[0]: row for row in raw if row[0] is not None}.values()
            report = (
                len(latest),
                sum(row[3] == "active" for row in latest),
                sum(row[2] is None for row in latest),
            )
        expected.append(
            (
                hour,
                len(loaded),
                len(batch) - len(loaded),
                len(raw),
                null_rate,
                quality_status,
                *report,
            )
        )
    assert expected[0][-1] is None and expected[-1][-1] is not None
    assert_same_rows(
        jobs.customer_files_to_report_job(
            spark, sample_source, min_rows=12_300
        ).collect(),
        expected,
    )


def test_hourly_pipeline_defers_failed_batches_and_late_data_to_next_passing_run(
    spark, growing_source, warehouse
):
    def run_job():
        options = {
            "warehouse": Warehouse(spark, warehouse.root, schema="hourly"),
            "min_rows": 2,
            "max_null_rate": 0.3,
        }
        return jobs.customer_files_to_report_job(spark, growing_source.path, **options)

    lines = [
        make_feed_line(1, 0, "b,,b@x,active,"),
        make_feed_line(2, 0, "cut off"),
        make_feed_line(3, 1, "a,,,inactive,"),
    ]
    growing_source.add(
        customers_raw=[("a", None, "a@x", "active", None)], customer_feed_lines=lines
    )
    expected = [
        (START, 1, 1, 2, 0.0, "passed", 2, 2, 0),
        (START + HOUR, 1, 0, 3, 1 / 3, "failed_null_rate", 2, 2, 0),
    ]
    assert collect_sorted(run_with_crash_after_each_commit(run_job)[0]) == expected
    assert collect_sorted(
        spark.sql("SELECT status, customers FROM hourly.customer_summary_latest")
    ) == [("active", 2)]

    growing_source.add(
        customer_feed_lines=[
            make_feed_line(4, 0, "c,,c@x,active,"),
            make_feed_line(5, 2, ",,d@x,active,"),
        ]
    )
    expected.append((START + 2 * HOUR, 1, 0, 5, 0.2, "passed", 3, 2, 1))
    assert collect_sorted(run_job()) == collect_sorted(run_job()) == expected
    assert spark.table("hourly.customers_raw_loaded").count() == 5
    current_df = spark.sql("SELECT customer_id, status FROM hourly.customers_current")
    assert collect_sorted(current_df) == [
        ("a", "inactive"),
        ("b", "active"),
        ("c", "active"),
    ]
    assert warehouse.table("customer_summary_latest").version().notes["data_version"]


def test_event_pipeline_counts_events_exactly_once_across_crashes_and_late_data(
    spark, growing_source, warehouse
):
    def run_job():
        daily_warehouse = Warehouse(spark, warehouse.root, schema="daily")
        return jobs.clickstream_broker_to_features_job(
            spark, growing_source.path, warehouse=daily_warehouse, replay_batches=0
        )

    records = [
        make_stream_record(1, "raw", "/resent"),
        make_stream_record(2, "new", "/b"),
    ]
    growing_source.add(
        clickstream_raw=[("raw", "u", "click", "/a", START)], stream_records=records
    )
    assert collect_sorted(
        run_with_crash_after_each_commit(run_job)[0].select(
            "total_events", "unique_pages"
        )
    ) == [(2, 2)]
    growing_source.add(
        8,
        stream_records=[
            make_stream_record(3, "new", "/resent"),
            make_stream_record(0, "old", "/a", START - 30 * DAY),
        ],
    )
    run_job()
    assert collect_sorted(
        spark.sql("SELECT total_events, unique_pages FROM daily.clickstream_features")
    ) == [(3, 2)]
    assert collect_sorted(
        spark.sql("SELECT event_id FROM daily.clickstream_merged")
    ) == [("new",), ("old",), ("raw",)]


def test_only_tables_whose_input_changed_are_rebuilt(spark, make_source):
    customer = ("c", None, "c@x", "active", None)
    event = ("e", "u", "click", "/", START)
    landings = [(1, 1, "crm", START, *customer)]
    arrivals = [(*event, START)]
    source = make_source(
        customers_raw=[customer],
        customer_landings=landings,
        clickstream_raw=[event],
        clickstream_arrivals=arrivals,
    )
    rows = (
        jobs.versioned_refresh_job(spark, source, min_rows=2)
        .orderBy("table_name", "run_no")
        .collect()
    )
    assert [row[2:6] for row in rows] == [
        *[(1, "published", 1, 1), (2, "published", 2, 1), (2, "skipped", 2, 1)],
        *[
            (1, "blocked", None, None),
            (1, "blocked", None, None),
            (2, "published", 3, 1),
        ],
    ]
    assert (
        rows[1][6:] == rows[2][6:]
        and not {*rows[0][6:]} & {*rows[1][6:]}
        and rows[3][6:] == (None, None)
    )


def test_refresh_is_not_skipped_after_value_change_or_write_by_another_job(
    spark, empty_source, warehouse
):
    def run_refresh(*pages):
        events_df = make_df(
            spark,
            [("e", "u", "click", page, START) for page in pages],
            "clickstream_raw",
        )
        return (
            refresh_tables(
                warehouse,
                1,
                make_df(spark, [], "customers_raw"),
                events_df,
                QualityGate(),
            )
            .collect()[1]
            .action
        )

    assert [
        run_refresh("/a", "/b"),
        run_refresh("/b", "/a"),
        run_refresh("/a", "/c"),
    ] == ["published", "skipped", "published"]
    jobs.feature_table_job(spark, empty_source, warehouse=warehouse)
    assert run_refresh("/a", "/c") == "published"


def test_scheduled_refresh_rebuilds_only_tables_with_new_input(
    spark, growing_source, warehouse, capsys
):
    def run_refresh(run_no, **new_rows):
        path_args = [
            "--source",
            growing_source.add(**new_rows),
            "--warehouse",
            warehouse.root,
        ]
        exit_code = main(
            ["refresh", *path_args, "--run-no", str(run_no), "--min-rows", "2"]
        )
        tables = map(
            warehouse.table, ("customer_summary_latest", "clickstream_features")
        )
        return exit_code, *(
            table.version().notes.get("built_in_run") for table in tables
        )

    customer = ("c", "n", "n@example.com", "active", START)
    event = ("e", "u", "click", "/", START)
    assert run_refresh(1, customers_raw=[customer], clickstream_raw=[event]) == (
        1,
        None,
        1,
    )
    assert "Row count 1 is below minimum threshold of 2" in capsys.readouterr().err
    assert run_refresh(2, customers_raw=[customer]) == (0, 2, 1)
    assert run_refresh(3, clickstream_raw=[event]) == (0, 2, 3)
    assert warehouse.read("clickstream_features").first().total_events == 2


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, make_source, warehouse
):
    def make_event(user_id, timestamp):
        return "e", user_id, "click", "/", timestamp

    raw_events = [
        make_event("a", START),
        make_event("a", START),
        make_event(None, None),
        make_event("a", START - DAY),
    ]
    arrivals = [
        (*make_event("b", START), START),
        (*make_event("a", START), START + HOUR),
        (*make_event("a", None), START + HOUR),
    ]
    source = make_source(clickstream_raw=raw_events, clickstream_arrivals=arrivals)
    assert collect_sorted(
        jobs.event_table_compaction_job(spark, source, warehouse=warehouse).drop(
            "bytes_before"
        )
    ) == [
        (None, 2, 2, 1, 2, 1, True),
        (date(2024, 2, 2), 1, 1, 1, 1, 1, False),
        (date(2024, 2, 3), 3, 4, 2, 3, 1, True),
    ]
    assert len(list(Path(urlparse(warehouse.root).path).rglob("*.parquet"))) == 3
    rerun_df = jobs.event_table_compaction_job(spark, source, warehouse=warehouse)
    assert collect_sorted(rerun_df.select("row_count", "compacted")) == [
        (1, False),
        (2, False),
        (4, False),
    ]


def test_cli_compacts_arbitrary_table(spark, warehouse):
    table = warehouse.table("numbers", key=["id"])
    for num_rows in (2, 3):
        table.upsert(spark.range(num_rows))
    assert main(["compact", "--warehouse", warehouse.root, "--table", "numbers"]) == 0
    assert collect_sorted(spark.read.parquet(*table.locations()).select("id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_pipelines_return_no_rows_for_empty_input(spark, empty_source):
    pipelines = (
        jobs.customer_files_to_report_job,
        jobs.clickstream_broker_to_features_job,
        jobs.event_table_compaction_job,
    )
    assert [job(spark, empty_source).count() for job in pipelines] == [0, 0, 0]


def test_consecutive_missed_runs_are_grouped_into_gaps(spark, make_source):
    step_events = [
        (1, "land_customers", 1 * HOUR),
        (1, "customer_report", 2 * HOUR),
        (1, "land_events", 3 * HOUR),
    ]
    step_events += [
        (2, "validate_customers", 5 * HOUR - MICROSECOND),
        (3, "other", 5 * HOUR),
    ]
    step_events += [(4, "land_customers", -MICROSECOND)]
    messages = [
        (message_id, 7, run_id, step, START + offset, None)
        for message_id, (run_id, step, offset) in enumerate(step_events)
    ]
    schedules = [
        (1, 7, "customers", 1, START, START + 5 * HOUR),
        (2, 7, "clickstream", 24, START, None),
        (3, 8, "clickstream", 24, START - DAY, None),
        (4, 8, "customers", 24, START + MICROSECOND, None),
    ]
    source = make_source(run_messages=messages, run_schedules=schedules)
    gaps_df = jobs.run_schedule_gaps(spark, source)
    assert sorted(gaps_df.drop("tenant_id", "chain").collect()) == [
        (1, START, START, 1),
        (1, START + 2 * HOUR, START + 3 * HOUR, 2),
        (1, START + 5 * HOUR, START + 5 * HOUR, 1),
        (3, START - DAY, START, 2),
    ]
    assert_matches_sql(gaps_df, jobs.run_schedule_gaps, source)
