"""Tests for late, duplicate and out-of-order loads and events."""

import random
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from headgate import jobs
from headgate.functions.timestamps import DAY, HOUR, MINUTE
from headgate.operators.frames import range_partition_filters
from headgate.plans.clickstream.event_table import DeduplicatedEventTable
from headgate.plans.customers.records import CurrentCustomers, CustomerHistory
from headgate.plans.defaults import RUN_TIME
from headgate.sources.schemas import SCHEMAS
from headgate.sources.tables import read_table
from headgate.storage.tables import Load, Table
from headgate.streaming.customers import StreamingCustomerSummary
from headgate.streaming.sessions import InactivityAlerts, StreamingSessions
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    collect_sorted,
)

START = datetime(2024, 2, 1, 6)


def make_event(time, event_id="e", user="u", page="/"):
    return event_id, user, "click", page, time


def make_landing(landing_id, status):
    return (
        landing_id,
        1,
        "crm",
        START + landing_id * HOUR,
        "c",
        "Ann",
        None,
        status,
        None,
    )


def feed(consumer, table_name, batch_id, rows):
    consumer.apply(
        consumer.prepare(make_df(consumer.warehouse.spark, rows, table_name)),
        Load("test", batch_id),
    )


def test_upsert_handles_out_of_order_and_overlapping_loads(
    spark, awkward_source, warehouse
):
    landings_df = read_table(spark, awkward_source, "customer_landings")
    customers = CurrentCustomers(warehouse)
    customers.start(read_table(spark, awkward_source, "customers_raw"))
    for predicate in ("day(landed_at) = 11", "day(landed_at) < 11 OR landing_id < 500"):
        customers.merge(landings_df.filter(predicate))
    assert_matches_sql(customers.read(), jobs.customer_upsert, awkward_source)


def test_late_load_turns_an_unchanged_record_into_a_new_version(spark, warehouse):
    def collect_versions():
        return collect_sorted(
            history.read().select(
                "version_no", "status", F.hour("valid_from"), F.hour("valid_to")
            )
        )

    history = CustomerHistory(warehouse)
    history.merge(
        make_df(
            spark,
            [
                make_landing(0, "new"),
                make_landing(1, "active"),
                make_landing(4, "active"),
            ],
            "customer_landings",
        )
    )
    assert collect_versions() == [(1, "new", 6, 7), (2, "active", 7, None)]
    history.merge(make_df(spark, [make_landing(2, None)], "customer_landings"))
    assert collect_versions() == [
        (1, "new", 6, 7),
        (2, "active", 7, 8),
        (3, None, 8, 10),
        (4, "active", 10, None),
    ]


def test_history_recovers_when_a_failed_load_is_retried_after_other_loads(
    spark, awkward_source, warehouse
):
    landings_df = read_table(spark, awkward_source, "customer_landings")
    early_df, middle_df, late_df = (
        landings_df.filter(predicate)
        for predicate in range_partition_filters(landings_df, "landed_at", 3)
    )
    history = CustomerHistory(warehouse)
    history.merge(early_df)
    with patch.object(Table, "upsert", side_effect=Stopped), pytest.raises(Stopped):
        history.merge(middle_df)
    for batch_df in (late_df, middle_df, late_df):
        history.merge(batch_df)
    assert_matches_sql(history.read(), jobs.customer_history, awkward_source)


def test_event_merge_writes_only_to_partitions_with_new_events(spark, warehouse):
    event_table = DeduplicatedEventTable(warehouse)
    event_table.start(
        make_df(
            spark,
            [make_event(START, "a"), make_event(START + DAY, "b")],
            "clickstream_raw",
        )
    )
    files_before = set(event_table.read().inputFiles())
    arrivals = [
        (*make_event(START + 5 * DAY, "a"), START),
        (*make_event(START + DAY, "c"), START),
    ]
    event_table.merge(make_df(spark, arrivals, "clickstream_arrivals"))

    files_after = set(event_table.read().inputFiles())
    assert files_before < files_after
    assert all("event_date=2024-02-02" in file for file in files_after - files_before)


def test_incremental_features_process_only_complete_days_without_rereading(
    spark, make_source, warehouse
):
    def refresh_features(until, **tables):
        features_df = jobs.user_features_incremental(
            spark, make_source(**tables), warehouse=warehouse, until=until
        )
        return collect_sorted(
            features_df.select("total_events", "unique_pages", "first_seen")
        )

    day1_arrival = (*make_event(START), START)
    day2_arrival = (*make_event(START - 9 * DAY, page="/late"), START + DAY)
    arrivals = [day1_arrival, day2_arrival]
    assert refresh_features(
        START + DAY + HOUR,
        clickstream_raw=[make_event(START)],
        clickstream_arrivals=arrivals,
    ) == [(2, 1, START)]
    assert refresh_features(
        START + 2 * DAY, clickstream_arrivals=[*arrivals, day2_arrival]
    ) == [(4, 2, START - 9 * DAY)]


def test_incremental_features_process_the_rest_of_a_partial_day(
    spark, make_source, warehouse
):
    arrivals = [
        (*make_event(START), START),
        (*make_event(START, page="/noon"), START + 6 * HOUR),
    ]
    for num_arrivals in (1, 2, 2):
        source = make_source(clickstream_arrivals=arrivals[:num_arrivals])
        features_df = jobs.user_features_incremental(spark, source, warehouse=warehouse)
        assert collect_sorted(features_df.select("total_events", "unique_pages")) == [
            (num_arrivals, num_arrivals)
        ]


def test_after_landing_id_skips_already_merged_landings(spark, make_source, warehouse):
    jobs.customer_history(
        spark,
        make_source(customer_landings=[make_landing(0, "new")]),
        warehouse=warehouse,
        loads=1,
    )
    source = make_source(
        customer_landings=[make_landing(0, "altered"), make_landing(1, "active")]
    )
    history_df = jobs.customer_history(
        spark, source, warehouse=warehouse, loads=1, after_landing_id=0
    )
    assert collect_sorted(history_df.select("version_no", "status")) == [
        (1, "new"),
        (2, "active"),
    ]


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        (jobs.customer_file_ingest, "customer_feed_lines", 4),
        (jobs.clickstream_merge, "clickstream_arrivals", 5),
        (jobs.run_metrics_collect, "run_messages", 4),
    ],
)
def test_overlapping_incremental_runs_match_a_full_run(
    spark, make_source, warehouse, job, table, time
):
    tables = generate_edge_case_tables()
    early_rows = [row for row in tables[table] if row[time] <= RUN_TIME + HOUR]
    job(spark, make_source(**tables | {table: early_rows}), warehouse=warehouse)
    source = make_source(**tables)
    assert_matches_sql(
        job(spark, source, warehouse=warehouse, since=RUN_TIME + 35 * MINUTE),
        job,
        source,
    )


def test_only_recent_days_are_revalidated(spark, make_source, warehouse):
    events = [make_event(None), make_event(START), make_event(START + DAY - 6 * HOUR)]
    jobs.clickstream_daily_validation(
        spark, make_source(clickstream_raw=events), warehouse=warehouse
    )
    source = make_source(clickstream_raw=events * 2)
    validation_df = jobs.clickstream_daily_validation(
        spark, source, warehouse=warehouse, since=date(2024, 2, 2)
    )
    assert [row[:2] for row in collect_sorted(validation_df)] == [
        (None, 2),
        (date(2024, 2, 1), 1),
        (date(2024, 2, 2), 2),
    ]


def test_date_versions_change_only_with_content(spark, make_source, warehouse):
    raw_events = [
        make_event(START),
        make_event(START),
        make_event(START + DAY),
        make_event(None),
    ]
    arrivals = [
        (*row, START)
        for row in (
            make_event(START),
            make_event(START + DAY, page=""),
            make_event(START + 2 * DAY),
        )
    ]
    source = make_source(clickstream_raw=raw_events, clickstream_arrivals=arrivals)
    first_run = collect_sorted(
        jobs.event_date_versions(spark, source, warehouse=warehouse)
    )
    assert [(*row[:4], row[4] is None, row[4] == row[5]) for row in first_run] == [
        (None, 1, 1, False, False, True),
        (date(2024, 2, 1), 1, 1, False, False, True),
        (date(2024, 2, 2), 1, 2, True, False, False),
        (date(2024, 2, 3), 0, 1, True, True, False),
    ]

    source = make_source(
        clickstream_raw=[*raw_events[:3], make_event(None, user="U")],
        clickstream_arrivals=arrivals,
    )
    second_run = collect_sorted(
        jobs.event_date_versions(spark, source, warehouse=warehouse)
    )
    assert [row[3] for row in second_run] == [True, False, False, False]
    assert [row[4] for row in second_run] == [row[5] for row in first_run]


def test_customer_summary_applies_status_changes_and_ignores_stale_records(warehouse):
    summary = StreamingCustomerSummary(warehouse)
    for batch_id, record in enumerate(
        [make_landing(1, "active"), make_landing(3, None), make_landing(2, "inactive")]
    ):
        feed(summary, "customer_landings", batch_id, [record])
    assert collect_sorted(summary.report.read()) == [(None, 1, 1, 1.0, 1.0)]


def test_late_event_merges_two_sessions(warehouse):
    consumer = StreamingSessions(warehouse)
    feed(consumer, "clickstream_raw", 0, [make_event(START), make_event(START + HOUR)])
    assert consumer.sessions.read().count() == 2
    feed(consumer, "clickstream_raw", 1, [make_event(START + 30 * MINUTE)])
    assert collect_sorted(consumer.sessions.read()) == [
        ("u", START, START + HOUR, 3, 0)
    ]


def test_sessions_are_independent_of_batch_order(spark, make_source, warehouse):
    rng = random.Random(4)
    midnights = [datetime(2024, 1, 1) + day * DAY for day in range(0, 36, 3)] + [
        datetime(1970, 1, 1)
    ]
    timestamps = [
        midnight + rng.randrange(-8, 8) * 15 * MINUTE
        for midnight in midnights
        for _ in range(9)
    ]
    events = [make_event(ts, user=rng.choice("ab")) for ts in timestamps]
    rng.shuffle(events)
    # One batch contains only evening events, so it affects sessions on dates for which it has no events.
    evening_events = [row for row in events[60:] if row[4].hour > 12]
    batches = [
        events[:4],
        events[4:60],
        evening_events,
        [row for row in events[60:] if row[4].hour <= 12],
        [],
    ]

    consumer = StreamingSessions(warehouse)
    for batch_id, batch in enumerate(batches):
        feed(consumer, "clickstream_raw", batch_id, batch)
    source = make_source(clickstream_arrivals=[(*row, START) for row in events])
    assert_matches_sql(consumer.sessions.read(), jobs.stream_user_sessions, source)


def test_inactivity_alerts_update_on_clock_advance_and_late_events(warehouse):
    def collect_alert_days():
        return [
            tuple(ts and (ts - START).days for ts in row[1:])
            for row in collect_sorted(consumer.alerts.read())
        ]

    now = START + 6 * DAY
    consumer = InactivityAlerts(warehouse, lambda: now)
    feed(
        consumer,
        "clickstream_raw",
        0,
        [make_event(START), make_event(START + 10 * DAY)],
    )
    assert collect_alert_days() == []

    now = START + 7 * DAY
    consumer.refresh()
    assert collect_alert_days() == [(0, 7, None)]

    now = START + 11 * DAY
    feed(consumer, "clickstream_raw", 1, [make_event(now, user="other")])
    assert collect_alert_days() == [(0, 7, 10)]

    feed(consumer, "clickstream_raw", 2, [make_event(START + DAY)])
    assert collect_alert_days() == [(1, 8, 10)]
    feed(consumer, "clickstream_raw", 3, [make_event(START + 3 * DAY)])
    assert collect_alert_days() == []


def test_streaming_read_preserves_partition_column(
    spark, awkward_source, warehouse, tmp_path
):
    arrivals_df = read_table(spark, awkward_source, "clickstream_arrivals").filter(
        "event_type IN ('click', 'signup')"
    )
    arrivals_df.write.partitionBy("event_type").parquet(
        str(tmp_path / "clickstream_arrivals.parquet")
    )
    counts_df = jobs.stream_hourly_event_counts(
        spark, str(tmp_path), warehouse=warehouse, replay_batches=0
    )
    assert collect_sorted(counts_df.select("event_type").distinct()) == [
        ("click",),
        ("signup",),
    ]


def test_streaming_read_consumes_only_new_files(spark, warehouse, tmp_path):
    table_dir = tmp_path / "clickstream_arrivals.parquet"
    table_dir.mkdir()
    for num_files in (1, 2):
        pq.write_table(
            make_arrow_table(
                [(*make_event(START), START)], SCHEMAS["clickstream_arrivals"]
            ),
            table_dir / f"{num_files}",
        )
        features_df = jobs.stream_user_features(
            spark, str(tmp_path), warehouse=warehouse, replay_batches=0
        )
        assert collect_sorted(features_df.select("total_events", "unique_pages")) == [
            (num_files, 1)
        ]
    with pytest.raises(ValueError, match="has followed"):
        jobs.stream_user_features(
            spark, str(tmp_path), warehouse=warehouse, replay_batches=2
        )
