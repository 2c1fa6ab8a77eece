"""Stateful jobs produce the same result regardless of how often they crash and restart."""

import pytest

from headgate import jobs
from headgate.storage.tables import Table
from headgate.storage.warehouse import Warehouse
from headgate.streaming.ingest import EventIngest
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    collect_sorted,
    run_with_crash_after_each_commit,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def run_with_restarts(job, spark, source, warehouse_root, **options):
    """Run a job to completion, simulating a crash and process restart after each commit, and check its result."""
    result_df, num_crashes = run_with_crash_after_each_commit(
        lambda: job(
            spark, source, warehouse=Warehouse(spark, warehouse_root), **options
        )
    )
    assert num_crashes >= 2
    assert_matches_sql(result_df, job, source)


def count(source, query):
    return run_duckdb_query(source, f"SELECT count(*) FROM ({query})").fetchone()[0]


def test_stream_ingest_processes_each_record_exactly_once(
    spark, awkward_source, warehouse
):
    run_with_restarts(
        jobs.clickstream_stream_ingest,
        spark,
        awkward_source,
        warehouse.root,
        replay_batches=2,
    )
    ingest = EventIngest(warehouse)
    quarantined_offsets = collect_sorted(
        ingest.quarantine.read().select("shard_id", "shard_offset")
    )
    totals = ingest.totals()
    assert (
        totals["quarantined"]
        == len(quarantined_offsets)
        == len(set(quarantined_offsets))
        > 0
    )
    assert totals["loaded"] == ingest.events.read().count()
    assert sum(totals.values()) == count(awkward_source, "FROM stream_records")


def test_file_ingest_recovers_from_crashes(spark, awkward_source, warehouse):
    run_with_restarts(jobs.customer_file_ingest, spark, awkward_source, warehouse.root)


def test_customer_history_recovers_from_crashes(spark, awkward_source, warehouse):
    run_with_restarts(
        jobs.customer_history, spark, awkward_source, warehouse.root, loads=1
    )


def test_customer_upsert_quarantines_each_row_once(spark, awkward_source, warehouse):
    run_with_restarts(
        jobs.customer_upsert, spark, awkward_source, warehouse.root, loads=1
    )
    for quarantine_prefix, source_table in (
        ("customers", "customers_raw"),
        ("customer_landings", "customer_landings"),
    ):
        null_id_count = count(
            awkward_source, f"FROM {source_table} WHERE customer_id IS NULL"
        )
        assert (
            warehouse.read(f"{quarantine_prefix}_without_id").count()
            == null_id_count
            > 0
        )


def test_event_merge_quarantines_each_row_once(spark, awkward_source, warehouse):
    run_with_restarts(jobs.clickstream_merge, spark, awkward_source, warehouse.root)
    events_query = "FROM clickstream_raw UNION ALL BY NAME FROM clickstream_arrivals"
    quarantined_count = sum(
        row.copies for row in warehouse.read("clickstream_without_id").collect()
    )
    assert quarantined_count == count(
        awkward_source, f"FROM ({events_query}) WHERE event_id IS NULL"
    )


def test_metrics_quarantine_each_message_once(spark, awkward_source, warehouse):
    run_with_restarts(jobs.run_metrics_collect, spark, awkward_source, warehouse.root)
    malformed_query = "SELECT DISTINCT * FROM run_messages WHERE try(json_type(body)) IS DISTINCT FROM 'OBJECT'"
    assert warehouse.read("run_messages_quarantine").count() == count(
        awkward_source, malformed_query
    )
