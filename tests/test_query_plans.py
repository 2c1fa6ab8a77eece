"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import inspect
import re

import pytest

from headgate import jobs
from headgate.ml.examples import build_labelled_examples
from headgate.plans.defaults import CUTOFF
from headgate.sources.tables import read_table, stream_table
from headgate.streaming.features import StreamingFeatures
from headgate.streaming.ingest import EventIngest
from tests.support import collect_sorted, settings

READ_ONLY_JOBS = [
    job for job in jobs.JOBS if "warehouse" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_cartesian_joins_or_python_udfs(
    spark, awkward_source, plan_of, job
):
    assert not re.search(
        r"Cartesian|NestedLoop|Python|Pandas|Arrow", plan_of(job(spark, awkward_source))
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.raw_scan_count, []),
        (jobs.customer_validation_stats, ["email"]),
        (jobs.user_features, ["user_id", "event_type", "page_url", "event_timestamp"]),
        (
            jobs.user_features_recent,
            ["user_id", "event_type", "page_url", "event_timestamp"],
        ),
        (jobs.user_session_features, ["user_id", "event_type", "event_timestamp"]),
        (jobs.stream_offset_audit, ["shard_id", "shard_offset", "arrived_at"]),
    ],
)
def test_plan_has_a_single_scan_with_column_pruning(
    spark, awkward_source, plan_of, job, columns
):
    assert columns_read(plan_of(job(spark, awkward_source))) == [columns]


def test_hot_users_are_preaggregated_by_page_or_time_bucket(
    spark, awkward_source, plan_of
):
    assert shuffle_keys(plan_of(jobs.user_features(spark, awkward_source))) == [
        ["user_id", "page_url"],
        ["user_id"],
    ]
    bucket_keys, user_keys = shuffle_keys(
        plan_of(jobs.user_session_features(spark, awkward_source))
    )
    assert (len(bucket_keys), user_keys) == (2, ["user_id"])


def test_label_horizon_filter_is_pushed_down(spark, awkward_source, plan_of):
    plan = plan_of(
        build_labelled_examples(
            read_table(spark, awkward_source, "clickstream_raw"), CUTOFF
        )
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(event_timestamp", plan)


def test_features_at_purchase_scan_the_events_three_times(
    spark, awkward_source, written_plans
):
    result_df = jobs.user_features_at_purchase(spark, awkward_source)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*event_timestamp", "".join(written_plans)
            )
        )
        == 3
    )
    assert not any("clickstream_raw" in file for file in result_df.inputFiles())


def test_stored_state_is_never_shuffled_even_without_broadcasts(
    spark, warehouse, plan_of, as_on_a_cluster
):
    def iter_scan_shuffle_flags(df):
        """For each Parquet scan in the plan, yield whether it has an Exchange ancestor."""
        ancestors = {}
        for indent, node in re.findall(
            r"(?m)^([ :+-]*)(\w[\w ]*)", plan_of(df).split("\n\n")[0]
        ):
            ancestors = {
                depth: name for depth, name in ancestors.items() if depth < len(indent)
            } | {len(indent): node}
            if node.startswith("Scan parquet"):
                yield any("Exchange" in name for name in ancestors.values())

    table = warehouse.table("numbers", key=["id", "part"], bucket_by=["id"])
    table.replace(
        spark.range(1000).selectExpr(
            "nullif(id, 0) AS id", "0 AS part", "'old' AS value"
        )
    )
    table.upsert(
        spark.range(2).selectExpr("nullif(id, 0) AS id", "0 AS part", "'new' AS value")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        matched_df = table.lookup(
            spark.range(3).selectExpr("nullif(id, 0) AS id"), ["id"]
        )
        assert (
            list(iter_scan_shuffle_flags(matched_df))
            == list(iter_scan_shuffle_flags(table.read()))
            == [False]
        )
        assert list(iter_scan_shuffle_flags(matched_df.distinct())) == [True]
        assert collect_sorted(matched_df) == [
            (1, 0, "new"),
            (2, 0, "old"),
            (None, 0, "new"),
        ]


def test_ingest_reads_each_record_once_and_writes_one_file_per_date(
    spark, sample_source, warehouse
):
    ingest = EventIngest(warehouse)
    progress = run_single_batch(
        ingest, stream_table(spark, sample_source, "stream_records")
    )
    events_df = ingest.events.read()
    assert (
        progress.numInputRows
        == read_table(spark, sample_source, "stream_records").count()
    )
    assert (
        len(events_df.inputFiles()) == events_df.select("event_date").distinct().count()
    )


def test_streaming_features_read_each_event_once_and_keep_one_state_row_per_user_page(
    spark, awkward_source, warehouse
):
    progress = run_single_batch(
        StreamingFeatures(warehouse),
        stream_table(spark, awkward_source, "clickstream_arrivals"),
    )
    visits = collect_sorted(
        read_table(spark, awkward_source, "clickstream_arrivals").select(
            "user_id", "page_url"
        )
    )
    assert progress.numInputRows == len(visits)
    user_keys = {(user_id, None) for user_id, _ in visits}
    assert [state.numRowsTotal for state in progress.stateOperators] == [
        len(user_keys | set(visits))
    ]


def run_single_batch(consumer, stream_df):
    query = consumer.start(stream_df)
    query.awaitTermination()
    return query.recentProgress[0]
