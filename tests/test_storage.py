from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from headgate.operators.quality import CheckFailed
from headgate.plans.operations.compaction import compact_table
from headgate.plans.operations.metrics import collect_metrics
from headgate.sources.tables import read_table
from headgate.storage.files import Journal
from headgate.storage.scratch import materialize, new_scratch_path
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_journal_entries_are_numbered_and_persisted(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for entry_no in range(1, 8):
        assert journal.append({"text": f"é{entry_no}"}) == entry_no
        assert Journal(spark, str(tmp_path)).length() == entry_no
    assert journal.entries()[-1] == {"text": "é7"}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, 1, 2).select(
        F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df.toDF("id"))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_open_snapshots_and_earlier_versions_stay_readable_after_overwrite(
    spark, warehouse
):
    snapshot_df = warehouse.publish(
        "pairs", make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    warehouse.publish("pairs", make_df(spark, [("b",)], "other string"))
    assert (
        collect_sorted(snapshot_df)
        == collect_sorted(warehouse.table("pairs").read(1))
        == [("a", 1)]
    )
    assert collect_sorted(warehouse.read("pairs")) == [("b",)]


def test_staged_write_is_invisible_and_conflicts_with_a_concurrent_commit(
    spark, warehouse
):
    table = warehouse.table("pairs")
    staged = table.stage(make_df(spark, [("late", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(FileNotFoundError):
        table.read()
    warehouse.publish("pairs", make_df(spark, [("first", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        table.append(staged)
    assert collect_sorted(table.read()) == [("first", 1)]


def test_append_is_idempotent_per_load(spark, warehouse):
    table = warehouse.table("pairs")
    for load in (
        Load("stream", 0),
        Load("stream", 1),
        Load("stream", 0),
        Load("day"),
        Load("day"),
    ):
        table.append(
            make_df(spark, [(load.name, load.sequence)], KEY_VALUE_SCHEMA), load
        )
    assert collect_sorted(table.read()) == [("day", 0), ("stream", 0), ("stream", 1)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("pairs")
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(ValueError, match="does not match"):
        table.append(make_df(spark, [("a", "1")], "key string, value string"))


def test_upserts_and_deletes_by_key_survive_compaction(spark, warehouse):
    table = warehouse.table("pairs", key=["key"])
    table.upsert(
        make_df(
            spark, [(None, 1), ("", 1), ("gone", 1), ("back", 1)], KEY_VALUE_SCHEMA
        ),
        Load("first"),
    )
    changes = [(None, None, False), ("gone", None, True), ("back", None, True)]
    table.upsert(make_df(spark, changes, f"{KEY_VALUE_SCHEMA}, _deleted boolean"))
    assert collect_sorted(warehouse.read("pairs")) == [("", 1), (None, None)]

    table.upsert(make_df(spark, [("back", 3)], KEY_VALUE_SCHEMA))
    assert len(table.locations()) == 3
    compact_table(spark, warehouse.table("pairs"))
    assert len(table.locations()) == 1
    assert table.has(Load("first"))
    assert collect_sorted(table.read()) == [("", 1), ("back", 3), (None, None)]
    assert collect_sorted(
        table.lookup(
            make_df(spark, [(None, 0), ("gone", 0)], KEY_VALUE_SCHEMA), ["key"]
        )
    ) == [(None, None)]


def test_compaction_rewrites_fragmented_partitions_and_preserves_concurrent_appends(
    spark, warehouse
):
    table = warehouse.table("pairs", partition_by="key")
    table.replace(make_df(spark, [(None, 0), ("quiet", 0)], KEY_VALUE_SCHEMA))
    untouched_location = table.locations()[-1]
    table.append(make_df(spark, [(None, 0), (None, 1)], KEY_VALUE_SCHEMA))

    def stage_with_concurrent_append(df, files, original_stage=table.stage):
        staged = original_stage(df, files)
        warehouse.table("pairs").append(make_df(spark, [("late", 2)], KEY_VALUE_SCHEMA))
        return staged

    with patch.object(table, "stage", stage_with_concurrent_append):
        stats_df = compact_table(spark, table)
    assert collect_sorted(
        stats_df.select("files_before", "files_after", "compacted")
    ) == [(1, 1, False), (2, 1, True)]
    assert (
        untouched_location in table.locations()
        and len(table.retired_locations(keep=1)) == 2
    )
    assert collect_sorted(table.read()) == [
        ("late", 2),
        ("quiet", 0),
        (None, 0),
        (None, 0),
        (None, 1),
    ]
    assert collect_sorted(table.appended(3, 4)) == [("late", 2)]


def test_compaction_aborts_on_row_loss(spark, warehouse):
    table = warehouse.table("pairs")
    for _ in range(2):
        table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    original_stage = table.stage
    with patch.object(
        table, "stage", lambda df, files: original_stage(df.distinct(), files)
    ), pytest.raises(CheckFailed):
        compact_table(spark, table)
    assert table.version().number == 2


def test_cleanup_removes_only_unused_directories_from_the_same_writer(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(1))
    table = warehouse.table("numbers")
    for num_rows in (2, 3):
        table.replace(spark.range(num_rows))
    other_writer_location, _ = table.retired_locations(keep=1)
    table.remove_own_unused()
    assert (
        table.retired_locations(keep=1) == [other_writer_location]
        and table.read().count() == 3
    )


def test_appended_and_upserted_tables_can_be_read_through_the_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), schema="loaded")
    keyed_table = warehouse.table("keyed", key=["key"])
    schema = f"{KEY_VALUE_SCHEMA}, _deleted boolean"
    keyed_table.upsert(
        make_df(
            spark, [(None, 1, False), ("gone", 1, False), ("kept", 1, False)], schema
        )
    )
    keyed_table.upsert(make_df(spark, [(None, 2, False), ("gone", 1, True)], schema))
    assert collect_sorted(spark.sql("SELECT * FROM loaded.keyed")) == [
        ("kept", 1),
        (None, 2),
    ]

    hourly_table = warehouse.table("hours", partition_by="hour")
    schema = "hour timestamp_ntz, value bigint"
    # This hour falls in the session time zone's daylight saving gap.
    hour = datetime(2024, 3, 10, 2)
    hourly_table.append(make_df(spark, [(hour, 1), (None, 1)], schema))
    hourly_table.replace_partitions(make_df(spark, [(hour, 2)], schema), hour, hour)
    assert collect_sorted(spark.sql("SELECT * FROM loaded.hours")) == [
        (None, 1),
        (hour, 2),
    ]


def test_replace_partitions_overwrites_only_the_given_range(spark, warehouse):
    schema = "hour timestamp_ntz, value bigint"
    hour1, hour2, hour3 = (datetime(2024, 3, 10, hour) for hour in (1, 2, 3))
    table = warehouse.table("hours", partition_by="hour")
    table.replace(
        make_df(spark, [(hour1, 1), (hour2, 1), (hour3, 1), (None, 1)], schema)
    )
    table.replace_partitions(make_df(spark, [(hour3, 2)], schema), hour2, hour3)
    assert collect_sorted(table.read()) == [(None, 1), (hour1, 1), (hour3, 2)]


def test_retired_locations_exclude_recent_versions_and_staged_writes(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    oldest_locations = table.locations()
    table.replace(spark.range(1))
    table.replace(spark.range(1))
    table.stage(spark.range(1))
    assert table.retired_locations(keep=2) == oldest_locations
    assert Path(urlparse(oldest_locations[0]).path).exists()


def test_published_tables_can_be_read_through_the_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema="published")
    warehouse.publish("pairs", make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert collect_sorted(spark.table("published.pairs")) == [("a", 1)]
    warehouse.publish("pairs", make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted(read_table(spark, "catalog:published", "pairs")) == [("b", 2)]


def test_run_log_resumes_by_run_id_and_populates_metrics_table(spark, warehouse):
    warehouse.log.report("load", row_count=3)
    resumed = Warehouse(spark, warehouse.root, run_id=warehouse.log.run_id)
    resumed.log.report("load", passed=True)
    assert resumed.log.reports("load") == [{"row_count": 3}, {"passed": True}]
    assert Warehouse(spark, warehouse.root).log.reports("load") == []

    metrics_df = collect_metrics(warehouse, warehouse.log.all_messages())
    assert collect_sorted(
        metrics_df.select(
            "metric", "run_id", "value_type", F.col("recorded_at").isNotNull()
        )
    ) == [
        ("passed", warehouse.log.run_id, "bool", True),
        ("row_count", warehouse.log.run_id, "int", True),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session)
