"""Tests for ingesting feed files and broker records. The malformed lines and payloads are synthetic."""

import gzip
import json
import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from headgate.plans.customers.ingest import customer_file_ingest
from headgate.sources.broker import from_kafka, parse_records
from headgate.sources.feeds import read_feed_files
from headgate.sources.schemas import SCHEMAS
from headgate.streaming.ingest import EventIngest, clickstream_stream_ingest
from tests.support import make_arrow_table, make_df, collect_sorted, settings

HEADER = "customer_id,name,email,status,created_at"


def write_feed_file(feed_dir, name, lines, ending="\n"):
    path = feed_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + ending for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    feed_dir = tmp_path / "drop zone"
    file_formats = {
        "crm/day=1/a+b %.csv": "csv",
        "web form/é.jsonl": "json",
        "crm/c.json.gz": "json",
        "crm/notes.txt": "",
    }
    for name in file_formats:
        write_feed_file(feed_dir, name, [str(line_no) for line_no in range(1, 1001)])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_feed_files(spark, str(feed_dir)).collect()

    assert len({line.line_id for line in lines}) == 4000
    assert all(line.line_no == int(line.line_text) for line in lines)
    file_metadata = {
        (line.file_name, line.source_system, line.file_format) for line in lines
    }
    assert file_metadata == {
        (name, name.split("/")[0], file_format)
        for name, file_format in file_formats.items()
    }


def test_each_file_is_loaded_once_across_runs(spark, empty_source, warehouse, tmp_path):
    feed_dir = tmp_path / "feeds"
    write_feed_file(
        feed_dir,
        "crm/1.csv",
        [HEADER, 'c1,"Lee, Al",,active,2024-01-12 04:18:36', "c2,cut"],
        ending="\r\n",
    )
    customer_file_ingest(
        spark, empty_source, warehouse=warehouse, feed_folder=str(feed_dir)
    )
    write_feed_file(
        feed_dir,
        "app/2.json",
        ['{"customer_id":"c1","name":""}', '{"created_at":"soon"}'],
    )
    result_df = customer_file_ingest(
        spark, empty_source, warehouse=warehouse, feed_folder=str(feed_dir)
    )

    assert collect_sorted(
        result_df.select("source_system", "outcome", "name", "created_at")
    ) == [
        ("app", "bad_timestamp", None, None),
        ("app", "loaded", "", None),
        ("crm", "loaded", "Lee, Al", datetime(2024, 1, 12, 4, 18, 36)),
        ("crm", "malformed", None, None),
    ]
    assert collect_sorted(
        warehouse.read("customer_lines_quarantine").select(
            "file_name", "line_no", "line_text"
        )
    ) == [
        ("app/2.json", 2, '{"created_at":"soon"}'),
        ("crm/1.csv", 3, "c2,cut"),
    ]
    assert (
        warehouse.log.reports("land_customers") == [{"loaded": 1, "quarantined": 1}] * 2
    )


def test_files_modified_before_cutoff_are_not_opened(spark, tmp_path):
    write_feed_file(tmp_path, "crm/new.csv", [HEADER])
    corrupt_file = tmp_path / "crm" / "old.csv.gz"
    corrupt_file.write_bytes(b"not compressed")
    os.utime(corrupt_file, (0, 0))
    lines_df = read_feed_files(spark, str(tmp_path), since=datetime(2000, 1, 1))
    assert collect_sorted(lines_df.select("file_name", "line_no")) == [
        ("crm/new.csv", 1)
    ]


def test_records_redelivered_in_a_later_run_count_as_duplicates(
    spark, warehouse, tmp_path
):
    def make_record(offset, event_id, user_id):
        event = {
            "event_id": event_id,
            "user_id": user_id,
            "event_timestamp": "2024-01-01T00:00:00Z",
        }
        return 0, offset, datetime(2024, 1, 1), json.dumps(event)

    # The last event ID deliberately mimics the deduplication key that the ingest assigns to the invalid record.
    first_batch = [
        make_record(2, "a", "second"),
        make_record(1, "a", "first"),
        make_record(3, None, "bad"),
    ]
    second_batch = [
        *first_batch[1:],
        make_record(4, "a", "resent"),
        *[make_record(5, "record 0 3", "new")] * 2,
    ]
    table_dir = tmp_path / "stream_records.parquet"
    table_dir.mkdir()
    for batch_id, records in enumerate([first_batch, second_batch]):
        pq.write_table(
            make_arrow_table(records, SCHEMAS["stream_records"]),
            table_dir / str(batch_id),
        )
        events_df = clickstream_stream_ingest(
            spark, str(tmp_path), warehouse=warehouse, replay_batches=0
        )
    assert collect_sorted(events_df.select("user_id")) == [("first",), ("new",)]
    assert EventIngest(warehouse).totals() == {
        "loaded": 2,
        "repeated": 5,
        "quarantined": 1,
    }


def test_invalid_kafka_records_get_a_rejection_reason(spark):
    payloads = [
        '{"event_id":"e","event_timestamp":"2024-01-01T00:00:00Z"}',
        '{"event_id":"e"}',
        '{"event_id":1}',
        "{",
    ]
    messages_df = make_df(
        spark, list(enumerate(payloads)), "offset bigint, value string"
    ).withColumns(
        {
            "partition": F.lit(3),
            "value": F.col("value").cast("binary"),
            "timestamp": F.timestamp_seconds(F.lit(60)),
        }
    )
    parsed_df = parse_records(from_kafka(messages_df)).select(
        "shard_offset", "shard_id", "arrived_at", "reason"
    )
    reasons = [None, "bad_timestamp", "missing_event_id", "malformed"]
    assert collect_sorted(parsed_df) == [
        (offset, 3, datetime(1970, 1, 1, 0, 1), reason)
        for offset, reason in enumerate(reasons)
    ]
