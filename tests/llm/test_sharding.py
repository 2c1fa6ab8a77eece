import zlib
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from headgate.llm.queries import balanced_shards
from headgate.llm.sharding import assign_shards, grouping_key, write_shards
from tests.llm.corpus import make_edge_case_documents, read_parquet_rows
from tests.support import sort_rows, collect_sorted


def shard_sizes(sharded_df, size_col="size"):
    """Assert that each shard's slots are contiguous and return the sizes in bytes, ordered by shard."""
    shards = sorted(
        sharded_df.groupBy("shard")
        .agg(F.sum(size_col), F.sort_array(F.collect_list("slot")))
        .collect()
    )
    assert all(slots == list(range(len(slots))) for _, _, slots in shards)
    return [total for _, total, _ in shards]


def max_boundary_deviation(sizes):
    return max(
        abs(boundary - sum(sizes) * shard / len(sizes))
        for shard, boundary in enumerate(accumulate(sizes), 1)
    )


def test_sample_shard_boundaries_deviate_by_at_most_half_a_document(
    spark, sample_source
):
    sharded_df = balanced_shards(spark, sample_source)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(
            sample_source, "documents", "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert collect_sorted(sharded_df.drop("shard", "slot")) == sort_rows(expected)
    sizes = shard_sizes(sharded_df)
    assert (
        len(sizes) == 24
        and max_boundary_deviation(sizes) <= max(row[1] for row in expected) / 2
    )


def test_only_oversized_group_is_split_across_shards(spark, as_on_a_cluster):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS text", "10 + id % 7 AS size"
    )
    sharded_df = assign_shards(skewed_df, grouping_key("text", "id"), F.col("size"), 12)
    sizes = shard_sizes(sharded_df)
    assert len(sizes) == 12 and max_boundary_deviation(sizes) <= 0.001 * sum(sizes) / 12
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(F.countDistinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert [row.text for row in split_groups_df.collect()] == [-1]


@pytest.mark.parametrize(
    "key",
    ["id - 500", "id * id * id * id", "IF(id < 500, id - 9223372036854775807, id)"],
)
def test_shards_and_slots_preserve_integer_key_order(spark, key):
    sharded_df = assign_shards(spark.range(1000), F.expr(key), F.lit(1), 8)
    assert sorted(sharded_df.collect()) == [
        (row_id, *divmod(row_id, 125)) for row_id in range(1000)
    ]


def test_edge_case_documents_are_written_exactly_once(spark, odd_frame, tmp_path):
    sharded_df = assign_shards(odd_frame, F.col("doc_id"), F.octet_length("text"), 24)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_sizes(written_df, F.octet_length("text"))
    assert (
        set(written_df.columns) == set(odd_frame.columns)
        and written_df.filter("shard NOT BETWEEN 0 AND 23").isEmpty()
    )
    assert collect_sorted(written_df.select("doc_id", "text")) == sort_rows(
        make_edge_case_documents()
    )
