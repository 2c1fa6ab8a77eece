"""Skew-safe operators, which spread a hot key across tasks, return the same results as their naive equivalents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from headgate.operators.components import connected_components
from headgate.operators.frames import range_partition_filters
from headgate.operators.keys import diff_snapshots, skew_safe_join, filter_by_keys
from headgate.operators.running import OrderedRows, RunningAggregate, with_row_index
from tests.support import make_df, sort_rows, collect_sorted, settings


def test_running_aggregates_match_brute_force_when_a_key_spans_chunks(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), ts, rng.choice([None, *range(50)]))
        for ts in range(300)
    ]
    chunked = OrderedRows.of(
        make_df(spark, rows, "key string, at bigint, value bigint"), ["key"], ["at"]
    )
    aggregates = {
        "sum": RunningAggregate(F.sum, "value"),
        "max": RunningAggregate(F.max, "value"),
        "min": RunningAggregate(F.min, "value", True),
    }

    def brute_force(key, ts):
        key_rows = [
            (row_ts, value)
            for row_key, row_ts, value in rows
            if row_key == key and value is not None
        ]
        preceding = [v for t, v in key_rows if t < ts]
        following = [v for t, v in key_rows if t > ts]
        return (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    _, hot_df = chunked.parts
    assert collect_sorted(hot_df.select("key", "_chunk").distinct()) == [
        ("hot", 0),
        ("hot", 1),
        ("hot", 2),
    ]
    assert collect_sorted(chunked.with_running(aggregates).rows) == sort_rows(
        (*row, *brute_force(*row[:2])) for row in rows
    )


def test_row_index_is_contiguous_across_chunks(spark, as_on_a_cluster):
    values = random.Random(2).sample(range(1000), 100)
    indexed_df = with_row_index(
        make_df(spark, list(zip(values)), "value bigint"), ["value"], "position"
    )
    assert dict(indexed_df.collect()) == {
        value: position for position, value in enumerate(sorted(values))
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [f"chain{i}" for i in random.Random(3).sample(range(1000), 300)]
    star = [f"star{i}" for i in range(200)]
    cycle = ["", "x", "y"]
    edges = [*zip(chain, chain[1:], strict=False), *((star[7], leaf) for leaf in star)]
    edges += [("", "x"), ("x", "y"), ("y", ""), ("x", ""), ("alone", "alone")]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, "left string, right string")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )


def test_joins_with_aggregates_use_aqe_skew_join(spark):
    skewed_df = spark.range(0, 60_000, 1, 6).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"), "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    with settings(spark, skew_conf):
        for joined_df in (
            skew_safe_join(skewed_df, min_ids_df, ["key"]),
            filter_by_keys(skewed_df, min_ids_df, ["key"]),
        ):
            result_df = (
                joined_df.groupBy("key")
                .agg(F.sum("id").alias("total"))
                .agg(F.sum("total"))
            )
            assert result_df.collect()[0][0] == sum(range(60_000))
            assert (
                "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
            )


def test_diff_snapshots_handles_null_keys_and_values(spark):
    old_df = make_df(
        spark, [(None, 1), ("same", None), ("gone", None)], "key string, value bigint"
    )
    new_df = make_df(
        spark, [(None, None), ("same", None), ("new", None)], "key string, value bigint"
    )
    changes_df = diff_snapshots(old_df, new_df, ["key"])
    assert collect_sorted(changes_df) == [
        ("gone", None, True),
        ("new", None, False),
        (None, None, False),
    ]


def test_range_partitions_are_ordered_and_cover_each_row_once(spark):
    values = [None, *range(30), *[12] * 10]
    df = make_df(spark, list(zip(values)), "value bigint")
    partitions = [
        [row.value for row in df.filter(predicate).collect()]
        for predicate in range_partition_filters(df, "value", 3)
    ]
    assert len(partitions) == 3
    assert partitions[0].pop(0) is None
    assert [value for partition in partitions for value in sorted(partition)] == sorted(
        values[1:]
    )
