"""Test that the approximate jobs stay within their error bounds relative to exact results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from headgate import jobs
from headgate.equivalent_sql import get_equivalent_sql
from headgate.operators.sketches import find_frequent_values
from tests.support import run_duckdb_query, collect_sorted


@pytest.fixture(params=["sample_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def test_distinct_estimates(spark, source):
    exact_rows = (
        run_duckdb_query(source, get_equivalent_sql(jobs.table_summary))
        .df()
        .itertuples()
    )
    expected = {
        (r.table_name, r.column_name): (
            r.row_count,
            r.null_count,
            approx_count(r.distinct_count),
        )
        for r in exact_rows
    }
    assert {
        row[:2]: row[2:] for row in jobs.table_summary_approx(spark, source).collect()
    } == expected


def test_active_users(spark, source):
    not_null_filter = "user_id IS NOT NULL AND event_timestamp IS NOT NULL"
    events = run_duckdb_query(
        source,
        f"SELECT event_timestamp::DATE, user_id FROM clickstream_raw WHERE {not_null_filter}",
    ).fetchall()

    def approx_active_users(end_date, window_days):
        return approx_count(
            len(
                {
                    user
                    for day, user in events
                    if 0 <= (end_date - day).days < window_days
                }
            )
        )

    dates = [day for day, _ in events]
    expected = {
        day: (
            dates.count(day),
            approx_active_users(day, 1),
            approx_active_users(day, 7),
            approx_active_users(day, 30),
        )
        for day in set(dates)
    }
    assert {
        row[0]: row[1:] for row in jobs.active_users_approx(spark, source).collect()
    } == expected


def test_active_users_reuses_stored_daily_sketches(spark, make_source, warehouse):
    def make_visits(day, users):
        return [("e", user, "click", "/", datetime(2024, 1, day)) for user in users]

    jobs.active_users_approx(
        spark,
        make_source(clickstream_raw=make_visits(1, ["", "a"])),
        warehouse=warehouse,
    )
    source = make_source(
        clickstream_raw=make_visits(1, ["ignored"]) + make_visits(8, ["a", "b"])
    )
    result = jobs.active_users_approx(
        spark, source, warehouse=warehouse, since=date(2024, 1, 8)
    )
    assert collect_sorted(result) == [
        (date(2024, 1, 1), 2, 2, 2, 2),
        (date(2024, 1, 8), 2, 2, 2, 3),
    ]


def test_heavy_hitters(spark, source):
    estimates = jobs.heavy_keys_approx(spark, source).collect()
    for column in ("user_id", "page_url"):
        counts = dict(
            run_duckdb_query(
                source,
                f"SELECT {column}, count({column}) FROM clickstream_raw GROUP BY 1",
            ).fetchall()
        )
        total = sum(counts.values())
        rows_by_key = {
            row.key_value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count > 0.01 * total
        } <= rows_by_key.keys()
        for value, row in rows_by_key.items():
            assert counts[value] >= 0.005 * total
            assert abs(row.count_estimate - counts[value]) <= 0.005 * total
            assert row.counted_rows == total


def test_finds_heavy_hitter_near_threshold_among_rare_keys_and_nulls(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id >= 200_000, None)
        .when(row_id % 99 == 0, -1)
        .when(row_id % 201 == 1, -2)
        .otherwise(row_id)
    )
    (heavy_hitter,) = find_frequent_values(
        spark.range(900_000).select(key.alias("key")), ["key"], 0.01
    ).collect()
    assert heavy_hitter == ("key", "-1", pytest.approx(2021, abs=200), 200_000)


def test_total_count_includes_files_without_heavy_hitters(spark, growing_source):
    growing_source.add(
        clickstream_raw=[("e", f"u{i}", None, None, None) for i in range(100_000)]
    )
    locally_skewed_rows = [
        ("e", f"v{max(i, 49)}", None, None, None) for i in range(1000)
    ]
    source = growing_source.add(clickstream_raw=locally_skewed_rows)
    assert collect_sorted(jobs.heavy_keys_approx(spark, source)) == []
    growing_source.add(clickstream_raw=[("e", "heavy", None, None, None)] * 2000)
    assert collect_sorted(jobs.heavy_keys_approx(spark, source)) == [
        ("user_id", "heavy", 2000, 103_000)
    ]


def test_sketches_merge_when_most_partitions_are_empty(
    spark, make_source, as_on_a_cluster
):
    source = make_source(clickstream_raw=[("e", "", None, None, None)])
    assert collect_sorted(jobs.heavy_keys_approx(spark, source)) == [
        ("user_id", "", 1, 1)
    ]
    estimates = jobs.table_summary_approx(
        spark, source, tables=["clickstream_raw"]
    ).collect()
    assert [row.distinct_estimate for row in estimates] == [1, 1, 0, 0, 0]
