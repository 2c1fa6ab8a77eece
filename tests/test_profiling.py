from pyspark.sql import functions as F

from headgate.jobs import table_fingerprint, table_summary
from headgate.operators.frames import union_all
from headgate.operators.profiling import fingerprint
from tests.support import make_df, collect_sorted

SCHEMA = "a string, b string, c string"
ROWS = [("1", "x", None), ("2", "y", "z")]


def compute_data_versions(spark, tables):
    version_dfs = [
        fingerprint(make_df(spark, rows, SCHEMA)).select(F.lit(name), "data_version")
        for name, rows in tables
    ]
    return dict(union_all(df.toDF("name", "version") for df in version_dfs).collect())


def test_each_data_change_produces_a_distinct_fingerprint(spark):
    variants = {
        "original": ROWS,
        "empty": [],
        "row dropped": ROWS[:1],
        "null row added": [*ROWS, (None, None, None)],
        "repeated once": [*ROWS, ROWS[0]],
        "repeated twice": [*ROWS, ROWS[0], ROWS[0]],
        "other repeated twice": [*ROWS, ROWS[1], ROWS[1]],
        "null to empty": [("1", "x", ""), ROWS[1]],
        "case": [("1", "X", None), ROWS[1]],
        "padding": [("1", "x ", None), ROWS[1]],
        "moved to neighbour": [("1", None, "x"), ROWS[1]],
        "boundary moved": [ROWS[0], ("2", "yz", "")],
        "swapped between rows": [("1", "y", None), ("2", "x", "z")],
    }
    assert len(set(compute_data_versions(spark, variants.items()).values())) == len(
        variants
    )


def test_fingerprint_ignores_row_order_and_partitioning(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).cast("string").alias("text"))
    assert collect_sorted(fingerprint(df)) == collect_sorted(
        fingerprint(df.repartition(3).sortWithinPartitions(F.desc("id")))
    )


def test_fingerprints_are_recorded_for_empty_tables(spark, empty_source, warehouse):
    result = table_fingerprint(spark, empty_source, warehouse=warehouse).collect()
    assert sorted(
        (row.table_name, row.row_count, len(row.data_version)) for row in result
    ) == [
        ("clickstream_raw", 0, 64),
        ("customers_raw", 0, 64),
    ]
    assert warehouse.log.reports("fingerprint_table") == [
        row.asDict() for row in result
    ]


def test_profiling_supports_arbitrary_types_and_column_names(
    spark, warehouse, tmp_path
):
    spark.range(9, 11).selectExpr(
        "id AS `a.b`",
        "map('k', id) AS tags",
        "timestamp_seconds(id) AS seen",
        "X'FF' AS count",
    ).write.parquet(str(tmp_path / "mixed.parquet"))

    summary_df = table_summary(
        spark, str(tmp_path), warehouse=warehouse, tables=["mixed"]
    )
    assert collect_sorted(
        summary_df.select(
            "column_name", "data_type", "distinct_count", "min_value", "max_value"
        )
    ) == [
        ("a.b", "bigint", 2, "9", "10"),
        ("count", "binary", 1, "FF", "FF"),
        (
            "seen",
            "timestamp",
            2,
            "1970-01-01 00:00:09.000000",
            "1970-01-01 00:00:10.000000",
        ),
        ("tags", "map<string,bigint>", 2, '{"k":10}', '{"k":9}'),
    ]
    (report,) = warehouse.log.reports("summarize_table")
    assert (report["source_table"], report["row_count"]) == ("mixed", 2)
    assert (
        table_fingerprint(spark, str(tmp_path), tables=["mixed"]).first().row_count == 2
    )
