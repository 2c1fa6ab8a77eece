"""Skew-tolerant joins, deduplication and snapshot comparison by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tombstone flag: marks a change set row whose key should be deleted.
DELETED_COLUMN = "_deleted"


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join that splits the hot keys of `left` across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the partitioning. A plain join adjacent to an aggregation on the same key meets neither
    condition. A null-safe join shuffles on its own derived expressions, so it always meets both.
    """
    aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on the `on` columns."""
    return skew_safe_join(df, keys_df.select(*on).distinct(), on, "left_semi")


def hot_key_filter(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Build a filter for keys with more rows than the average shuffle partition, or return None if there are none.

    By this definition there are fewer hot keys than partitions, which bounds the data collected to the driver.
    """
    avg_partition_rows = df.count() / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*key_cols)
    hot_keys = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > avg_partition_rows)
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def max_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the maximum row per key by `order_by` (nulls sort lowest), plus any `extra_aggs`.

    Uses an aggregation rather than a window, so each task shuffles only one row per key. The remaining columns
    break ties, which keeps the result deterministic across task retries.
    """
    return _select_row_per_key(F.max, df, key_cols, order_by, extra_aggs)


def min_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the minimum row per key. See `max_row_per_key`."""
    return _select_row_per_key(F.min, df, key_cols, order_by, extra_aggs)


def nulls_last(*columns: str) -> list[Column | str]:
    """Build `order_by` expressions that sort nulls last in each of the given columns."""
    return [expr for name in columns for expr in (F.col(name).isNull(), name)]


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Diff uniquely keyed snapshots into upserts and deletes. Deletes set `DELETED_COLUMN` and keep their old values."""
    values = F.struct(*[name for name in new_df.columns if name not in key_cols])
    combined_df = old_df.select(*key_cols, values.alias("old")).unionByName(
        new_df.select(*key_cols, values.alias("new")), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*key_cols)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("last", F.coalesce("new", "old"))
        .select(*key_cols, "last.*", F.col("new").isNull().alias(DELETED_COLUMN))
    )


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = df.drop(
        *key_cols, *[name for name in order_by if isinstance(name, str)]
    ).columns
    aggregated_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    output_cols = [name if name in key_cols else f"_row.{name}" for name in df.columns]
    return aggregated_df.select(
        *output_cols, *aggregated_df.columns[len(key_cols) + 1 :]
    )
