"""Balance shards by byte size with histogram sort (Kale and Krishnan 1993), using only DataFrame functions.

Each round computes exact row and byte counts between evenly spaced probes in the key ranges still being refined.
A range is refined while it contains a splitter that is not yet within tolerance, or is too large for one task. The
counts then determine each row's shard and the row offset of its range, so the full rows are shuffled only once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.text import quoted
from headgate.llm.literals import integer_array
from headgate.storage.scratch import materialize

# Range width per round: keys in the same range differ only in this many low bits.
SHIFTS = (54, 44, 34, 24, 14, 7, 0)
# Number of low tie-break bits in a `grouping_key`. It is one of `SHIFTS`, so all group boundaries are probed first.
TIE_BITS = 24


class KeyRange(NamedTuple):
    low: int
    shift: int
    rows: int
    size: int


def grouping_key(group: Column | str, tie_break: Column | str) -> Column:
    """Build a sort key that orders groups pseudo-randomly while keeping each group's rows adjacent."""
    high_bits = F.shiftleft(F.shiftright(F.xxhash64(group), TIE_BITS), TIE_BITS)
    return high_bits.bitwiseOR(F.pmod(F.xxhash64(tie_break), F.lit(2**TIE_BITS)))


def assign_shards(
    df: DataFrame, key: Column, size: Column, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it, both in ascending order of the integer `key`.

    Each splitter is refined until its byte offset is within `tolerance` (a fraction of a shard) of its target. If a
    large row prevents that, the error is at most half the largest row, and a `grouping_key` group is split only if
    neither of its boundaries is that close. Rows with equal keys always share a shard and are ordered by row hash.

    Null keys and null or negative sizes are treated as 0. Existing `shard` and `slot` columns are replaced. With
    fewer rows than shards, some shards stay empty.
    """
    key = F.coalesce(key.cast("long"), F.lit(0)).alias("key")
    size = F.greatest(size.cast("long"), F.lit(0))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = _build_refined_histogram(
        materialize(df.select(key, size.alias("size"))),
        num_shards,
        tolerance,
        num_partitions,
    )
    lower_bounds, shard_ids, first_slots = zip(
        *_coalesce_ranges(ranges, num_shards, num_partitions), strict=True
    )

    keyed_df = df.select(
        key, F.struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy("key", F.xxhash64(F.to_json("row")))
    )
    return keyed_df.withColumn("cell", _floor_index(lower_bounds, F.col("key"))).select(
        "row.*",
        integer_array(shard_ids)[F.col("cell")].cast("int").alias("shard"),
        (integer_array(first_slots)[F.col("cell")] + row_number - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _build_refined_histogram(
    sizes_df: DataFrame, num_shards: int, tolerance: float, num_partitions: int
) -> list[KeyRange]:
    """Return the sorted non-empty key ranges. A round always refines fewer than `num_shards + 2 * num_partitions`."""
    ranges, max_row_size = _count_ranges(sizes_df, SHIFTS[0])
    total_rows = sum(bucket.rows for bucket in ranges)
    total_size = sum(bucket.size for bucket in ranges)
    for prev_shift, shift in pairwise(SHIFTS):
        # Split a group only if it causes more imbalance than a single row could.
        max_error = max(
            tolerance * total_size / num_shards,
            max_row_size / 2 if prev_shift == TIE_BITS else 0,
        )
        offsets = [0, *accumulate(bucket.size for bucket in ranges)]
        missed_targets = [
            target
            for target in _target_offsets(offsets, num_shards)
            if abs(offsets[_nearest_boundary(offsets, target)] - target) > max_error
        ]
        unresolved = {
            ranges[bisect_right(offsets, target) - 1] for target in missed_targets
        }
        oversized = {
            bucket
            for bucket in ranges
            if bucket.rows * num_partitions > total_rows
            or bucket.size * num_partitions > total_size
        }
        to_refine = {
            bucket
            for bucket in unresolved | oversized
            if bucket.shift == prev_shift and bucket.rows > 1
        }
        if not to_refine:
            break
        to_refine_df = sizes_df.filter(
            f"shiftright(key, {prev_shift}) IN ({', '.join(f'{bucket.low >> prev_shift}L' for bucket in to_refine)})"
        )
        ranges = sorted(
            [bucket for bucket in ranges if bucket not in to_refine]
            + _count_ranges(to_refine_df, shift)[0]
        )
    return ranges


def _count_ranges(sizes_df: DataFrame, shift: int) -> tuple[list[KeyRange], int]:
    """Return the non-empty key ranges of width `2**shift` and the maximum row size."""
    low = F.shiftleft(F.shiftright("key", shift), shift)
    range_stats = sorted(
        sizes_df.groupBy(low).agg(F.count("*"), F.sum("size"), F.max("size")).collect()
    )
    max_row_size = max((row[-1] for row in range_stats), default=0)
    return [
        KeyRange(low, shift, row_count, size) for low, row_count, size, _ in range_stats
    ], max_row_size


def _target_offsets(offsets: Sequence[int], num_shards: int) -> list[float]:
    return [offsets[-1] * shard / num_shards for shard in range(1, num_shards)]


def _nearest_boundary(offsets: Sequence[int], target: float) -> int:
    upper_index = min(bisect_right(offsets, target), len(offsets) - 1)
    return min(
        max(upper_index - 1, 0),
        upper_index,
        key=lambda index: abs(offsets[index] - target),
    )


def _coalesce_ranges(
    ranges: Sequence[KeyRange], num_shards: int, num_partitions: int
) -> list[tuple[int, int, int]]:
    """Merge a shard's adjacent ranges into `(lower bound, shard, first slot)` cells, each a fraction of a partition."""
    byte_offsets = [0, *accumulate(bucket.size for bucket in ranges)]
    row_offsets = [0, *accumulate(bucket.rows for bucket in ranges)]
    splitters = [
        0,
        *(
            _nearest_boundary(byte_offsets, target)
            for target in _target_offsets(byte_offsets, num_shards)
        ),
    ]
    cells = {}
    for index, bucket in enumerate(ranges):
        shard = bisect_right(splitters, index) - 1
        quantile_bins = [
            8 * num_partitions * offsets[index] // max(offsets[-1], 1)
            for offsets in (byte_offsets, row_offsets)
        ]
        cells.setdefault(
            (shard, *quantile_bins),
            (bucket.low, shard, row_offsets[index] - row_offsets[splitters[shard]]),
        )
    return list(cells.values()) or [(0, 0, 0)]


def _floor_index(bounds: Sequence[int], value: Column) -> Column:
    """Binary search the ascending `bounds` for the index of the last bound that is <= `value`."""
    steps = integer_array(
        [2**power for power in reversed(range(len(bounds).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        return F.when(
            F.get(integer_array(bounds), next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
