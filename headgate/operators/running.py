"""Skew-tolerant running aggregates over ordered rows.

A window processes each group in a single task, which is fine for non-skewed keys. Rows with hot keys are first
range-partitioned into evenly sized chunks. Windows then run within each chunk, and the results are combined with
carry-over values from the key's other chunks, computed from one summary row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from headgate.operators.frames import alias_columns, union_all
from headgate.operators.keys import hot_key_filter, skew_safe_join
from headgate.storage.scratch import materialize

_CHUNK_COLUMN = "_chunk"

# Functions that combine two partial results of each supported aggregate. Either may be null, meaning "no rows".
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running `F.sum`, `F.min` or `F.max` over a key's preceding rows, or its following rows if `later` is set.

    The current row is excluded. For an empty frame, the sum is 0 and the min and max are null.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    later: bool = False


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. The `order` columns sort ascending and must uniquely identify a row in its key.

    `parts` holds the rows of non-skewed keys, the rows of hot keys with a chunk ID, or both.
    """

    parts: Sequence[DataFrame]
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Chunk only the hot keys. `df` is read several times, so it should be materialized."""
        is_hot = hot_key_filter(df, key_cols)
        if is_hot is None:
            return cls([df], key_cols, order_by)
        return cls(
            [
                df.filter(~is_hot),
                *cls.chunked(df.filter(is_hot), key_cols, order_by).parts,
            ],
            key_cols,
            order_by,
        )

    @classmethod
    def chunked(
        cls, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition all rows into chunks. Intended for low-cardinality keys."""
        chunked_df = df.repartitionByRange(*key_cols, *order_by).withColumn(
            _CHUNK_COLUMN, F.spark_partition_id()
        )
        # Range boundaries vary between evaluations, so materialize to keep them stable for downstream steps.
        return cls([materialize(chunked_df)], key_cols, order_by)

    @property
    def rows(self) -> DataFrame:
        return union_all(part.drop(_CHUNK_COLUMN) for part in self.parts)

    def keep(self, condition: Column, columns: Sequence[str]) -> Self:
        """Filter by `condition` and select `columns`, preserving the chunks for another pass."""

        def filter_part(part: DataFrame) -> DataFrame:
            df = part.filter(condition)
            return (
                materialize(df.select(*columns, _CHUNK_COLUMN))
                if _CHUNK_COLUMN in part.columns
                else df.select(*columns)
            )

        return replace(self, parts=[filter_part(part) for part in self.parts])

    def with_running(self, measures: Mapping[str, RunningAggregate]) -> Self:
        """Add or replace one column per measure."""
        parts = [
            (
                self._across_chunks(part, measures)
                if _CHUNK_COLUMN in part.columns
                else self._within(part, self.key, measures)
            )
            for part in self.parts
        ]
        return replace(self, parts=parts)

    def _within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        measures: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: measure.aggregate(measure.value).over(
                    _exclusive_window(partition_cols, self.order, measure)
                )
                for name, measure in measures.items()
            }
        ).fillna(
            0,
            [name for name, measure in measures.items() if measure.aggregate is F.sum],
        )

    def _across_chunks(
        self, chunked_df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        partition_cols = [*self.key, _CHUNK_COLUMN]
        totals = {
            name: _COMBINERS[measure.aggregate](name, _carry_column_name(name))
            for name, measure in measures.items()
        }
        # Safe to broadcast: at most one key crosses each chunk boundary, so a chunk has at most two carry-over rows.
        carry_df = F.broadcast(self._carried_in(chunked_df, measures))
        joined_df = skew_safe_join(
            self._within(chunked_df, partition_cols, measures),
            carry_df,
            partition_cols,
            "left",
        )
        return joined_df.withColumns(totals).drop(*map(_carry_column_name, measures))

    def _carried_in(
        self, chunked_df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """For keys that span multiple chunks, compute each chunk's carry-over values from the other chunks."""
        chunk_aggs = {
            _carry_column_name(name): measure.aggregate(measure.value)
            for name, measure in measures.items()
        }
        carry_exprs = {
            _carry_column_name(name): measure.aggregate(_carry_column_name(name)).over(
                _exclusive_window(self.key, [_CHUNK_COLUMN], measure)
            )
            for name, measure in measures.items()
        }
        return (
            chunked_df.groupBy(*self.key, _CHUNK_COLUMN)
            .agg(*alias_columns(chunk_aggs))
            .withColumns(
                {
                    **carry_exprs,
                    "_chunks": F.count("*").over(Window.partitionBy(*self.key)),
                }
            )
            .filter(F.col("_chunks") > 1)
            .drop("_chunks")
        )


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`, avoiding a single-partition sort."""
    return (
        OrderedRows.chunked(df, [], order_by)
        .with_running({name: RunningAggregate(F.sum, F.lit(1))})
        .rows
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _exclusive_window(
    partition_cols: Sequence[str], order_by: Sequence[str], measure: RunningAggregate
) -> WindowSpec:
    # Reverse the sort to aggregate following rows, since Spark re-evaluates an unbounded following frame for each row.
    direction = F.desc if measure.later else F.asc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
