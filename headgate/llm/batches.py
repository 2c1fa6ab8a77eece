"""Helpers for vectorised processing of Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for the arrays derived from one slice to fit in a core's CPU cache.
SLICE_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], pa.Array | list]


def as_text(column: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    text: Column | str,
    return_type: str,
    func_factory: Callable[[], TextFunction],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a `return_type` column from `text` with an Arrow UDF. No other column leaves the JVM.

    Each task calls `func_factory` once and applies the returned function to each slice. Texts are never split.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            results = [
                pa.array(func(texts[row_slice]), arrow_type)
                for row_slice in iter_slices(texts, slice_bytes)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()
        _release_memory()

    return F.arrow_udf(map_batches, spark_type)(as_text(text))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `slice_bytes`. An oversized text gets its own slice."""
    offsets = prefix_sums(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sum_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str], max_rows: int = 2_000_000
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial sums of the non-key columns by key, buffering about `max_rows` rows at a time."""

    def aggregate_buffer(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        table = pa.concat_tables(buffer)
        value_cols = [name for name in table.column_names if name not in keys]
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in value_cols]
        )
        return (
            sums.rename_columns({f"{name}_sum": name for name in value_cols})
            .select(table.column_names)
            .to_batches()
        )

    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += len(table)
        if n_rows >= max_rows:
            yield from aggregate_buffer(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from aggregate_buffer(buffer)
        buffer.clear()
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused Spark worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `counts`, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_bits(masks: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per group of consecutive rows in a byte matrix, least significant bit first."""
    bit_lookup = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(group_sizes)) * 256, group_sizes)
    histograms = [
        np.bincount(bin_offsets + byte_column, minlength=len(group_sizes) * 256)
        for byte_column in masks.T
    ]
    return np.hstack(
        [histogram.reshape(-1, 256) @ bit_lookup for histogram in histograms]
    )
