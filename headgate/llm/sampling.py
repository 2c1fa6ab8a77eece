"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest `key` hashes, or all rows if the input is within that limit."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    hash_fraction = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**52)) / 2**52
    # Without the filter, every task would send `max_rows` rows to the task that applies the limit.
    return (
        df.filter(hash_fraction < (1.2 * max_rows + 50) / row_count)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )
