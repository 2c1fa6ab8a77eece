"""Content hashes for versioning datasets, independent of row order and file layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from headgate.functions.text import quoted

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def comparable(column: StructField) -> Column:
    """Make a column hashable, groupable and sortable by serializing nested types to JSON. Others are unchanged."""
    value = F.col(quoted(column.name))
    is_nested = isinstance(
        column.dataType, ArrayType | MapType | StructType | VariantType
    )
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS) if is_nested else value


def content_hash(schema: StructType, where: Column | None = None) -> Column:
    """Aggregate the `schema` columns of all rows matching `where` into a 64-character hex digest.

    Two independent 64-bit hashes of each row are summed exactly. Unlike XOR, a sum does not cancel out rows that
    occur an even number of times, and partial sums can be merged across partitions in any order.
    """
    row_filter = F.lit(True) if where is None else where
    # xxhash64 skips nulls; without null flags, moving a value to an adjacent null column would not change the hash.
    hash_inputs = [
        expr for value in map(comparable, schema) for expr in (value.isNull(), value)
    ]
    sums = [
        F.sum(
            F.when(
                row_filter, F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)")
            )
        )
        for seed in (1, 2)
    ]
    return F.sha2(
        F.concat_ws(
            ":", *[total.cast("string") for total in (F.count_if(row_filter), *sums)]
        ),
        256,
    )
