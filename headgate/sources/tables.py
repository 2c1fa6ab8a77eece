"""Read input tables by name. A `source` takes one of three forms:

<directory>         `<name>.parquet` files or directories
catalog:<schema>    tables in a catalog schema
warehouse:<root>    output of other jobs, so that ingestion jobs can feed the report and feature jobs
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headgate.functions.timestamps import as_utc, timestamp_ntz_literal
from headgate.sources.schemas import EVENT_COLUMNS, SCHEMAS
from headgate.storage.files import Folder
from headgate.storage.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"
WAREHOUSE_PREFIX = "warehouse:"

# Tables written by the ingestion jobs. A warehouse source falls back to these when an input table is missing.
LANDED_CUSTOMERS = "customers_landed"
LANDED_EVENTS = "clickstream_events"
_FALLBACK_TABLES = {
    "customers_raw": LANDED_CUSTOMERS,
    "customer_landings": LANDED_CUSTOMERS,
    "clickstream_raw": LANDED_EVENTS,
    "clickstream_arrivals": LANDED_EVENTS,
}

# By default, a stream skips files over a week older than its newest file, such as backfills with preserved timestamps.
UNLIMITED_FILE_AGE = "365000d"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table's current contents, applying its declared schema if it has one."""
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        return _cast_to_declared_schema(
            spark.read.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}"), name
        )
    if source.startswith(WAREHOUSE_PREFIX):
        return _cast_to_declared_schema(
            _read_warehouse_table(
                Warehouse(spark, source.removeprefix(WAREHOUSE_PREFIX)), name
            ),
            name,
        )
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{source}/{name}.parquet")


def read_since(
    spark: SparkSession,
    source: str,
    name: str,
    timestamp_col: str,
    since: datetime | None,
) -> DataFrame:
    """Read rows with `timestamp_col` at or after `since` using predicate pushdown, or all rows if `since` is None."""
    df = read_table(spark, source, name)
    return df.filter(df[timestamp_col] >= timestamp_ntz_literal(since)) if since else df


def read_base(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a raw table to union with landings or arrivals. Returns no rows if both use the same fallback table."""
    source, df = str(source), read_table(spark, source, name)
    if source.startswith(WAREHOUSE_PREFIX):
        return df.filter(
            F.lit(
                Warehouse(spark, source.removeprefix(WAREHOUSE_PREFIX))
                .table(name)
                .exists()
            )
        )
    return df


def to_landings(lines: DataFrame) -> DataFrame:
    """Map loaded customer lines to the `customer_landings` schema, treating each file as one delivery."""
    id_columns = {
        "landing_id": F.col("line_id"),
        "delivery_id": F.xxhash64("source_system", "file_name", "landed_at"),
    }
    return _cast_to_declared_schema(lines.withColumns(id_columns), "customer_landings")


def read_all_events(spark: SparkSession, source: str) -> DataFrame:
    """Union the raw events with later arrivals, without deduplicating."""
    arrivals = read_table(spark, source, "clickstream_arrivals").select(*EVENT_COLUMNS)
    return read_base(spark, source, "clickstream_raw").unionByName(arrivals)


def stream_table(
    spark: SparkSession, source: str, name: str, batch_bytes: int = 100 * 2**30
) -> DataFrame:
    """Stream the files of an append-only input table in micro-batches of about `batch_bytes` each."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    if source.startswith(CATALOG_PREFIX):
        return _cast_to_declared_schema(
            reader.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}"), name
        )
    if source.startswith(WAREHOUSE_PREFIX):
        raise ValueError(
            "A warehouse table can be replayed but not followed, as its files get rewritten"
        )
    path_pattern = f"{name}.parquet"
    if Folder(spark, source).is_file(path_pattern):
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        path_pattern = f"{{{path_pattern}}}"
    return reader.schema(SCHEMAS[name]).parquet(f"{source}/{path_pattern}")


def _read_warehouse_table(warehouse: Warehouse, name: str) -> DataFrame:
    if name == "run_messages":
        return warehouse.log.all_messages()
    if warehouse.table(name).exists() or name not in _FALLBACK_TABLES:
        return warehouse.read(name)
    fallback_df = warehouse.read(_FALLBACK_TABLES[name])
    return to_landings(fallback_df) if name == "customer_landings" else fallback_df


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    if name not in SCHEMAS:
        return df
    utc_columns = {
        column: as_utc(df[column])
        for column, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return df.withColumns(utc_columns).select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )
