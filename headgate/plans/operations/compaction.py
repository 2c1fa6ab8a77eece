"""Small-file compaction for frequently loaded tables. Runs separately from ingestion and leaves the data unchanged."""

from collections import defaultdict
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.fingerprints import content_hash
from headgate.functions.timestamps import HOUR, floor_to
from headgate.operators.events import event_date
from headgate.operators.frames import literal_frame
from headgate.operators.quality import CheckFailed
from headgate.sources.loads import append_new_loads
from headgate.sources.schemas import EVENT_COLUMNS
from headgate.sources.tables import read_base, read_table
from headgate.storage.layout import NULL_PARTITION, partition_value
from headgate.storage.tables import Load, Table
from headgate.storage.warehouse import Warehouse

TARGET_BYTES = 128 * 2**20


def compact_table(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Rewrite partitions that have more files than their size requires, and return file counts per partition.

    Bucketed tables are compacted to one folder per partition, and keyed tables retain only their current rows. The new
    files replace the old ones only if their content hashes match. Concurrent appends are preserved. The old files are
    retained for readers of earlier versions; `Table.retired_locations` lists them.
    """
    version = table.version()
    before = _file_sizes_by_partition(table, version.number)
    sizes = {
        value: [size for files in folders.values() for size in files]
        for value, folders in before.items()
    }
    target_counts = {
        value: max(1, ceil(sum(files) / target_bytes)) for value, files in sizes.items()
    }
    if version.bucket_by or version.key:
        to_compact = {value for value in before if len(before[value]) > 1}
    else:
        to_compact = {
            value for value in before if len(sizes[value]) > target_counts[value]
        }

    if folders := [
        name for name in version.folders if partition_value(name) in to_compact
    ]:
        original = table.read(version.number, folders)
        staged = table.stage(
            original, {value: target_counts[value] for value in to_compact}
        )
        if (
            len(
                {
                    df.agg(content_hash(original.schema)).first()
                    for df in (original, staged.rows)
                }
            )
            > 1
        ):
            raise CheckFailed(
                "The compacted files do not hold the rows of those that they should replace"
            )
        table.replace_folders(staged, folders)

    after = {
        value: sum(map(len, by_folder.values()))
        for value, by_folder in _file_sizes_by_partition(table).items()
    }
    return literal_frame(
        spark,
        [
            (value, len(files), sum(files), after.get(value, 0), value in to_compact)
            for value, files in sizes.items()
        ],
        "partition string, files_before bigint, bytes_before bigint, files_after bigint, compacted boolean",
    )


def compact(
    spark: SparkSession,
    *,
    warehouse: Warehouse,
    table: str,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact a warehouse table by name, and return each partition's file counts before and after."""
    if not warehouse.table(table).exists():
        raise FileNotFoundError(f"{warehouse.root} has no table {table}")
    return compact_table(spark, warehouse.table(table), target_bytes)


def event_table_compaction_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Load the raw events and hourly arrivals into a table partitioned by event date, then compact it.

    Returns one row per date with its load count, its row and user counts after compaction, and its file counts before
    and after. Replaced files are deleted only if this run wrote them.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    events = warehouse.table("clickstream_by_date", partition_by="event_date")
    raw = read_base(spark, source, "clickstream_raw").withColumn(
        "arrived_at", F.lit(None).cast("timestamp_ntz")
    )
    events.append(raw.select(*EVENT_COLUMNS, "arrived_at", event_date()), Load("raw"))
    append_new_loads(
        events,
        read_table(spark, source, "clickstream_arrivals").select("*", event_date()),
        HOUR,
    )

    file_stats = compact_table(spark, events, target_bytes)
    events.remove_own_unused()
    arrival_hours = F.collect_set(F.struct(floor_to(F.col("arrived_at"), HOUR)))
    by_date = events.read().groupBy("event_date")
    daily_stats = by_date.agg(
        F.size(arrival_hours).cast("bigint").alias("loads"),
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    partition = F.coalesce(F.col("event_date").cast("string"), F.lit(NULL_PARTITION))
    return daily_stats.join(file_stats, partition == F.col("partition")).drop(
        "partition"
    )


def _file_sizes_by_partition(
    table: Table, version_number: int | None = None
) -> dict[str, dict[str, list[int]]]:
    """Return the file sizes of a table version, grouped by partition value and folder."""
    sizes: dict[str, dict[str, list[int]]] = defaultdict(dict)
    for folder in table.version(version_number).folders:
        sizes[partition_value(folder)][folder] = table.file_sizes(folder)
    return sizes
