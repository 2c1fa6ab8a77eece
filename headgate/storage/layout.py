"""Partitioning, bucketing and Spark catalog registration for a table's Parquet files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headgate.functions.text import quoted
from headgate.operators.keys import DELETED_COLUMN

WRITE_ID = "write_id"
# A struct of the `bucket_by` columns. Bucketed joins require plain equality, and struct equality treats null
# fields as equal, so joining on the struct is null-safe and can still use the buckets.
BUCKET_KEY = "_key"
# Directory name used for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and bucketing spec. If `key` is set, rows are change records for that key."""

    partition_by: str | None = None
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match the table's bucketing, so joins avoid shuffling the stored data."""
        return rows.withColumn(BUCKET_KEY, F.struct(*self.bucket_by)).repartition(
            self.buckets, BUCKET_KEY
        )

    def write(
        self, rows: DataFrame, path: str, files: Mapping[str, int] | None = None
    ) -> None:
        """Write to a new directory. For unbucketed tables, `files` can cap the file count per partition value."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if not self.bucket_by:
            self._spread(rows, files).write.partitionBy(partition_cols).parquet(path)
            return
        # Bucketed writes require `saveAsTable`. The table is external, so dropping it keeps the files.
        temp_table = f"headgate_write_{uuid4().hex}"
        writer = (
            self.in_buckets(rows)
            .write.bucketBy(self.buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )
        writer.saveAsTable(temp_table, "parquet", partitionBy=partition_cols, path=path)
        rows.sparkSession.sql(f"DROP TABLE {temp_table}")

    def declare(
        self,
        spark: SparkSession,
        schema: str,
        root: str,
        columns: StructType,
        folders: Sequence[str],
    ) -> str:
        """Register `folders` as partitions of an external table in `schema`, and return a query for only their rows."""
        table_schema = (
            StructType([*columns])
            .add(DELETED_COLUMN, "boolean")
            .add(WRITE_ID, "string")
        )
        clauses = f"PARTITIONED BY ({WRITE_ID}{f', {quoted(self.partition_by)}' if self.partition_by else ''})"
        if self.bucket_by:
            table_schema.add(
                BUCKET_KEY, StructType([columns[name] for name in self.bucket_by])
            )
            clauses += f" CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS"
        definition = f"({table_schema.toNullable().toDDL()}) USING parquet {clauses} LOCATION {_sql_string_literal(root)}"
        table_name = (
            f"{schema}.headgate_files_{sha256(definition.encode()).hexdigest()[:20]}"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        if folders:
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(self._spec(root, folder) for folder in folders)}"
            )
        return f"SELECT * FROM {table_name} WHERE {WRITE_ID} IN ({', '.join(map(_sql_string_literal, folders or ['']))})"

    def _spec(self, root: str, folder: str) -> str:
        partition_spec = f"{WRITE_ID} = {_sql_string_literal(folder)}"
        if self.partition_by:
            value = partition_value(folder)
            partition_spec += f", {quoted(self.partition_by)} = {'NULL' if value == NULL_PARTITION else _sql_string_literal(value)}"
        return f"PARTITION ({partition_spec}) LOCATION {_sql_string_literal(f'{root}/{folder}')}"

    def _spread(self, rows: DataFrame, files: Mapping[str, int] | None) -> DataFrame:
        """Repartition so that small partitions are written as one file and large ones as several."""
        if not self.partition_by:
            return rows.repartition(files[""]) if files else rows
        if (
            files is None
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
            == "true"
        ):
            return rows.hint("rebalance", self.partition_by)
        partition_key = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        if files is None:
            # Stateful streaming disables adaptive query execution, so count rows to find the large partitions.
            large_partitions = (
                rows.groupBy(partition_key)
                .count()
                .filter(F.col("count") > ROWS_PER_FILE)
                .collect()
            )
            files = {
                name: row_count // ROWS_PER_FILE + 1
                for name, row_count in large_partitions
            }
        num_files = F.coalesce(
            *[
                F.when(partition_key == name, count)
                for name, count in files.items()
                if count > 1
            ],
            F.lit(1),
        )
        return rows.repartition(
            self.partition_by, F.pmod(F.xxhash64(*map(quoted, rows.columns)), num_files)
        )


def partition_value(folder: str) -> str:
    """Parse the partition value from a directory path. Returns '' for an unpartitioned table."""
    return unquote(folder.partition("/")[2].partition("=")[2])


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
