"""The root storage location for all job outputs."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.fingerprints import content_hash
from headgate.functions.text import quoted
from headgate.storage.files import Folder
from headgate.storage.layout import Layout
from headgate.storage.run_log import RunLog
from headgate.storage.scratch import new_scratch_path
from headgate.storage.tables import StagedWrite, Table


class Warehouse:
    """Stores tables, models, streaming checkpoints and run logs under a root shared by all executors.

    If a catalog `schema` is given, every table can be queried in SQL as `schema.name`.
    Pass the `run_id` of an interrupted run to resume it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        schema: str | None = None,
        run_id: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.schema = schema
        self.log = RunLog(spark, f"{self.root}/runs", run_id)

    @classmethod
    def scratch(cls, spark: SparkSession, *, schema: str | None = None) -> Self:
        """Create an empty warehouse in scratch storage for a one-off run."""
        return cls(spark, new_scratch_path(spark), schema=schema)

    def table(
        self,
        name: str,
        *,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        columns: str | None = None,
    ) -> Table:
        """Return a table handle for incremental loads.

        A table with a `key` supports upserts. It is bucketed by the lookup columns in `bucket_by`, which default to
        the key. The bucket count is the number of shuffle partitions in the session that first writes the table.
        """
        layout = Layout(
            partition_by,
            key,
            bucket_by or key,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        view = (self._catalog_schema, name) if self.schema else None
        return Table(self.spark, f"{self.root}/tables/{name}", layout, columns, view)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, regardless of how it was written."""
        return self.table(name).read()

    def publish(
        self, name: str, rows: DataFrame | StagedWrite, **notes: Any
    ) -> DataFrame:
        """Atomically create or replace a table and its `notes` metadata, and return the published rows."""
        table = Table(self.spark, f"{self.root}/tables/{name}")
        table.replace(rows, **dict.fromkeys(table.version().notes) | notes)
        self.register(name)
        return table.read()

    def register(self, name: str) -> None:
        """Register a published table in the catalog. Jobs that skip publishing call this in case a prior run failed."""
        if self.schema:
            self._point_catalog_at(
                name, self.table(name).locations()[0], self.read(name)
            )

    def publish_versioned(
        self, name: str, rows: DataFrame, *aggregates: Column, **notes: Any
    ) -> DataFrame:
        """Publish `rows`, recording the `row_count`, `data_version` and aliased `aggregates` of the written files."""
        staged = self.table(name).stage(rows)
        metrics = (
            F.count("*").alias("row_count"),
            content_hash(rows.schema).alias("data_version"),
            *aggregates,
        )
        return self.publish(
            name, staged, **staged.rows.agg(*metrics).first().asDict(), **notes
        )

    @cached_property
    def _catalog_schema(self) -> str:
        schema = ".".join(quoted(part) for part in self.schema.split("."))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder",
            {"folder": f"{self.root}/tables"},
        )
        return schema

    def _point_catalog_at(
        self, name: str, location: str, published_df: DataFrame
    ) -> None:
        table = f"{self._catalog_schema}.{quoted(name)}"
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(
                table, path=location, source="parquet", schema=published_df.schema
            )
        elif self.spark.table(table).dtypes == published_df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": location}
            )
            self.spark.catalog.refreshTable(table)
        else:
            raise ValueError(
                f"The catalog table {table} has other columns than the published rows"
            )
