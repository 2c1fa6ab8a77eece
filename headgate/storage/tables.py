"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed run loses the table. Here
every write goes to a new folder and is committed by a small journal entry listing the folders of the next
version. A run that fails before the commit leaves the table unchanged, and earlier versions stay readable.

    <table>/write_id=0000000002-5f0c1e7a/[event_date=2024-01-31/]part-*.parquet
    <table>/_versions/0000000002.json

Loads never rewrite existing rows. File compaction runs as a separate job, `compact_table`.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headgate.functions.text import quoted
from headgate.operators.keys import DELETED_COLUMN, skew_safe_join, filter_by_keys
from headgate.storage.files import Folder, Journal
from headgate.storage.layout import BUCKET_KEY, WRITE_ID, Layout, partition_value


@dataclass(frozen=True)
class Load:
    """Idempotency key for a unit of input: a daily load, or micro-batch `sequence` of a stream."""

    name: str
    sequence: int = 0

    def __str__(self) -> str:
        return f"{self.name}/{self.sequence}"


@dataclass(frozen=True)
class Version(Layout):
    """Table metadata stored in one journal entry. Version 0 represents a table with no commits."""

    number: int = 0
    folders: Sequence[str] = ()
    # The folders that this version appended.
    added: Sequence[str] = ()
    schema: dict[str, Any] | None = None
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose rows can be validated before they become visible to readers."""

    rows: DataFrame
    folders: Sequence[str]
    base: Version


class Table:
    """A versioned table that supports a single writer and concurrent readers.

    The first write fixes the `layout`. `columns` is a DDL schema that lets the table be read as empty until then.
    `view` is a (catalog schema, view name) pair under which the current rows are exposed to SQL.

    Write methods accept a DataFrame or a `StagedWrite`, and skip the write if `load` is already committed.
    `notes` are small metadata values committed atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout | None = None,
        columns: str | None = None,
        view: tuple[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._journal = Journal(spark, f"{location}/_versions")
        self._layout = layout or Layout()
        self._columns = columns
        self._view = view
        self._own_folders: set[str] = set()

    def version(self, number: int | None = None) -> Version:
        """Return the metadata for version `number`, defaulting to the current version."""
        number = self._journal.length() if number is None else number
        if not number:
            return Version(**asdict(self._layout))
        return Version(
            **{"partition_by": self._layout.partition_by} | self._journal.entry(number)
        )

    def exists(self) -> bool:
        return self._journal.length() > 0

    def has(self, load: Load) -> bool:
        return self.last_sequence(load.name) >= load.sequence

    def last_sequence(self, load_name: str) -> int:
        """Return the last committed sequence number for `load_name`, or -1 if there is none."""
        return self.version().loads.get(load_name, -1)

    def locations(self) -> list[str]:
        """Return the URIs of the current version's data folders."""
        return [f"{self._folder.uri}/{name}" for name in self.version().folders]

    def file_sizes(self, folder: str) -> list[int]:
        return self._folder.sizes(folder)

    def read(
        self, number: int | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of version `number` (default: current), optionally limited to `folders`."""
        version = self.version(number)
        version = version if folders is None else replace(version, folders=folders)
        return self._current(
            self._scan(
                version, bucketed=bool(version.key) and len(version.folders) > 1
            ),
            version,
        )

    def appended(self, start: int, end: int) -> DataFrame:
        """Return the rows appended in versions `start` through `end`, for incremental consumers."""
        return self.read(
            folders=[
                name
                for number in range(start, end + 1)
                for name in self.version(number).added
            ]
        )

    def lookup(
        self, keys_df: DataFrame, on: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match `keys_df` on the `on` columns, which must be part of any table key.

        If the table is bucketed by `on`, only the lookup keys are shuffled. `predicate` filters the scan. If it is
        true for a row, it must also be true for all later rows with the same key.
        """
        version = self.version()
        bucketed = bool(version.folders) and list(version.bucket_by) == list(on)
        stored_df = self._scan(version, bucketed).filter(
            F.lit(True) if predicate is None else predicate
        )
        if not bucketed:
            return self._current(filter_by_keys(stored_df, keys_df, on), version)
        bucket_keys_df = version.in_buckets(keys_df.select(*on).distinct()).select(
            BUCKET_KEY
        )
        return self._current(
            stored_df.join(bucket_keys_df, BUCKET_KEY, "left_semi"), version
        )

    def missing(
        self, rows: DataFrame, on: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Return the `rows` with no match in the table on the `on` columns; see `lookup`."""
        return (
            skew_safe_join(
                rows, self.lookup(rows, on, predicate).select(*on), on, "left_anti"
            )
            if self.exists()
            else rows
        )

    def stage(
        self, rows: DataFrame, file_counts: Mapping[str, int] | None = None
    ) -> StagedWrite:
        """Write `rows` to a new folder without committing them. `file_counts` is passed to `Layout.write`."""
        base = self.version()
        name = f"{WRITE_ID}={base.number + 1:010d}-{uuid4().hex[:8]}"
        base.write(rows, f"{self._folder.uri}/{name}", file_counts)
        folders = (
            [f"{name}/{partition}" for partition in self._folder.names(name)]
            if base.partition_by
            else [name]
        )
        self._own_folders.update(folders)
        staged_df = self._scan(
            replace(base, folders=folders, schema=_stored_schema(rows).jsonValue())
        )
        return StagedWrite(staged_df.select(*map(quoted, rows.columns)), folders, base)

    def replace(
        self, rows: DataFrame | StagedWrite, load: Load | None = None, **notes: Any
    ) -> None:
        """Overwrite the entire table with `rows`."""
        if self._is_new(load):
            self._commit(self._draft(rows), (), load, notes)

    def replace_partitions(
        self, rows: DataFrame | StagedWrite, start: date, end: date
    ) -> None:
        """Overwrite the partitions in `rows` and clear any other day or hour partitions from `start` through `end`."""
        staged = self._draft(rows)
        replaced = {
            value
            for value in map(partition_value, staged.base.folders)
            if str(start) <= value <= str(end)
        }
        replaced.update(map(partition_value, staged.folders))
        self._commit(
            staged,
            [
                name
                for name in staged.base.folders
                if partition_value(name) not in replaced
            ],
        )

    def replace_folders(self, staged: StagedWrite, folders: Iterable[str]) -> None:
        """Replace `folders` with a staged write, preserving any data appended since it was staged."""
        latest, replaced = self.version(), set(folders)
        # Upserts are resolved in write ID order, so a partial replacement could change which row is the latest.
        if not replaced <= set(latest.folders) or (
            latest.key and replaced != set(latest.folders)
        ):
            raise FileExistsError(f"{self._folder.uri} was changed by another writer")
        self._commit(
            replace(staged, base=latest),
            [name for name in latest.folders if name not in replaced],
        )

    def append(
        self, rows: DataFrame | StagedWrite, load: Load | None = None, **notes: Any
    ) -> None:
        """Append `rows`, leaving other partitions untouched. No version is committed if nothing changes."""
        if self._is_new(load):
            staged = self._draft(rows)
            if staged.folders or load or notes or not staged.base.number:
                self._commit(
                    staged, staged.base.folders, load, notes, added=staged.folders
                )
            else:
                self._update_view(staged.base)

    def upsert(
        self, rows: DataFrame | StagedWrite, load: Load | None = None, **notes: Any
    ) -> None:
        """Upsert one change per key using merge-on-read. A row with `DELETED_COLUMN` set to true deletes its key."""
        if not self._layout.key:
            raise ValueError(f"{self._folder.uri} has no key to upsert by")
        self.append(rows, load, **notes)

    def retired_locations(self, keep: int = 2) -> list[str]:
        """Return the folders not referenced by the last `keep` versions, for a retention job to delete."""
        latest = self._journal.length()
        retained_versions = [
            self.version(number)
            for number in range(max(latest - keep, 0) + 1, latest + 1)
        ]
        candidates = [
            name
            for name in self._folder.names()
            if name < f"{WRITE_ID}={latest + 1:010d}"
        ]
        if self.version().partition_by:
            candidates = [
                f"{name}/{partition}"
                for name in candidates
                for partition in self._folder.names(name)
            ]
        referenced = {name for version in retained_versions for name in version.folders}
        return [
            f"{self._folder.uri}/{name}"
            for name in candidates
            if name not in referenced
        ]

    def remove_own_unused(self) -> None:
        """Delete the folders written by this instance that the current version does not reference."""
        for name in self._own_folders - set(self.version().folders):
            self._folder.remove(name)
            self._own_folders.remove(name)

    def _is_new(self, load: Load | None) -> bool:
        if load is None or not self.has(load):
            return True
        # The run that committed this load may have failed before updating the view.
        self._update_view(self.version())
        return False

    def _draft(self, rows: DataFrame | StagedWrite) -> StagedWrite:
        return rows if isinstance(rows, StagedWrite) else self.stage(rows)

    def _commit(
        self,
        staged: StagedWrite,
        retained_folders: Sequence[str],
        load: Load | None = None,
        notes: dict[str, Any] | None = None,
        added: Sequence[str] = (),
    ) -> None:
        base = staged.base
        schema = _stored_schema(staged.rows)
        if retained_folders and _column_types(schema) != _column_types(
            self._schema(base)
        ):
            raise ValueError(
                f"{schema.simpleString()} does not match the columns of {self._folder.uri}"
            )
        version = replace(
            base,
            number=base.number + 1,
            folders=[*retained_folders, *staged.folders],
            added=added,
            schema=schema.jsonValue(),
            loads=base.loads | ({load.name: load.sequence} if load else {}),
            notes=base.notes | (notes or {}),
        )
        self._journal.append(asdict(version), after=base.number)
        self._update_view(version)

    def _update_view(self, version: Version) -> None:
        if self._view:
            (schema, name), columns = self._view, self._schema(version)
            scan_sql = version.declare(
                self._spark, schema, self._folder.uri, columns, version.folders
            )
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{quoted(name)} AS SELECT {', '.join(map(quoted, columns.names))} "
                f"FROM (SELECT *, {_is_current_sql(version, bool(version.bucket_by))} FROM ({scan_sql})) WHERE _current"
            )

    def _current(self, df: DataFrame, version: Version) -> DataFrame:
        flagged_df = df.selectExpr(
            "*", _is_current_sql(version, BUCKET_KEY in df.columns)
        )
        return flagged_df.filter("_current").select(
            *map(quoted, self._schema(version).names)
        )

    def _schema(self, version: Version) -> StructType:
        if version.schema is not None:
            return StructType.fromJson(version.schema)
        if self._columns is None:
            raise FileNotFoundError(
                f"No table has been published at {self._folder.uri}"
            )
        return StructType.fromDDL(self._columns)

    def _scan(self, version: Version, bucketed: bool = False) -> DataFrame:
        """Read all rows in a version's folders. Spark only uses bucketing metadata when reading through the catalog."""
        root = self._folder.uri
        schema = self._schema(version)
        if bucketed:
            catalog_schema = self._view[0] if self._view else "default"
            return self._spark.sql(
                version.declare(
                    self._spark, catalog_schema, root, schema, version.folders
                )
            )
        reader = self._spark.read.schema(
            schema.add(DELETED_COLUMN, "boolean").add(WRITE_ID, "string")
        )
        if not version.folders:
            return reader.parquet().filter(F.lit(False))
        return reader.option("basePath", root).parquet(
            *[f"{root}/{name}" for name in version.folders]
        )


def _is_current_sql(version: Version, bucketed: bool) -> str:
    """Build the SQL for `_current`, which is true if a row is the latest for its key and is not a tombstone."""
    if not version.key or len(version.folders) < 2:
        return (
            f"{f'{DELETED_COLUMN} IS NOT TRUE' if version.key else 'true'} AS _current"
        )
    key = ", ".join(
        map(quoted, [BUCKET_KEY, *version.key] if bucketed else version.key)
    )
    return f"row_number() OVER (PARTITION BY {key} ORDER BY {WRITE_ID} DESC) = 1 AND {DELETED_COLUMN} IS NOT TRUE AS _current"


def _stored_schema(rows: DataFrame) -> StructType:
    return StructType(
        [column for column in rows.schema if column.name != DELETED_COLUMN]
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
