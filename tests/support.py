"""Helpers for building inputs, comparing results and stopping jobs halfway."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import current_thread, main_thread
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from headgate.equivalent_sql import get_equivalent_sql
from headgate.sources.schemas import SCHEMAS
from headgate.storage.files import Journal

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(BaseException):
    """Stands for the death of the process, which no `except Exception` can catch."""


class StreamStopped(Exception):
    """`Stopped` inside a stream's batch. Spark is told of ordinary exceptions only, and would wait for any other."""


def make_arrow_table(rows: Sequence[Sequence], columns: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[kind])
            for name, kind in map(str.split, columns.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], columns: str) -> DataFrame:
    """A DataFrame with the columns of an input table, or with columns given as DDL."""
    columns = SCHEMAS.get(columns, columns)
    return spark.createDataFrame(make_arrow_table(rows, columns), columns)


def write_source(folder: Path, **tables: Sequence[Sequence]) -> str:
    for name, columns in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


class GrowingSource:
    """A source whose tables start empty and grow by files."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._numbers = count()
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir()
        self.add(**dict.fromkeys(SCHEMAS, ()))

    def add(self, days_old: int = 0, **tables: Sequence[Sequence]) -> str:
        for name, rows in tables.items():
            file = f"{self.path}/{name}.parquet/{next(self._numbers)}.parquet"
            pq.write_table(make_arrow_table(rows, SCHEMAS[name]), file)
            os.utime(file, (os.path.getmtime(file) - days_old * 86400,) * 2)
        return self.path


def sort_rows(rows) -> list[tuple]:
    """Rows as tuples, in an order that small differences between floats do not change."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [f"{v:.6e}" if isinstance(v, float) else repr(v) for v in row],
    )


def collect_sorted(result: DataFrame) -> list[tuple]:
    return sort_rows(result.collect())


def run_duckdb_query(source: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        files = Path(source, f"{name}.parquet")
        connection.read_parquet(
            str(files / "*.parquet" if files.is_dir() else files)
        ).create_view(name)
    return connection.execute(sql)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        if got != wanted:
            assert got == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in wanted
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, job: Callable, source: str) -> None:
    """`result` has the columns and rows that the job's equivalent SQL gives on `source`."""
    expected = run_duckdb_query(source, get_equivalent_sql(job))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_with_crash_after_each_commit(
    run: Callable[[], DataFrame],
) -> tuple[DataFrame, int]:
    """Call `run` until it finishes, stopping it after each table version or model that it commits.

    A commit that an attempt merely repeats is let through, so every attempt gets one step further. Returns the
    result and the number of stops.
    """
    append = Journal.append
    repeated: list[str] = []
    for stops in count():
        made: list[str] = []

        def append_then_stop(journal, entry, after=None, made=made, repeated=repeated):
            number = append(journal, entry, after)
            if "body" not in entry:
                made.append(f"{journal.location} {entry.get('loads')}")
                if made.count(made[-1]) > repeated.count(made[-1]):
                    raise (
                        Stopped if current_thread() is main_thread() else StreamStopped
                    )
            return number

        try:
            with patch.object(Journal, "append", append_then_stop):
                return run(), stops
        except BaseException as error:
            if Stopped.__name__ not in f"{error!r} {error}":
                raise
        repeated.append(made[-1])
