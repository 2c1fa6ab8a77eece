import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from headgate.session import build_session
from headgate.storage.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import GrowingSource, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "headgate-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_source():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes a source directory from lists of rows. Omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def growing_source(tmp_path_factory):
    return GrowingSource(tmp_path_factory.mktemp("growing"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each write in the test, since warehouse-backed jobs do their work during writes."""
    plans = []

    def with_plan_capture(write_method):
        def record_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write_method(writer, *args, **kwargs)

        return record_and_write

    for method_name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            with_plan_capture(getattr(DataFrameWriter, method_name)),
        )
    return plans


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions to cut state store and bucket file I/O, which dominates tests that rerun a job."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**cluster_conf, "spark.sql.shuffle.partitions": "3"}):
        yield
