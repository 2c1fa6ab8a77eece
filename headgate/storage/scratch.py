"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession) -> str:
    """A new path under the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="headgate-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/headgate-{sc.applicationId}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back.

    This truncates the lineage like `checkpoint()`, and also gives downstream steps column pruning and accurate size
    statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk within the context. Spark recomputes partitions lost with an executor."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
