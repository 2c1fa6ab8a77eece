"""Base consumer for processing a live stream or replaying a stored table as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headgate.operators.frames import range_partition_filters
from headgate.sources.tables import (
    UNLIMITED_FILE_AGE,
    WAREHOUSE_PREFIX,
    read_table,
    stream_table,
)
from headgate.storage.files import Folder
from headgate.storage.scratch import materialize
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse

REPLAY_BATCHES = 3


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add `batch_stamp`, the time at which Spark planned the row's micro-batch. It is stable across retries."""
    return stream.withColumn("batch_stamp", F.unix_micros(F.current_timestamp()))


def is_new_key() -> Column:
    """Return an aggregate expression that is true if all rows for a key arrived in the same micro-batch.

    In update mode, that is the current micro-batch. Requires the column added by `with_batch_timestamp`.
    """
    return F.min("batch_stamp") == F.max("batch_stamp")


class Consumer(ABC):
    """Base class for incrementally updating warehouse tables from a stream.

    Spark retries a micro-batch if the query stopped before committing it, so `apply` must be idempotent. If `prepare`
    is stateful, `apply` must read every batch, including retries, because reading it is what updates the state store.
    Watermarks are not used: they drop late rows, which these tables must include.
    """

    name: str
    # The input columns that the consumer requires.
    inputs: Sequence[str]
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/streams/{self.name}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, load: Load) -> None:
        """Update the target tables with one micro-batch of prepared rows."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval` if given; otherwise process available data and stop."""
        writer = (
            self.prepare(stream.select(*self.inputs))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder.uri}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.apply(batch, Load(self.name, batch_id))
            )
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream).awaitTermination()

    def consume_table(
        self, source: str, table: str, order_by: str, replay_batches: int
    ) -> None:
        """Replay a table in `replay_batches` micro-batches or, if 0, stream its new files incrementally.

        Warehouse tables are always replayed, because compaction rewrites existing rows into new files.
        """
        replay_batches = replay_batches or int(str(source).startswith(WAREHOUSE_PREFIX))
        was_replayed = self._folder.exists("inbox")
        if self._folder.exists("checkpoint") and was_replayed != bool(replay_batches):
            prior_mode = "replayed" if was_replayed else "followed"
            raise ValueError(
                f"{self.name} has {prior_mode} its input here; switching would count those rows again"
            )
        if replay_batches:
            self.replay(
                read_table(self.warehouse.spark, source, table),
                order_by,
                replay_batches,
            )
        else:
            self.catch_up(stream_table(self.warehouse.spark, source, table))

    def replay(self, df: DataFrame, order_by: str, num_batches: int) -> None:
        """Replay a static DataFrame as a stream of micro-batches ordered by the `order_by` column.

        Rows are written once, one folder per batch, and the folders are moved into the stream's input directory one
        at a time. A later call resumes an interrupted replay, then processes any rows not yet in those folders. Finding
        them requires a full comparison, so prefer streaming new files directly for large append-only tables.
        """
        df = df.select(*dict.fromkeys([*self.inputs, order_by]))
        reader = df.sparkSession.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        existing_paths = [
            f"{self._folder.uri}/{name}"
            for name in ("waiting", "inbox")
            if self._folder.exists(name)
        ]
        new_df = (
            materialize(df.exceptAll(reader.parquet(*existing_paths)))
            if existing_paths
            else df
        )
        if not existing_paths or not new_df.isEmpty():
            self._write_batches(new_df, order_by, num_batches)

        self._folder.create_folder("inbox")
        stream_reader = df.sparkSession.readStream.schema(df.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        query = self.start(
            stream_reader.parquet(
                f"{self._folder.uri}/inbox", recursiveFileLookup=True
            ),
            "0 seconds",
        )
        try:
            query.processAllAvailable()
            for replay_dir in self._folder.names("waiting"):
                for batch_dir in self._folder.names(f"waiting/{replay_dir}"):
                    self._folder.move(
                        f"waiting/{replay_dir}/{batch_dir}",
                        f"inbox/{replay_dir}/{batch_dir}",
                    )
                    query.processAllAvailable()
        finally:
            query.stop()

    def _write_batches(self, df: DataFrame, order_by: str, num_batches: int) -> None:
        filters = range_partition_filters(df, order_by, num_batches)
        batch_id = F.coalesce(
            *[
                F.when(in_batch, f"{index:06d}")
                for index, in_batch in enumerate(filters)
            ]
        )
        staging_dir = f"writing-{uuid4().hex}"
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            f"{self._folder.uri}/{staging_dir}"
        )
        self._folder.move(
            staging_dir, f"waiting/{len(self._folder.names('waiting')):06d}"
        )
