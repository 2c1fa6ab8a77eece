"""Ingestion of broker records into a typed, deduplicated event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.operators.events import event_date
from headgate.sources.broker import parse_records
from headgate.sources.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from headgate.sources.tables import LANDED_EVENTS
from headgate.storage.layout import ROWS_PER_FILE
from headgate.storage.scratch import cached
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from headgate.streaming.consumer import (
    REPLAY_BATCHES,
    Consumer,
    is_new_key,
    with_batch_timestamp,
)

_ARRIVAL_ORDER = ("arrived_at", "shard_id", "shard_offset")


class EventIngest(Consumer):
    """Appends the first valid record for each event ID to `clickstream_events` and quarantines invalid records.

    Each record is parsed once. A single streaming aggregation keeps the first record per deduplication key (the event
    ID, or the shard and offset of an invalid record) and flags new keys. This detects duplicates however late they
    arrive, without reading the table. Unlike `dropDuplicates`, it partially aggregates before the shuffle and selects
    the record deterministically.
    """

    name = "event_ingest"
    inputs = (*_ARRIVAL_ORDER, "payload")
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{EVENT_SCHEMA}, event_date date, arrived_at timestamp_ntz"
        self.events = warehouse.table(
            LANDED_EVENTS, partition_by="event_date", columns=schema
        )
        self.quarantine = warehouse.table("stream_records_quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_invalid = F.col("reason").isNotNull()
        offset_key = F.concat_ws(" ", F.lit("record"), "shard_id", "shard_offset")
        dedup_key = F.when(is_invalid, offset_key).otherwise(
            F.concat(F.lit("event "), "event_id")
        )
        parsed_df = parse_records(stream).withColumns(
            {"identity": dedup_key, "payload": F.when(is_invalid, F.col("payload"))}
        )
        record = F.struct(*self.inputs, *EVENT_COLUMNS, "reason")
        # Also group each record under a per-batch key to get the micro-batch's input row count.
        group_keys = F.array("identity", F.concat(F.lit("batch "), "batch_stamp"))
        return (
            with_batch_timestamp(parsed_df)
            .select(
                record.alias("record"),
                "batch_stamp",
                F.posexplode(group_keys).alias("place", "identity"),
            )
            .groupBy("identity")
            .agg(
                F.min(F.when(F.col("place") == 0, F.col("record"))).alias("first"),
                ((F.max("place") == 0) & is_new_key()).alias("is_new"),
                F.sum("place").alias("records"),
            )
            .select("first.*", "is_new", "records")
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        is_new = F.col("is_new")
        is_valid = F.col("reason").isNull()
        with cached(batch) as deduplicated_df:
            received, loaded, quarantined = deduplicated_df.agg(
                F.coalesce(F.sum("records"), F.lit(0)),
                F.count_if(is_new & is_valid),
                F.count_if(is_new & ~is_valid),
            ).first()
            counts = {
                "loaded": loaded,
                "repeated": received - loaded - quarantined,
                "quarantined": quarantined,
            }
            # Running totals are committed atomically with the rows, so a retried batch is not double-counted.
            totals = {
                name: total + counts[name] for name, total in self.totals().items()
            }
            events_df = deduplicated_df.filter(is_new & is_valid).select(
                *EVENT_COLUMNS, event_date(), "arrived_at"
            )
            invalid_df = deduplicated_df.filter(is_new & ~is_valid).select(
                *self.inputs, "reason"
            )
            self.quarantine.append(
                invalid_df.repartition(1 + quarantined // ROWS_PER_FILE), load
            )
            self.events.append(events_df, load, **totals)
        self.warehouse.log.report("land_events", batch=load.sequence, **self.totals())

    def totals(self) -> dict[str, int]:
        """Return the cumulative counts of loaded, duplicate and quarantined records."""
        metadata = self.events.version().notes
        return {
            name: metadata.get(name, 0)
            for name in ("loaded", "repeated", "quarantined")
        }


def clickstream_stream_ingest(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Ingest broker records in arrival order into a date-partitioned event table, and return that table."""
    consumer = EventIngest(warehouse or Warehouse.scratch(spark))
    consumer.consume_table(source, "stream_records", "arrived_at", replay_batches)
    return consumer.events.read()
