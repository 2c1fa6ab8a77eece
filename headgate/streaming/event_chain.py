"""End-to-end event pipeline, from broker records to the published feature table."""

from pyspark.sql import DataFrame, SparkSession

from headgate.plans.clickstream.event_table import DeduplicatedEventTable
from headgate.plans.features.incremental import FeatureState
from headgate.plans.features.table import FEATURE_TABLE
from headgate.sources.tables import read_table
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from headgate.streaming.consumer import REPLAY_BATCHES
from headgate.streaming.ingest import EventIngest


def clickstream_broker_to_features_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    replay_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream broker records into the event table and refresh the features from it, counting each event exactly once.

    `clickstream_merged` is seeded with the raw events and the arrivals. Each downstream step reads only unprocessed
    appends from its upstream table, so a run can resume from any point and no step tracks progress by event time.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    merged = DeduplicatedEventTable(warehouse)
    ingest = EventIngest(warehouse)
    merged.start(read_table(spark, source, "clickstream_raw"))
    merged.merge(read_table(spark, source, "clickstream_arrivals"))

    ingest.consume_table(source, "stream_records", "arrived_at", replay_batches)
    load = Load("landed", ingest.events.version().number)
    if not merged.table.has(load):
        merged.merge(
            ingest.events.appended(
                merged.table.last_sequence(load.name) + 1, load.sequence
            ),
            load,
        )

    state = FeatureState(warehouse, "merged_event_features")
    state.follow(merged.table)
    return warehouse.publish_versioned(FEATURE_TABLE, state.features.read())
