"""Parse click events from a message broker: sharded JSON payloads with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.functions.json_values import get_json_field, parse_object, string_value
from headgate.functions.timestamps import as_utc, parse_zoned_time
from headgate.sources.schemas import EVENT_COLUMNS


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the `stream_records` schema."""
    return messages.select(
        F.col("partition").cast("bigint").alias("shard_id"),
        F.col("offset").alias("shard_offset"),
        as_utc(F.col("timestamp")).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse payloads into the event columns and add a rejection `reason`, which is null for valid records.

    A valid payload is a single JSON object with a non-empty string `event_id` and a valid, timezone-aware
    `event_timestamp`. Non-string values in the other fields become null.
    """
    document = F.col("_document")
    rejection_reason = (
        F.when(document.isNull(), "malformed")
        .when(F.coalesce("event_id", F.lit("")) == "", "missing_event_id")
        .when(F.col("event_timestamp").isNull(), "bad_timestamp")
    )
    return (
        records.withColumn("_document", parse_object(F.col("payload")))
        .withColumns(
            {
                name: string_value(get_json_field(document, name))
                for name in EVENT_COLUMNS
            }
        )
        .withColumn("event_timestamp", parse_zoned_time(F.col("event_timestamp")))
        .withColumn("reason", rejection_reason)
        .drop("_document")
    )
