"""Incremental customer summary maintained from a stream of customer changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.operators.customer_records import (
    LANDING_ORDER,
    get_identified_landings,
    get_record_upserts,
)
from headgate.operators.customers import status_report
from headgate.sources.schemas import CUSTOMER_SCHEMA, CUSTOMER_COLUMNS
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from headgate.streaming.consumer import REPLAY_BATCHES, Consumer


class StreamingCustomerSummary(Consumer):
    """Maintains the latest record for each customer and updates the per-status counts when it changes.

    The report is updated from each micro-batch's deltas and is never recomputed from the full customer table.
    """

    name = "customer_summary_live"
    inputs = (*CUSTOMER_COLUMNS, *LANDING_ORDER)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        record_schema = f"{CUSTOMER_SCHEMA}, landed_at timestamp_ntz, landing_id bigint"
        report_schema = "status string, customers bigint, null_emails bigint, null_rate double, share double"
        self.current = warehouse.table(
            "customers_live", key=["customer_id"], columns=record_schema
        )
        self.report = warehouse.table(self.name, columns=report_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_identified_landings(stream)

    def apply(self, batch: DataFrame, load: Load) -> None:
        stored_df = self.current.lookup(batch, ["customer_id"]).select(
            "customer_id", "email", "status", *LANDING_ORDER
        )
        staged_upserts = self.current.stage(get_record_upserts(batch, stored_df))

        deltas = F.array(
            _summary_delta(F.struct("status", "email"), 1),
            _summary_delta(F.col("previous"), -1),
        )
        counts_df = (
            staged_upserts.rows.select(F.inline(deltas))
            .unionByName(
                self.report.read().select("status", "customers", "null_emails")
            )
            .groupBy("status")
            .agg(
                F.sum("customers").alias("customers"),
                F.sum("null_emails").alias("null_emails"),
            )
            .filter(F.col("customers") > 0)
        )
        # Commit the report first: a retried batch computes the same deltas as long as the records are unchanged.
        self.report.replace(status_report(counts_df), load)
        self.current.upsert(staged_upserts, load)


def stream_customer_summary(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain customer counts per status as records arrive, using the latest record for each customer."""
    consumer = StreamingCustomerSummary(warehouse or Warehouse.scratch(spark))
    consumer.consume_table(source, "customer_landings", "landing_id", replay_batches)
    return consumer.report.read()


def _summary_delta(record: Column, sign: int) -> Column:
    """Return a record's signed contribution to the counts for its status. A null record contributes zero."""
    weight = F.when(record.isNotNull(), sign).otherwise(0)
    null_emails = F.when(record["email"].isNull(), weight).otherwise(0)
    return F.struct(
        record["status"].alias("status"),
        weight.alias("customers"),
        null_emails.alias("null_emails"),
    )
