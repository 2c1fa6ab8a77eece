"""Incremental current-state and history tables for customers, and customer identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import timestamp_ntz_literal
from headgate.operators.customer_records import (
    LANDING_ORDER,
    VERSION_SCHEMA,
    deduplicate_customers,
    get_identified_landings,
    build_identity_clusters,
    get_record_upserts,
    build_version_history,
    count_status_transitions,
)
from headgate.operators.frames import range_partition_filters, union_all
from headgate.operators.keys import skew_safe_join
from headgate.sources.schemas import CUSTOMER_COLUMNS, CUSTOMER_FIELDS
from headgate.sources.tables import read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse


class CurrentCustomers:
    """Current-state table with the latest record for each customer id.

    A landing overwrites a stored record only if it is newer, so batches may arrive out of order, overlap or be
    replayed. When a raw row is overwritten, its original fields are preserved in the `base` column.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("customers_current", key=["customer_id"])
        self._raw_without_id = warehouse.table("customers_without_id")
        self._landings_without_id = warehouse.table(
            "customer_landings_without_id", key=["landing_id"]
        )

    def start(self, customers: DataFrame) -> None:
        """Initialize the table from the raw customers if it does not exist yet."""
        if self.table.exists():
            return
        self._raw_without_id.replace(_without_id(customers))
        records = deduplicate_customers(customers)
        types = {
            "landed_at": "timestamp_ntz",
            "landing_id": "bigint",
            "base": records.select(*CUSTOMER_FIELDS).schema,
        }
        self.table.replace(
            records.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in types.items()}
            )
        )

    def merge(self, landings: DataFrame) -> None:
        """Upsert one batch of landings, writing only the customers that changed."""
        self._landings_without_id.upsert(_without_id(landings))
        existing = self.table.lookup(landings, ["customer_id"]).select(
            "customer_id", *LANDING_ORDER, _raw_fields()
        )
        self.table.upsert(
            get_record_upserts(landings, existing).select(
                *CUSTOMER_COLUMNS, *LANDING_ORDER, "previous.base"
            )
        )

    def read(self) -> DataFrame:
        """Return the current records, with an `action` column describing the change from each customer's raw row."""
        action = (
            F.when(_raw_fields().isNull(), "inserted")
            .when(_raw_fields() == F.struct(*CUSTOMER_FIELDS), "unchanged")
            .otherwise("updated")
        )
        return self.table.read().select(
            *CUSTOMER_COLUMNS, "landed_at", action.alias("action")
        )


class CustomerHistory:
    """SCD Type 2 table with every version of each customer and its validity interval.

    All landings are stored alongside the history: an unchanged resend does not create a version, but it becomes one
    if a late-arriving batch inserts a different record before it.
    """

    def __init__(self, warehouse: Warehouse):
        self._landings = warehouse.table(
            "customer_history_landings", bucket_by=["landing_id"]
        )
        self._versions = warehouse.table(
            "customer_history",
            key=["customer_id", "version_no"],
            bucket_by=["customer_id"],
            columns=VERSION_SCHEMA,
        )

    def merge(self, landings: DataFrame) -> None:
        """Merge one batch of landings. The merge is idempotent, and batches may arrive in any order.

        Each customer's versions are rebuilt from their earliest landing in the batch onwards, so an on-time batch
        reads no older landings. Adding landings never reduces the version count, so no deletes are needed.
        """
        landings = get_identified_landings(landings)
        start, *id_range = landings.agg(
            F.min("landed_at"), F.min("landing_id"), F.max("landing_id")
        ).first()
        if start is None:
            return
        self._landings.append(
            self._landings.missing(
                landings, ["landing_id"], F.col("landing_id").between(*id_range)
            )
        )

        earliest = F.col("earliest")
        join_keys = ["customer_id"]
        affected = materialize(
            landings.groupBy("customer_id").agg(F.min("landed_at").alias("earliest"))
        )
        recent = self._landings.read().filter(
            F.col("landed_at") >= timestamp_ntz_literal(start)
        )
        landings_to_replay = skew_safe_join(recent, affected, join_keys).filter(
            F.col("landed_at") >= earliest
        )
        prior_versions = skew_safe_join(
            self._versions.lookup(affected, join_keys), affected, join_keys
        ).filter(
            (F.col("valid_from") < earliest)
            & (F.col("is_current") | (F.col("valid_to") >= earliest))
        )
        self._versions.upsert(build_version_history(landings_to_replay, prior_versions))

    def read(self) -> DataFrame:
        return self._versions.read()


def customer_upsert(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    loads: int = 3,
    after_landing_id: int | None = None,
) -> DataFrame:
    """Upsert the landings in `loads` batches into the current customers table, initialized from the raw table.

    Rows with a null id are quarantined. Returns one row per customer, marked inserted, updated or unchanged.
    If `after_landing_id` is set, landings up to that id are assumed to be merged already and are skipped.
    """
    current = CurrentCustomers(warehouse or Warehouse.scratch(spark))
    current.start(read_table(spark, source, "customers_raw"))
    for batch in _read_landing_batches(spark, source, loads, after_landing_id):
        current.merge(batch)
    return current.read()


def customer_history(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    loads: int = 2,
    after_landing_id: int | None = None,
) -> DataFrame:
    """Merge the landings in `loads` batches into a history table with one row per customer version.

    If `after_landing_id` is set, landings up to that id are assumed to be merged already and are skipped.
    """
    history = CustomerHistory(warehouse or Warehouse.scratch(spark))
    for batch in _read_landing_batches(spark, source, loads, after_landing_id):
        history.merge(batch)
    return history.read()


def customer_status_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count status transitions, such as churn and reactivation, which net out in the summary report."""
    return count_status_transitions(read_table(spark, source, "customer_landings"))


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids linked transitively by shared email addresses, to count people rather than accounts."""
    tables = (
        read_table(spark, source, name)
        for name in ("customers_raw", "customer_landings")
    )
    return build_identity_clusters(
        union_all(table.select("customer_id", "email") for table in tables)
    )


def _read_landing_batches(
    spark: SparkSession, source: str, loads: int, after_landing_id: int | None
) -> list[DataFrame]:
    """Split the landings into batches in commit order, which may differ from `landed_at` order."""
    landings = read_table(spark, source, "customer_landings")
    if after_landing_id is not None:
        landings = landings.filter(F.col("landing_id") > after_landing_id)
    return [
        landings.filter(batch_filter)
        for batch_filter in range_partition_filters(landings, "landing_id", loads)
    ]


def _raw_fields() -> Column:
    """Return a stored customer's original raw fields as a struct, or null if a landing inserted the customer."""
    return (
        F.when(F.col("landing_id").isNull(), F.struct(*CUSTOMER_FIELDS))
        .otherwise(F.col("base"))
        .alias("base")
    )


def _without_id(df: DataFrame) -> DataFrame:
    return df.filter(F.col("customer_id").isNull()).hint("rebalance")
