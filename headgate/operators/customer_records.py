"""Customer deduplication, upserts, SCD Type 2 history and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.functions.text import normalized_email
from headgate.operators.components import connected_components
from headgate.operators.frames import union_all
from headgate.operators.keys import max_row_per_key, skew_safe_join
from headgate.operators.running import OrderedRows, RunningAggregate
from headgate.sources.schemas import CUSTOMER_COLUMNS, CUSTOMER_FIELDS
from headgate.storage.scratch import materialize

# Sort key that orders landings by recency, independent of load order.
LANDING_ORDER = ("landed_at", "landing_id")

VERSION_SCHEMA = (
    "customer_id string, version_no bigint, name string, email string, status string, created_at timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def get_identified_landings(landings: DataFrame) -> DataFrame:
    """Select the customer and ordering columns of landings with a non-null `customer_id`."""
    return landings.filter(F.col("customer_id").isNotNull()).select(
        *CUSTOMER_COLUMNS, *LANDING_ORDER
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the most recently created raw row per id, breaking ties by content so reruns are deterministic."""
    identified = customers.filter(F.col("customer_id").isNotNull())
    return max_row_per_key(
        identified, ["customer_id"], ["created_at", "email", "name", "status"]
    )


def get_record_upserts(landings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each customer's latest landing, unless the `existing` record is at least as recent.

    The `previous` column contains the full row being replaced, or null for a new customer.
    """
    latest = max_row_per_key(
        get_identified_landings(landings), ["customer_id"], LANDING_ORDER
    )
    previous = existing.select(
        "customer_id", F.struct(*existing.columns).alias("previous")
    )
    previous_sort_key = F.struct(
        *[F.col("previous")[name].alias(name) for name in LANDING_ORDER]
    )
    return skew_safe_join(latest, previous, ["customer_id"], "left").filter(
        F.struct(*LANDING_ORDER) > previous_sort_key
    )


def build_version_history(landings: DataFrame, prior_versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing a customer's consecutive identical records into one version.

    `prior_versions` contains the version that was valid just before each customer's first row in `landings`, if any.
    That version is returned with an updated `valid_to`, and version numbering continues from it.
    """
    prior_records = prior_versions.select(
        *CUSTOMER_COLUMNS, F.col("valid_from").alias("landed_at"), "version_no"
    )
    records = materialize(union_all([get_identified_landings(landings), prior_records]))
    record = F.struct(*CUSTOMER_FIELDS)
    version_increment = F.coalesce("version_no", F.lit(1))
    versions = (
        OrderedRows.of(records, ["customer_id"], LANDING_ORDER)
        .with_running(
            {
                "before": RunningAggregate(
                    F.max, F.struct(*LANDING_ORDER, record.alias("record"))
                )
            }
        )
        .keep(~F.col("before.record").eqNullSafe(record), records.columns)
        .with_running(
            {
                "earlier": RunningAggregate(F.sum, version_increment),
                "valid_to": RunningAggregate(F.min, "landed_at", later=True),
            }
        )
    )
    return versions.rows.select(
        "customer_id",
        (F.col("earlier") + version_increment).alias("version_no"),
        *CUSTOMER_FIELDS,
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def count_status_transitions(landings: DataFrame) -> DataFrame:
    """Count status changes and distinct customers for each `(from_status, to_status)` pair."""
    statuses = get_identified_landings(landings).select(
        "customer_id", *LANDING_ORDER, "status"
    )
    return (
        OrderedRows.of(statuses, ["customer_id"], LANDING_ORDER)
        .with_running(
            {"before": RunningAggregate(F.max, F.struct(*LANDING_ORDER, "status"))}
        )
        .rows.filter(
            F.col("before").isNotNull()
            & ~F.col("before.status").eqNullSafe(F.col("status"))
        )
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("customer_id").alias("customers"),
            F.max("landed_at").alias("last_changed"),
        )
    )


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster customer ids linked by shared emails, returning each id with its cluster's minimum id and size.

    Each id is linked only to the minimum id for an email, so an email shared by n ids yields n - 1 edges, not n * n.
    """
    identified = records.filter(F.col("customer_id").isNotNull())
    emails = identified.select(
        F.col("customer_id").alias("left"),
        normalized_email(F.col("email")).alias("address"),
    )
    emails = emails.filter(F.col("address").isNotNull()).distinct()
    shared_emails = (
        emails.groupBy("address")
        .agg(F.min("left").alias("right"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )

    components = materialize(
        connected_components(skew_safe_join(emails, shared_emails, ["address"]))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members = skew_safe_join(
        components.withColumnRenamed("node", "customer_id"), clusters, ["component"]
    )
    return (
        identified.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
