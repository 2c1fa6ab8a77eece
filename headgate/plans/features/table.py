"""Jobs that fully rebuild and publish the feature table."""

import logging
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.operators.feature_checks import get_changed_features
from headgate.operators.features import FEATURES, build_features
from headgate.operators.frames import literal_frame
from headgate.operators.keys import skew_safe_join
from headgate.sources.tables import read_all_events, read_table
from headgate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

FEATURE_TABLE = "clickstream_features"
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class PublishResult:
    """Version number and counts of the feature table immediately after a publish."""

    version: int
    row_count: int
    feature_count: int
    total_events: int


def publish_features(warehouse: Warehouse, events: DataFrame) -> PublishResult:
    """Overwrite the feature table, and record its counts and data version computed from the written files."""
    total_events = F.coalesce(F.sum("total_events"), F.lit(0)).alias("total_events")
    published = warehouse.publish_versioned(
        FEATURE_TABLE, build_features(events), total_events
    )
    version = warehouse.table(FEATURE_TABLE).version()
    feature_count = len(published.drop("user_id").columns)
    result = PublishResult(
        version.number,
        version.notes["row_count"],
        feature_count,
        version.notes["total_events"],
    )
    warehouse.log.report("build_features", table=FEATURE_TABLE, **asdict(result))
    return result


def user_features(
    spark: SparkSession, source: str, *, table: str = "clickstream_raw"
) -> DataFrame:
    """Compute the eight per-user features without writing them.

    The features are the total event count, counts for four event types, distinct pages, and first and last seen
    timestamps. Events are not deduplicated, and those with a null user id are aggregated into a single row.
    """
    return build_features(read_table(spark, source, table))


def feature_preview(
    spark: SparkSession, source: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the feature rows with the lowest user ids, so the preview is deterministic.

    The `rows` users are selected from the id column first, to avoid counting distinct pages for all other users.
    """
    events = read_table(spark, source, "clickstream_raw")
    users = F.broadcast(_preview_features(events.select("user_id").distinct(), rows))
    return _preview_features(
        build_features(skew_safe_join(events, users, ["user_id"])), rows
    )


def feature_table_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    table: str = "clickstream_raw"
) -> DataFrame:
    """Rebuild `clickstream_features` from the raw events, log its counts and first rows, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    events = read_table(spark, source, table)
    warehouse.log.report("read_events", table=table, row_count=events.count())
    publish_features(warehouse, events)
    published = warehouse.read(FEATURE_TABLE)
    for row in (
        _preview_features(published, PREVIEW_ROWS)
        .select(F.to_json(F.struct("*")).alias("text"))
        .collect()
    ):
        logger.info("%s: %s", FEATURE_TABLE, row.text)
    return published


def feature_table_replace(
    spark: SparkSession, source: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish features from the raw events, then replace them with a version that includes the arrivals.

    Returns one row per version. The replacement is atomic, and the first version remains readable.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = (
        read_table(spark, source, "clickstream_raw"),
        read_all_events(spark, source),
    )
    results = [publish_features(warehouse, events) for events in inputs]
    current_version = warehouse.table(FEATURE_TABLE).version().number
    return literal_frame(
        spark,
        [(*astuple(result), result.version == current_version) for result in results],
        "version int, row_count bigint, feature_count bigint, total_events bigint, is_current boolean",
    )


def feature_table_changes(
    spark: SparkSession, source: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the feature rows that the arrivals insert or update, and upsert only those into a serving table.

    The serving table is initialized with features from the raw events. Later runs list the changes since the last run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    serving = warehouse.table("clickstream_features_serving", key=["user_id"])
    if not serving.exists():
        serving.replace(user_features(spark, source))
    refreshed = build_features(read_all_events(spark, source))
    changes = warehouse.publish(
        "clickstream_feature_changes", get_changed_features(serving.read(), refreshed)
    )
    serving.upsert(changes.select("user_id", *FEATURES))
    return changes.drop(*FEATURES)


def _preview_features(features: DataFrame, rows: int) -> DataFrame:
    return features.orderBy("user_id").limit(rows)
