"""Incremental updates to the feature table from new events."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY, floor_to, timestamp_ntz_literal
from headgate.operators.features import (
    FEATURE_TABLE_SCHEMA,
    event_increments,
    merge_features,
    page_increments,
)
from headgate.plans.defaults import RUN_TIME
from headgate.plans.features.table import FEATURE_TABLE
from headgate.sources.loads import append_new_loads
from headgate.sources.tables import read_base, read_table
from headgate.storage.tables import StagedWrite, Load, Table
from headgate.storage.warehouse import Warehouse

_USER_PAGE_KEY = ("user_id", "page_url")


class FeatureState:
    """Incrementally maintained per-user features that stay exact no matter how late events arrive.

    State is stored in two bucketed tables: the features, and each (user, page) pair with the load that first contained
    it. Each pair is permanently attributed to one load and each load is applied to the features once, so a partially
    applied load is safe to retry, even after other loads or with additional events.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.features = warehouse.table(
            name, key=["user_id"], columns=FEATURE_TABLE_SCHEMA
        )
        self._visits = warehouse.table(f"{name}_pages", bucket_by=_USER_PAGE_KEY)

    def apply(self, events: DataFrame, load: Load, **metadata: Any) -> None:
        """Merge events into the features, writing only new (user, page) pairs and the affected users' rows."""
        if not self.features.has(load):
            self.features.upsert(self.stage(events, load), load, **metadata)

    def follow(self, events: Table) -> None:
        """Apply each unprocessed append from an events table to the features."""
        for version in range(
            max(self.features.last_sequence("appends"), 0) + 1,
            events.version().number + 1,
        ):
            self.apply(events.appended(version, version), Load("appends", version))

    def stage(self, events: DataFrame, load: Load) -> StagedWrite:
        """Record the new (user, page) pairs of an unapplied load and stage its users' updated rows for upsert."""
        visits = (
            events.filter(F.col("page_url").isNotNull())
            .select(*_USER_PAGE_KEY)
            .distinct()
        )
        self._visits.append(
            self._visits.missing(visits, _USER_PAGE_KEY).withColumn(
                "load", F.lit(str(load))
            )
        )
        first_visits = self._visits.read().filter(F.col("load") == str(load))
        partials = [
            self.features.lookup(events, ["user_id"]),
            event_increments(events),
            page_increments(first_visits),
        ]
        return self.features.stage(merge_features(partials))


def user_features_incremental(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Refresh the feature table incrementally from daily loads of arrivals, with the same result as a full rebuild.

    The raw events are read on the first run only. Arrivals are split into days at 06:00. If a day's ids and arrival
    times have changed, it is compared with the rows already ingested, so rows that become visible late still count.
    `since` excludes days that end at or before it, and `until` excludes days that end after it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    state = FeatureState(warehouse, "daily_features")
    state.apply(read_base(spark, source, "clickstream_raw"), Load("raw"))

    arrivals = read_table(spark, source, "clickstream_arrivals")
    arrived_at = F.col("arrived_at")
    if since:
        arrivals = arrivals.filter(
            arrived_at >= floor_to(timestamp_ntz_literal(since), DAY, origin=RUN_TIME)
        )
    if until:
        arrivals = arrivals.filter(
            arrived_at < floor_to(timestamp_ntz_literal(until), DAY, origin=RUN_TIME)
        )
    loads = warehouse.table("daily_features_loads")
    append_new_loads(loads, arrivals, DAY, origin=RUN_TIME)
    state.follow(loads)
    return warehouse.publish_versioned(FEATURE_TABLE, state.features.read())
