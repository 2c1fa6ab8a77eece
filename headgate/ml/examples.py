"""Build training examples from point-in-time user features and churn labels."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.timestamps import WEEK, timestamp_ntz_literal
from headgate.operators.events import filter_attributable_events
from headgate.operators.features import (
    COUNT_FEATURES,
    build_features,
    feature_aggregates,
    build_feature_snapshots,
)
from headgate.operators.frames import alias_columns

# A user with no events for this long is considered churned.
HORIZON = WEEK

# Model inputs, as SQL expressions over the features and their `as_of` time. The two timestamps
# are converted to elapsed days so that a model generalizes to later dates.
MODEL_INPUTS = {
    **{name: f"double({name})" for name in COUNT_FEATURES},
    "tenure_days": "((as_of - first_seen) DIV INTERVAL '0.000001' SECOND) / 86400e6",
    "idle_days": "((as_of - last_seen) DIV INTERVAL '0.000001' SECOND) / 86400e6",
}


def get_events_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the events at or before `as_of` that can be attributed to a user."""
    return filter_attributable_events(events).filter(
        F.col("event_timestamp") <= timestamp_ntz_literal(as_of)
    )


def build_features_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Build the features for scoring every user seen at or before `as_of`."""
    return build_features(get_events_as_of(events, as_of)).withColumn(
        "as_of", timestamp_ntz_literal(as_of)
    )


def build_labelled_examples(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return the `build_features_as_of` features at `cutoff`, with `label` 1 if no event follows within `horizon`.

    Features and labels are computed in one aggregation, so the events are scanned once and no join is needed.
    """
    is_observed = F.col("event_timestamp") <= timestamp_ntz_literal(cutoff)
    return (
        get_events_as_of(events, cutoff + horizon)
        .groupBy("user_id")
        .agg(
            *alias_columns(feature_aggregates(is_observed)),
            F.bool_and(is_observed).cast("int").alias("label"),
        )
        .filter(F.col("total_events") > 0)
        .withColumn("as_of", timestamp_ntz_literal(cutoff))
    )


def build_examples_by_cutoff(
    events: DataFrame, first_cutoff: datetime, num_cutoffs: int, horizon: timedelta
) -> DataFrame:
    """Return the `build_labelled_examples` rows for cutoffs one `horizon` apart, without rescanning events for each.

    A user is labelled as churned if their event count is unchanged in the next snapshot.
    """
    next_total_events = F.lead("total_events").over(
        Window.partitionBy("user_id").orderBy("as_of")
    )
    return (
        build_feature_snapshots(
            filter_attributable_events(events), first_cutoff, num_cutoffs + 1, horizon
        )
        .withColumn("label", (next_total_events == F.col("total_events")).cast("int"))
        .filter(F.col("label").isNotNull())
    )


def user_fold(num_folds: int) -> Column:
    """Assign a fold in `[0, num_folds)` by hashing the user id, so splits are deterministic across runs."""
    return F.crc32(F.col("user_id").cast("binary")) % num_folds


@dataclass(frozen=True)
class LabelCounts:
    users: int
    churned: int

    @classmethod
    def of(cls, examples: DataFrame) -> Self:
        return cls(*examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first())

    @property
    def has_both(self) -> bool:
        """Whether both churned and retained users are present."""
        return 0 < self.churned < self.users

    @property
    def churn_rate(self) -> float:
        return self.churned / self.users if self.users else 0.0
