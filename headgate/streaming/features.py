"""Per-user features and churn scores, updated incrementally from an event stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY, timestamp_ntz_literal
from headgate.ml.examples import get_events_as_of
from headgate.ml.model import ChurnModel
from headgate.ml.registry import ModelRegistry
from headgate.operators.events import filter_attributable_events
from headgate.operators.features import (
    FEATURE_TABLE_SCHEMA,
    feature_aggregates,
    merge_features,
)
from headgate.operators.frames import alias_columns
from headgate.plans.churn.training import get_or_train_active_model
from headgate.plans.defaults import CUTOFF, RUN_TIME
from headgate.plans.features.incremental import FeatureState
from headgate.sources.tables import read_base, read_table
from headgate.storage.scratch import materialize
from headgate.storage.tables import Load
from headgate.storage.warehouse import Warehouse
from headgate.streaming.consumer import (
    REPLAY_BATCHES,
    Consumer,
    is_new_key,
    with_batch_timestamp,
)

SCORING_TIME = RUN_TIME + 3 * DAY

_FEATURE_INPUTS = ("user_id", "event_type", "page_url", "event_timestamp")


class StreamingFeatures(Consumer):
    """Upserts exact features for the users in each micro-batch.

    A single streaming aggregation keeps one row per user and one per (user, page) pair. Rows are partially aggregated
    before the shuffle, and a high-volume user's pages are spread across tasks to avoid skew. Streaming does not support
    exact distinct counts, so the number of new pairs in each batch is added to the user's stored `unique_pages`.
    """

    name = "clickstream_features_live"
    inputs = _FEATURE_INPUTS
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.features = warehouse.table(
            self.name, key=["user_id"], columns=FEATURE_TABLE_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A null page marks the user-level aggregate row.
        pages = F.explode(F.array_distinct(F.array(F.lit(None), "page_url")))
        aggs = feature_aggregates(F.col("page").isNull())
        aggs["unique_pages"] = (F.col("page").isNotNull() & is_new_key()).cast("bigint")
        return (
            with_batch_timestamp(stream)
            .withColumn("page", pages)
            .groupBy("user_id", "page")
            .agg(*alias_columns(aggs))
            .drop("page")
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        updates_df = materialize(merge_features([batch]))
        stored_page_counts_df = self.features.lookup(updates_df, ["user_id"]).select(
            "user_id", "unique_pages"
        )
        self.features.upsert(merge_features([updates_df, stored_page_counts_df]), load)


class StreamingChurnScores(Consumer):
    """Rescores the users in each micro-batch with the given model, using their features as of `scoring_time`.

    Features are stored in tables because a batch job cannot backfill streaming state from historical events.
    Events after the scoring time are buffered in a separate table until a later run's scoring time includes them.
    """

    name = "churn_scores_live"
    inputs = _FEATURE_INPUTS

    def __init__(
        self,
        warehouse: Warehouse,
        model: ChurnModel,
        model_version: int,
        scoring_time: datetime,
    ):
        super().__init__(warehouse)
        self._model = model
        self._scoring_time = scoring_time
        self._scored_with = {
            "model_version": model_version,
            "clock": scoring_time.isoformat(),
        }
        self._state = FeatureState(warehouse, f"{self.name}_features")
        self._waiting = warehouse.table(f"{self.name}_waiting")
        schema = "user_id string, total_events bigint, last_seen timestamp_ntz, probability double"
        self.scores = warehouse.table(self.name, key=["user_id"], columns=schema)

    def open(self, history_df: DataFrame) -> None:
        """Backfill historical events once and advance all state to the scoring time. Call before the stream starts."""
        self._hold_back(history_df, Load("history"), batch=-1)
        as_of = self._scoring_time.isoformat()
        self._state.apply(
            get_events_as_of(history_df, self._scoring_time),
            Load("history"),
            clock=as_of,
        )

        features = self._state.features
        last_as_of = datetime.fromisoformat(features.version().notes["clock"])
        if self._scoring_time < last_as_of:
            raise ValueError(
                f"The features have reached {last_as_of} and cannot go back to {self._scoring_time}"
            )
        # Exclude partially processed batches: they are retried and apply their own eligible events then.
        committed_df = self._waiting.read().filter(
            F.col("batch") <= features.last_sequence(self.name)
        )
        eligible_df = get_events_as_of(committed_df, self._scoring_time)
        if self._scoring_time > last_as_of:
            load = Load("clock", features.last_sequence("clock") + 1)
            self._state.apply(
                eligible_df.filter(
                    F.col("event_timestamp") > timestamp_ntz_literal(last_as_of)
                ),
                load,
                clock=as_of,
            )
        if self.scores.exists() and self.scores.version().notes != self._scored_with:
            users_df = (
                self.scores.read()
                .select("user_id")
                .union(eligible_df.filter("batch >= 0").select("user_id"))
            )
            self.scores.replace(
                self._scored(features.lookup(users_df, ["user_id"])),
                **self._scored_with,
            )

    def apply(self, batch: DataFrame, load: Load) -> None:
        if self._state.features.has(load):
            return
        self._hold_back(batch, load, batch=load.sequence)
        staged_features = self._state.stage(
            get_events_as_of(batch, self._scoring_time), load
        )
        # Commit the scores first: a retried batch computes the same rows as long as the features are unchanged.
        self.scores.upsert(self._scored(staged_features.rows), **self._scored_with)
        self._state.features.upsert(staged_features, load)

    def _hold_back(self, events_df: DataFrame, load: Load, batch: int) -> None:
        future_df = filter_attributable_events(events_df).filter(
            F.col("event_timestamp") > timestamp_ntz_literal(self._scoring_time)
        )
        self._waiting.append(
            future_df.select(*self.inputs, F.lit(batch).cast("bigint").alias("batch")),
            load,
        )

    def _scored(self, features_df: DataFrame) -> DataFrame:
        scored_df = self._model.score(
            features_df.withColumn("as_of", timestamp_ntz_literal(self._scoring_time))
        )
        return scored_df.select("user_id", "total_events", "last_seen", "probability")


def stream_user_features(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain a feature table from an event stream. The result matches a batch computation over the same rows."""
    consumer = StreamingFeatures(warehouse or Warehouse.scratch(spark))
    consumer.consume_table(source, "clickstream_arrivals", "arrived_at", replay_batches)
    return consumer.features.read()


def stream_churn_scores(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
    scoring_time: datetime = SCORING_TIME,
    replay_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Rescore users with the saved churn model, combining streamed events with their raw history.

    The model is loaded once, before the stream starts; if the warehouse has none, one is trained at `cutoff`. A later
    `scoring_time` or a different model triggers a full rescore. Returns scores for users with streamed events.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    version, model = get_or_train_active_model(
        ModelRegistry(warehouse), read_table(spark, source, "clickstream_raw"), cutoff
    )
    consumer = StreamingChurnScores(warehouse, model, version, scoring_time)
    consumer.open(read_base(spark, source, "clickstream_raw"))
    consumer.consume_table(source, "clickstream_arrivals", "arrived_at", replay_batches)
    return consumer.scores.read()
