"""Batch scoring jobs for the churn model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import timestamp_ntz_literal
from headgate.ml.evaluation import inactivity_by_decile, with_risk_rank
from headgate.ml.examples import HORIZON, build_features_as_of
from headgate.ml.registry import ModelRegistry
from headgate.plans.churn.training import get_or_train_active_model
from headgate.plans.defaults import RUN_TIME
from headgate.sources.tables import read_all_events, read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse

SCORE_TABLE = "churn_scores"


def churn_batch_scores(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rank every user by churn risk at `run_time` using the active model, and overwrite the score table.

    Stored rows also include the model name, model version and run time. Trains a model first if none is active.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    registry = ModelRegistry(warehouse)
    events = read_table(spark, source, "clickstream_raw")
    version, model = get_or_train_active_model(registry, events, run_time - HORIZON)

    scored = model.score(build_features_as_of(events, run_time)).select(
        "user_id", "total_events", "last_seen", "probability"
    )
    provenance = {
        "model": F.lit(registry.name),
        "model_version": F.lit(version),
        "run_time": timestamp_ntz_literal(run_time),
    }
    published = warehouse.publish(
        SCORE_TABLE, with_risk_rank(scored).withColumns(provenance)
    )
    warehouse.log.report(
        "score_users", model=registry.name, version=version, run_time=run_time
    )
    return published.drop(*provenance)


def churn_score_reasons(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each user's churn probability and the feature that raises it most, so outreach can target the cause."""
    events = read_table(spark, source, "clickstream_raw")
    _, model = get_or_train_active_model(
        ModelRegistry(warehouse or Warehouse.scratch(spark)), events, run_time - HORIZON
    )
    explained = model.with_reason(materialize(build_features_as_of(events, run_time)))
    return model.score(explained).select(
        "user_id", "probability", "reason", "odds_factor"
    )


def churn_score_followup(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the users in each risk decile of the published scores who have been inactive since scoring.

    This reveals model degradation days before the labels are complete. If the score table does not exist, users are
    first scored at `run_time`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.table(SCORE_TABLE).exists():
        churn_batch_scores(spark, source, warehouse=warehouse, run_time=run_time)
    scores = warehouse.read(SCORE_TABLE)
    user_count, scored_at = scores.agg(F.count("*"), F.max("run_time")).first()
    later_events = read_all_events(spark, source).filter(
        F.col("event_timestamp") > timestamp_ntz_literal(scored_at or run_time)
    )
    return inactivity_by_decile(scores, user_count, later_events)
