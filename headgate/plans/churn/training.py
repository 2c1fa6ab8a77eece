"""Training, tuning and promotion jobs for the churn model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import timestamp_ntz_literal
from headgate.ml.evaluation import (
    log_loss_by_penalty,
    out_of_fold_scores,
    compute_roc_auc,
)
from headgate.ml.examples import (
    HORIZON,
    LabelCounts,
    build_examples_by_cutoff,
    build_labelled_examples,
    user_fold,
)
from headgate.ml.model import PENALTY, ChurnModel, train, train_models
from headgate.ml.registry import MODEL_NAME, ModelRegistry
from headgate.operators.frames import literal_frame
from headgate.operators.quality import CheckFailed
from headgate.plans.defaults import CUTOFF, RUN_TIME
from headgate.plans.features.monitoring import require_ready_features
from headgate.plans.features.table import publish_features
from headgate.sources.tables import read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse

TRAINED = "trained"
SKIPPED = "skipped"


@dataclass(frozen=True)
class TrainingResult:
    status: str
    training_users: int
    churned_users: int
    auc: float | None


def materialize_examples(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build and materialize labelled examples so that training iterations do not rescan the events."""
    return materialize(build_labelled_examples(events, cutoff, horizon))


def materialize_example_series(
    events: DataFrame, last_cutoff: datetime, num_cutoffs: int, horizon: timedelta
) -> dict[datetime, DataFrame]:
    """Materialize labelled examples for consecutive cutoffs, one `horizon` apart, oldest first."""
    cutoff_times = [
        last_cutoff - offset * horizon for offset in reversed(range(num_cutoffs))
    ]
    examples = materialize(
        build_examples_by_cutoff(events, cutoff_times[0], num_cutoffs, horizon)
    )
    return {
        cutoff: examples.filter(F.col("as_of") == timestamp_ntz_literal(cutoff))
        for cutoff in cutoff_times
    }


def retrain(
    warehouse: Warehouse,
    events: DataFrame,
    run_time: datetime,
    horizon: timedelta = HORIZON,
    penalty: float = PENALTY,
    *,
    features_checked: bool = False,
) -> TrainingResult:
    """If the feature table is ready, train on the latest complete labels and promote the new model.

    Training requires both churned and retained users. If either class is missing, the active model is unchanged.
    """
    if not features_checked:
        require_ready_features(warehouse, events)
    cutoff = run_time - horizon
    examples = materialize_examples(events, cutoff, horizon)
    model = train(examples, penalty)
    counts = model.trained_on
    auc = compute_roc_auc(model.score(examples), counts)
    if counts.has_both:
        registry = ModelRegistry(warehouse)
        registry.promote(
            registry.save(model, cutoff=cutoff, penalty=penalty, training_auc=auc)
        )
    result = TrainingResult(
        TRAINED if counts.has_both else SKIPPED, counts.users, counts.churned, auc
    )
    warehouse.log.report("train_model", model=MODEL_NAME, **asdict(result))
    return result


def get_or_train_active_model(
    registry: ModelRegistry, events: DataFrame, cutoff: datetime
) -> tuple[int, ChurnModel]:
    """Return the active version and its loaded model, first training one at `cutoff` if there is none."""
    version = registry.in_use()
    if version is None or not registry.has_learned(version):
        model = train(materialize_examples(events, cutoff))
        version = registry.save(model, cutoff=cutoff)
        # Use a constant fallback model for this run only, so that the next run retries training.
        if model.trained_on.has_both:
            registry.promote(version)
    return version, registry.load(version)


def churn_training_set(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Write each user's features as of `cutoff`, labelled 1 if they have no events in the following `horizon`."""
    examples = build_labelled_examples(
        read_table(spark, source, "clickstream_raw"), cutoff, horizon
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .publish("churn_training_set", examples)
        .drop("as_of")
    )


def churn_daily_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    run_time: datetime = RUN_TIME,
    horizon: timedelta = HORIZON,
    penalty: float = PENALTY,
) -> DataFrame:
    """Rebuild the feature table, check that it is complete, then train and save the churn model.

    Returns one row with the model name and status, the counts from each stage and the training ROC AUC.
    If the feature build or check fails, the job raises and the previous model stays active. Use
    `churn_model_tuning` to choose `penalty`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    events = read_table(spark, source, "clickstream_raw")
    feature_stats = publish_features(warehouse, events)
    result = retrain(warehouse, events, run_time, horizon, penalty)
    feature_counts = (
        feature_stats.total_events,
        feature_stats.row_count,
        feature_stats.feature_count,
    )
    return literal_frame(
        spark,
        [
            (
                MODEL_NAME,
                result.status,
                *feature_counts,
                result.training_users,
                result.churned_users,
                result.auc,
            )
        ],
        "model string, status string, raw_events bigint, feature_rows bigint, feature_count bigint, "
        "training_users bigint, churned_users bigint, auc double",
    )


def churn_model_tuning(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
    folds: int = 3,
) -> DataFrame:
    """Tune the regularization penalty by cross-validation over users, then refit on all users and save the model.

    Returns the out-of-fold log loss per penalty. The lowest loss is selected, with ties going to the larger penalty.
    The result is empty unless every fold contains both classes.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    examples = materialize_examples(
        read_table(spark, source, "clickstream_raw"), cutoff
    )
    if examples.select(user_fold(folds), "label").distinct().count() < 2 * folds:
        return literal_frame(
            spark, [], "penalty double, users bigint, log_loss double, chosen boolean"
        )

    losses = warehouse.publish(
        "churn_tuning",
        log_loss_by_penalty(out_of_fold_scores(examples, penalties, folds)),
    )
    best = losses.orderBy("log_loss", F.desc("penalty")).first()
    version = ModelRegistry(warehouse).save(
        train(examples, best.penalty), cutoff=cutoff, **best.asDict()
    )
    warehouse.log.report(
        "tune_model", model=MODEL_NAME, version=version, **best.asDict()
    )
    return losses.withColumn("chosen", F.col("penalty") == best.penalty)


def churn_model_promotion(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    test_cutoff: datetime = CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compare a retrained model with the incumbent on an out-of-time test set, and promote it only if it is better.

    The candidate is trained one horizon before `test_cutoff`, so its labels do not overlap the test period. If no
    model is active, an incumbent is trained two horizons before. Both versions remain loadable. Raises
    `CheckFailed` if test labels leaked into the incumbent. A constant fallback model is never promoted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    registry = ModelRegistry(warehouse)
    events = read_table(spark, source, "clickstream_raw")

    active_version = _get_incumbent_version(registry, test_cutoff, horizon)
    cutoffs = {} if active_version else {"incumbent": test_cutoff - 2 * horizon}
    cutoffs["candidate"] = test_cutoff - horizon
    examples = materialize_example_series(
        events, test_cutoff, len(cutoffs) + 1, horizon
    )
    trained = train_models([(examples[cutoff], PENALTY) for cutoff in cutoffs.values()])
    models = (
        {"incumbent": registry.load(active_version)} if active_version else {}
    ) | dict(zip(cutoffs, trained, strict=True))

    test_df = examples[test_cutoff]
    test_counts = LabelCounts.of(test_df)
    aucs = {
        role: (
            compute_roc_auc(model.score(test_df), test_counts)
            if model.trained_on.has_both
            else None
        )
        for role, model in models.items()
    }
    versions = {"incumbent": active_version} | {
        role: registry.save(
            models[role], cutoff=cutoff, test_cutoff=test_cutoff, test_auc=aucs[role]
        )
        for role, cutoff in cutoffs.items()
    }
    winner = (
        "candidate"
        if _is_better_auc(aucs["candidate"], aucs["incumbent"])
        else "incumbent"
    )
    if models[winner].trained_on.has_both:
        registry.promote(versions[winner])
    warehouse.log.report(
        "promote_model",
        winner=winner,
        version=versions[winner],
        **{f"{role}_auc": aucs[role] for role in aucs},
    )
    return literal_frame(
        spark,
        [
            (
                role,
                model.trained_on.users,
                test_counts.users,
                test_counts.churned,
                aucs[role],
                role == winner,
            )
            for role, model in models.items()
        ],
        "model string, training_users bigint, test_users bigint, test_churners bigint, auc double, in_use boolean",
    )


def _get_incumbent_version(
    registry: ModelRegistry, test_cutoff: datetime, horizon: timedelta
) -> int | None:
    version = registry.in_use()
    if version is None or not registry.has_learned(version):
        return None
    cutoff = registry.metrics(version).get("cutoff")
    if (
        cutoff
        and (labels_end := datetime.fromisoformat(cutoff) + horizon) > test_cutoff
    ):
        raise CheckFailed(
            f"Version {version} has learned from labels up to {labels_end}; test at or after that time"
        )
    return version


def _is_better_auc(candidate_auc: float | None, incumbent_auc: float | None) -> bool:
    return candidate_auc is not None and (
        incumbent_auc is None or candidate_auc > incumbent_auc
    )
