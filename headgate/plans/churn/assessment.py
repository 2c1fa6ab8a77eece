"""Evaluation and interpretation jobs for the churn model."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.ml.evaluation import (
    lift_by_decile,
    out_of_fold_scores,
    compute_roc_auc,
    univariate_feature_statistics,
)
from headgate.ml.examples import (
    HORIZON,
    LabelCounts,
    build_labelled_examples,
    user_fold,
)
from headgate.ml.model import PENALTY, WEIGHT_TOLERANCE, train, train_models
from headgate.ml.registry import ModelRegistry
from headgate.operators.frames import literal_frame, union_all
from headgate.plans.churn.training import (
    materialize_example_series,
    materialize_examples,
)
from headgate.plans.defaults import CUTOFF
from headgate.sources.tables import read_table
from headgate.storage.warehouse import Warehouse


def feature_label_statistics(
    spark: SparkSession, source: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Measure how well each feature alone separates churned from retained users, as a baseline for the model."""
    return univariate_feature_statistics(
        build_labelled_examples(read_table(spark, source, "clickstream_raw"), cutoff)
    )


def churn_odds_ratios(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = CUTOFF,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return the churn odds ratio per standard deviation of each feature. Empty unless both classes are present."""
    examples = materialize_examples(
        read_table(spark, source, "clickstream_raw"), cutoff
    )
    model = train(examples, penalty, WEIGHT_TOLERANCE)
    if not model.trained_on.has_both:
        return literal_frame(spark, [], "term string, odds_ratio double, users bigint")
    return model.odds_ratios(examples)


def churn_model_holdout(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
    test_one_in: int = 5,
) -> DataFrame:
    """Fit on the training split, evaluate on the holdout split and return scores for all users.

    The split depends only on the user id. The model is saved with its holdout ROC AUC but is not promoted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    is_holdout = user_fold(test_one_in) == 0
    examples = materialize_examples(
        read_table(spark, source, "clickstream_raw"), cutoff
    )
    model = train(examples.filter(~is_holdout))

    test_df = examples.filter(is_holdout)
    auc = compute_roc_auc(model.score(test_df), LabelCounts.of(test_df))
    version = ModelRegistry(warehouse).save(model, cutoff=cutoff, holdout_auc=auc)
    warehouse.log.report("hold_out", version=version, holdout_auc=auc)
    return model.score(examples).select(
        "user_id",
        "label",
        F.when(is_holdout, "test").otherwise("train").alias("split"),
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


def churn_backtest(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    last_cutoff: datetime = CUTOFF,
    cutoffs: int = 2,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Run a walk-forward backtest of weekly retraining, scoring the users at each historical cutoff.

    To avoid leakage, each model is trained on the cutoff one horizon earlier, whose labels are complete by scoring
    time. Each cutoff's examples are its own test set and the training set for the next cutoff.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    events = read_table(spark, source, "clickstream_raw")
    cutoff_times, examples = zip(
        *materialize_example_series(events, last_cutoff, cutoffs + 1, horizon).items(),
        strict=True,
    )
    models = train_models([(train_df, PENALTY) for train_df in examples[:-1]])

    results = []
    for cutoff, model, test_df in zip(
        cutoff_times[1:], models, examples[1:], strict=True
    ):
        scored = model.score(test_df)
        warehouse.log.report(
            "backtest",
            cutoff=cutoff,
            auc=compute_roc_auc(scored, LabelCounts.of(test_df)),
        )
        results.append(
            scored.select(
                F.col("as_of").alias("cutoff"),
                "user_id",
                "last_seen",
                "label",
                "probability",
            )
        )
    return union_all(results)


def churn_lift_table(
    spark: SparkSession, source: str, *, cutoff: datetime = CUTOFF, folds: int = 3
) -> DataFrame:
    """Report lift and calibration by risk decile, to decide how many users are worth contacting.

    Scores are out-of-fold, so no user is scored by a model trained on their label.
    """
    examples = materialize_examples(
        read_table(spark, source, "clickstream_raw"), cutoff
    )
    return lift_by_decile(
        out_of_fold_scores(examples, [PENALTY], folds), LabelCounts.of(examples)
    )
