"""Evaluation metrics for churn models and their features."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.ml.examples import MODEL_INPUTS, LabelCounts, user_fold
from headgate.ml.model import train_models
from headgate.operators.frames import literal_frame, union_all
from headgate.operators.running import OrderedRows, RunningAggregate, with_row_index

# Clip the likelihood so that log loss stays finite when the true label is given probability 0.
_MIN_LIKELIHOOD = 1e-15


def compute_roc_auc(scored: DataFrame, counts: LabelCounts) -> float | None:
    """Return the exact ROC AUC of `probability`, counting ties as half, or None if either class is missing."""
    if not counts.has_both:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored)


def with_risk_rank(scored: DataFrame) -> DataFrame:
    """Add a 1-based `risk_rank` by descending probability, breaking ties by user id."""
    ranked = with_row_index(
        scored.withColumn("safety", -F.col("probability")),
        ["safety", "user_id"],
        "position",
    )
    return ranked.select(*scored.columns, (F.col("position") + 1).alias("risk_rank"))


def out_of_fold_scores(
    examples: DataFrame, penalties: Sequence[float], num_folds: int
) -> DataFrame:
    """Score each example once per `penalty`, using a model trained on the other folds."""
    fold = user_fold(num_folds)
    grid = list(product(penalties, range(num_folds)))
    models = train_models(
        [(examples.filter(fold != held_out), penalty) for penalty, held_out in grid]
    )
    return union_all(
        model.score(examples.filter(fold == held_out)).withColumn(
            "penalty", F.lit(float(penalty))
        )
        for (penalty, held_out), model in zip(grid, models, strict=True)
    )


def log_loss_by_penalty(scored: DataFrame) -> DataFrame:
    """Compute the mean log loss (natural log) of `out_of_fold_scores` over all users for each penalty."""
    likelihood = F.when(F.col("label") == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    loss = -F.log(F.greatest(likelihood, F.lit(_MIN_LIKELIHOOD)))
    return scored.groupBy("penalty").agg(
        F.count("*").alias("users"), F.avg(loss).alias("log_loss")
    )


def lift_by_decile(scored: DataFrame, counts: LabelCounts) -> DataFrame:
    """Compute churners, mean probability and lift over the overall churn rate per risk decile (1 is highest risk)."""
    # Clamp the mean to the decile's range so that floating-point error cannot make it increase across tied deciles.
    mean = F.least(
        F.greatest(F.avg("probability"), F.min("probability")), F.max("probability")
    )
    return (
        with_risk_rank(scored.select("user_id", "label", "probability"))
        .groupBy(_risk_decile(counts.users))
        .agg(
            F.count("*").alias("users"),
            F.lit(counts.churned).cast("bigint").alias("total_churners"),
            F.sum("label").alias("churners"),
            mean.alias("mean_probability"),
            F.try_divide(F.avg("label"), F.lit(counts.churn_rate)).alias("lift"),
        )
    )


def inactivity_by_decile(
    ranked: DataFrame, num_users: int, later_events: DataFrame
) -> DataFrame:
    """Compute the mean probability and the number of users with no later event for each `risk_rank` decile."""
    returning_users = (
        later_events.select("user_id").distinct().withColumn("returned", F.lit(True))
    )
    return (
        ranked.join(returning_users, "user_id", "left")
        .groupBy(_risk_decile(num_users))
        .agg(
            F.count("*").alias("users"),
            F.avg("probability").alias("mean_probability"),
            F.count_if(F.col("returned").isNull()).alias("absent_users"),
        )
        .withColumn("absent_share", F.col("absent_users") / F.col("users"))
    )


def univariate_feature_statistics(examples: DataFrame) -> DataFrame:
    """Compute each model input's per-class mean and its exact ROC AUC when used alone as a score.

    Users are counted per distinct value. The cumulative count of retained users below a value gives the number that
    each churned user outranks, which avoids a pairwise join.
    """
    classes = {"churned": F.col("label") == 1, "retained": F.col("label") == 0}
    inputs = examples.selectExpr(
        "label",
        *[f"{expression} AS {name}" for name, expression in MODEL_INPUTS.items()],
    )
    value_counts = (
        inputs.unpivot("label", list(MODEL_INPUTS), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *[F.count_if(is_member).alias(name) for name, is_member in classes.items()]
        )
    )
    ordered = OrderedRows.chunked(value_counts, ["feature"], ["value"])
    ranked = ordered.with_running({"below": RunningAggregate(F.sum, "retained")})
    u_statistic = F.sum(F.col("churned") * (F.col("below") + F.col("retained") / 2))
    return (
        union_all(
            [
                ranked.rows,
                literal_frame(
                    examples.sparkSession, zip(MODEL_INPUTS), "feature string"
                ),
            ]
        )
        .groupBy("feature")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_users")
                for name in classes
            ],
            *[
                F.try_divide(F.sum(F.col("value") * F.col(name)), F.sum(name)).alias(
                    f"{name}_mean"
                )
                for name in classes
            ],
            F.try_divide(
                u_statistic, F.sum("churned").cast("double") * F.sum("retained")
            ).alias("auc"),
        )
    )


def _risk_decile(num_users: int) -> Column:
    decile_index = F.call_function(
        "div", (F.col("risk_rank") - 1) * 10, F.lit(max(num_users, 1))
    )
    return (decile_index + 1).cast("int").alias("decile")
