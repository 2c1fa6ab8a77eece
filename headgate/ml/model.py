"""Churn model: L2-regularized logistic regression on log-transformed, standardized inputs."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.ml.examples import MODEL_INPUTS, LabelCounts

PENALTY = 0.01

# Scores converge to six digits at SCORE_TOLERANCE, but the weights of correlated inputs keep changing. Fits that
# report weights use WEIGHT_TOLERANCE to run to floating-point precision, which takes about twice the iterations.
SCORE_TOLERANCE = 1e-7
WEIGHT_TOLERANCE = 1e-12

# Each fit is a sequence of short Spark jobs, so several independent fits run concurrently.
PARALLEL_FITS = 6

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ChurnModel:
    """A fitted pipeline, including preprocessing, and the label counts of its training set.

    If the training set lacks either class, `pipeline` is None and the model always predicts the training churn rate.
    """

    pipeline: PipelineModel | None
    trained_on: LabelCounts

    def score(self, features: DataFrame) -> DataFrame:
        """Add a churn `probability` column. The input must contain the feature columns and `as_of`."""
        if self.pipeline is None:
            return features.withColumn("probability", F.lit(self.trained_on.churn_rate))
        probability = vector_to_array(F.col("probabilities"))[1]
        return self.pipeline.transform(features).select(
            *features.columns, probability.alias("probability")
        )

    def odds_ratios(self, examples: DataFrame) -> DataFrame:
        """Return the churn odds ratio per standard deviation of each input in the training `examples`.

        The 'intercept' term is the odds of churn with every input at its mean.
        """
        weights = self._weights()
        intercept = self.pipeline.stages[-1].intercept
        log_odds = [F.stddev_pop(name) * weight for name, weight in weights.items()]
        log_odds.append(
            sum(
                (F.avg(name) * weight for name, weight in weights.items()),
                F.lit(intercept),
            )
        )
        terms = [*MODEL_INPUTS, "intercept"]
        ratios = [
            F.exp(value).alias(term)
            for term, value in zip(terms, log_odds, strict=True)
        ]
        return (
            self._prepared(examples)
            .agg(F.count("*").alias("users"), *ratios)
            .unpivot("users", terms, "term", "odds_ratio")
            .select("term", "odds_ratio", "users")
        )

    def with_reason(self, features: DataFrame) -> DataFrame:
        """Add the input that most increases each user's churn odds relative to the mean, and its odds factor.

        Both are null if no input increases the odds. `features` is read twice, so it should be materialized.
        """
        factors = [
            F.struct(
                F.lit(1.0).alias("odds_factor"),
                F.lit(None).cast("string").alias("reason"),
            )
        ]
        preprocessed = features
        if self.pipeline is not None:
            preprocessed = self._prepared(features)
            weights = self._weights()
            means = preprocessed.agg(
                *[F.avg(name).alias(name) for name in weights]
            ).first()
            for term, (name, weight) in zip(MODEL_INPUTS, weights.items(), strict=True):
                factor = F.exp((F.col(name) - F.lit(means[name])) * weight)
                factors.append(
                    F.struct(factor.alias("odds_factor"), F.lit(term).alias("reason"))
                )
        max_factor = F.array_max(F.array(*factors))
        top_reason = F.when(max_factor["odds_factor"] > 1, max_factor)
        return preprocessed.select(
            *features.columns,
            *[top_reason[name].alias(name) for name in ("reason", "odds_factor")],
        )

    def _prepared(self, features: DataFrame) -> DataFrame:
        return self.pipeline.stages[0].transform(features)

    def _weights(self) -> dict[str, float]:
        """Return the coefficient of each preprocessed input, in `MODEL_INPUTS` order."""
        _, assembler, regression = self.pipeline.stages
        return dict(
            zip(
                assembler.getInputCols(),
                regression.coefficients.toArray().tolist(),
                strict=True,
            )
        )


def train(
    examples: DataFrame, penalty: float = PENALTY, tolerance: float = SCORE_TOLERANCE
) -> ChurnModel:
    """Fit a model to convergence, minimizing mean log loss plus `penalty / 2` times the sum of squared weights.

    `examples` is read several times, so it should be materialized rather than recomputed from events.
    """
    label_counts = LabelCounts.of(examples)
    if not label_counts.has_both:
        return ChurnModel(None, label_counts)
    log_inputs_sql = ", ".join(
        f"log1p({expr}) AS log_{name}" for name, expr in MODEL_INPUTS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_inputs_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in MODEL_INPUTS], outputCol="inputs"
        ),
        LogisticRegression(
            featuresCol="inputs",
            probabilityCol="probabilities",
            # Spark scales by the sample standard deviation; this factor corrects to the population standard deviation.
            regParam=penalty * (label_counts.users - 1) / label_counts.users,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    pipeline = Pipeline(stages=stages).fit(examples)
    if pipeline.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The model did not converge in {MAX_ITERATIONS} iterations; try a greater penalty"
        )
    return ChurnModel(pipeline, label_counts)


def train_models(tasks: Sequence[tuple[DataFrame, float]]) -> list[ChurnModel]:
    """Train one model per `(examples, penalty)` pair, in parallel."""
    with_session = inheritable_thread_target(tasks[0][0].sparkSession)
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(with_session(train), examples, penalty)
            for examples, penalty in tasks
        ]
        return [future.result() for future in futures]
