"""Feature monitoring: readiness checks before training, and drift detection to decide when to retrain."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headgate.functions.timestamps import DAY, WEEK
from headgate.operators.feature_checks import (
    population_stability_index,
    evaluate_feature_readiness,
)
from headgate.operators.features import COUNT_FEATURES, build_features
from headgate.operators.frames import union_all
from headgate.operators.quality import CheckFailed
from headgate.operators.sketches import estimate_quantiles
from headgate.plans.defaults import RUN_TIME
from headgate.plans.features.table import FEATURE_TABLE
from headgate.sources.tables import read_all_events, read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse

MAX_LAG = DAY


def require_ready_features(
    warehouse: Warehouse, events: DataFrame, max_lag: timedelta = MAX_LAG
) -> None:
    """Raise `CheckFailed` unless the stored feature table is fresh and complete for these events."""
    _handle_readiness_result(
        warehouse,
        evaluate_feature_readiness(
            warehouse.read(FEATURE_TABLE), events, max_lag
        ).first(),
        strict=True,
    )


def feature_freshness_check(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    max_lag: timedelta = MAX_LAG,
    strict: bool = False,
) -> DataFrame:
    """Check the stored feature table and a dry-run refresh against all events.

    Returns one result for the 'previous' version (the stored table) and one for the 'current' version (rebuilt from
    all events but not published). If there is no stored table, features built from the raw events without the arrivals
    are used instead. `strict` applies to the previous version, since that is the one training would read.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    events = read_all_events(spark, source)
    if warehouse.table(FEATURE_TABLE).exists():
        previous = warehouse.read(FEATURE_TABLE)
    else:
        previous = materialize(
            build_features(read_table(spark, source, "clickstream_raw"))
        )
    current = materialize(build_features(events))
    results = warehouse.publish(
        "feature_readiness",
        union_all(
            evaluate_feature_readiness(features, events, max_lag).select(
                F.lit(version).alias("version"), "*"
            )
            for version, features in (("previous", previous), ("current", current))
        ),
    )
    _handle_readiness_result(
        warehouse,
        results.filter(F.col("version") == "previous").drop("version").first(),
        strict=strict,
    )
    return results


def feature_drift(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = RUN_TIME,
    span: timedelta = WEEK,
    max_psi: float = 0.2,
) -> DataFrame:
    """Measure week-over-week drift of each count feature with the population stability index (PSI)."""
    return population_stability_index(
        read_table(spark, source, "clickstream_raw"), run_time, span, max_psi
    )


def feature_quantiles_approx(
    spark: SparkSession,
    source: str,
    *,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each count feature over all users, to detect outliers and choose clipping thresholds."""
    return estimate_quantiles(
        build_features(read_table(spark, source, "clickstream_raw")),
        COUNT_FEATURES,
        percentiles,
    )


def _handle_readiness_result(
    warehouse: Warehouse, result: Row, *, strict: bool
) -> None:
    warehouse.log.report(
        "check_features", table=FEATURE_TABLE, passed=result.ready, **result.asDict()
    )
    if strict and not result.ready:
        raise CheckFailed(
            f"{FEATURE_TABLE} is not ready: it reaches {result.feature_max} and the events {result.raw_max}; "
            f"it lacks {result.missing_users:,} users and {result.event_gap:,} events"
        )
