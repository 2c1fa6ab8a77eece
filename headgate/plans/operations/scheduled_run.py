"""Run both pipelines as a single resumable job, triggered by an external scheduler.

customers:    raw -> validate -> report      hourly
clickstream:  raw -> features -> train       daily at 06:00 UTC
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from headgate.operators.frames import literal_frame
from headgate.operators.quality import (
    MAX_NULL_RATE,
    MIN_ROWS,
    PASSED,
    CheckFailed,
    QualityGate,
)
from headgate.plans.churn.training import TRAINED, retrain
from headgate.plans.customers.report import publish_report, validate_for_report
from headgate.plans.defaults import RUN_TIME
from headgate.plans.features.monitoring import require_ready_features
from headgate.plans.features.table import publish_features
from headgate.plans.operations.metrics import PIPELINE_STEPS
from headgate.sources.loads import read_pinned_snapshot
from headgate.sources.tables import read_table
from headgate.storage.files import Journal
from headgate.storage.run_log import RunLog
from headgate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

PIPELINES = tuple(PIPELINE_STEPS)

SUCCEEDED = "succeeded"
SKIPPED = "skipped"
FAILED = "failed"
BLOCKED = "blocked"

# A step returns the number of rows it processed, or None if it was skipped.
Step = Callable[[], int | None]


def scheduled_run_resume(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    chains: Sequence[str] = PIPELINES,
    run_time: datetime = RUN_TIME,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    strict: bool = False,
) -> DataFrame:
    """Run each pipeline's steps in order and return the final state and row count of every step.

    A failure only blocks downstream steps in the same pipeline. Step states are persisted under the warehouse's run
    ID. Calling this again with the same ID resumes the run, retrying failed steps without rerunning completed ones.
    """
    if unknown := set(chains) - set(PIPELINES):
        raise ValueError(f"Unknown chains {sorted(unknown)}; choose from {PIPELINES}")
    warehouse = warehouse or Warehouse.scratch(spark)
    steps = {
        "customers": _customer_steps(
            warehouse, source, QualityGate(min_rows, max_null_rate)
        ),
        "clickstream": _clickstream_steps(warehouse, source, run_time),
    }
    results = [
        result
        for pipeline in chains
        for result in _run_pipeline(warehouse.log, pipeline, steps[pipeline])
    ]
    if strict and (
        errors := [result["error"] for result in results if result["state"] == FAILED]
    ):
        raise CheckFailed("; ".join(errors))
    return literal_frame(
        spark,
        [
            (result["chain"], result["step"], result["state"], result.get("row_count"))
            for result in results
        ],
        "chain string, step string, state string, row_count bigint",
    )


def _customer_steps(
    warehouse: Warehouse, source: str, gate: QualityGate
) -> dict[str, Step]:
    def validate_customers() -> int:
        gate_result = validate_for_report(warehouse, source, "customers_raw", gate)
        if gate_result.validation != PASSED:
            raise CheckFailed(gate_result.message)
        return gate_result.row_count

    return {
        "raw": lambda: read_table(warehouse.spark, source, "customers_raw").count(),
        "validate": validate_customers,
        "report": lambda: publish_report(warehouse).count(),
    }


def _clickstream_steps(
    warehouse: Warehouse, source: str, run_time: datetime
) -> dict[str, Step]:
    # Pin the input so every step reads the same snapshot, even if new files arrive or the run is resumed.
    @cache
    def read_events() -> DataFrame:
        journal = Journal(
            warehouse.spark, f"{warehouse.root}/run_inputs/{warehouse.log.run_id}"
        )
        return read_pinned_snapshot(
            read_table(warehouse.spark, source, "clickstream_raw"), journal
        )

    def refresh_features() -> int:
        publish_result = publish_features(warehouse, read_events())
        require_ready_features(warehouse, read_events())
        return publish_result.row_count

    def train_model() -> int | None:
        training_result = retrain(
            warehouse, read_events(), run_time, features_checked=True
        )
        return (
            training_result.training_users
            if training_result.status == TRAINED
            else None
        )

    return {
        "raw": lambda: read_events().count(),
        "features": refresh_features,
        "train": train_model,
    }


def _run_pipeline(log: RunLog, chain: str, steps: Mapping[str, Step]) -> Iterator[dict]:
    upstream_succeeded = True
    for log_key, (name, step) in zip(PIPELINE_STEPS[chain], steps.items(), strict=True):
        previous_results = [
            report for report in log.reports(log_key) if "state" in report
        ]
        if previous_results and previous_results[-1]["state"] in (SUCCEEDED, SKIPPED):
            result = previous_results[-1]
        else:
            result = {
                "chain": chain,
                "step": name,
                **(_run_step(step) if upstream_succeeded else {"state": BLOCKED}),
            }
            log.report(
                log_key, passed=result["state"] in (SUCCEEDED, SKIPPED), **result
            )
        upstream_succeeded = result["state"] == SUCCEEDED
        yield result


def _run_step(step: Step) -> dict:
    try:
        row_count = step()
    except Exception as error:
        logger.error(
            "Step failed: %s", error, exc_info=not isinstance(error, CheckFailed)
        )
        return {"state": FAILED, "error": str(error)}
    return {
        "state": SKIPPED if row_count is None else SUCCEEDED,
        "row_count": row_count,
    }
