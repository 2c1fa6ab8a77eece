"""Refresh only the tables whose input has changed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.functions.fingerprints import content_hash
from headgate.operators.customers import (
    quality_gate_aggregates,
    status_counts,
    status_report,
)
from headgate.operators.features import build_features
from headgate.operators.frames import literal_frame, union_all
from headgate.operators.quality import (
    MAX_NULL_RATE,
    MIN_ROWS,
    PASSED,
    CheckFailed,
    QualityGate,
)
from headgate.plans.customers.report import REPORT
from headgate.plans.customers.validation import GATE_RESULT_TABLE, evaluate_quality_gate
from headgate.plans.features.table import FEATURE_TABLE
from headgate.sources.schemas import CUSTOMER_COLUMNS
from headgate.sources.tables import read_all_events, read_base, read_table
from headgate.storage.scratch import materialize
from headgate.storage.warehouse import Warehouse

_REFRESH_RESULT_SCHEMA = (
    "run_no int, table_name string, input_rows bigint, action string, "
    "built_in_run int, row_count bigint, data_version string, input_version string"
)


def refresh_tables(
    warehouse: Warehouse,
    run_no: int,
    customers: DataFrame,
    events: DataFrame,
    gate: QualityGate,
) -> DataFrame:
    """Publish the report and feature tables, skipping any whose current version was built from the same input.

    Version metadata is committed atomically with the data, so the two stay consistent if the run is interrupted.
    """

    def build_report() -> DataFrame | None:
        counts = materialize(status_counts(customers))
        gate_result = evaluate_quality_gate(
            warehouse, "customers_raw", counts.agg(*quality_gate_aggregates()), gate
        )
        return (
            status_report(counts, F.lit(gate_result.row_count))
            if gate_result.validation == PASSED
            else None
        )

    results = [
        _refresh_table(warehouse, run_no, REPORT, customers, build_report),
        _refresh_table(
            warehouse, run_no, FEATURE_TABLE, events, lambda: build_features(events)
        ),
    ]
    return literal_frame(warehouse.spark, results, _REFRESH_RESULT_SCHEMA)


def refresh(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse,
    run_no: int,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the report and feature tables from the current raw tables, skipping any with unchanged input.

    This is the entry point for scheduled refreshes. A report blocked by the quality gate does not block the feature
    table. With `strict`, it raises `CheckFailed` after the features have been refreshed.
    """
    customers, events = (
        read_table(spark, source, name) for name in ("customers_raw", "clickstream_raw")
    )
    results = refresh_tables(
        warehouse, run_no, customers, events, QualityGate(min_rows, max_null_rate)
    )
    if strict and not results.filter("action = 'blocked'").isEmpty():
        raise CheckFailed(warehouse.read(GATE_RESULT_TABLE).first().message)
    return results


def versioned_refresh_job(
    spark: SparkSession,
    source: str,
    *,
    warehouse: Warehouse | None = None,
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Run three refreshes: on the raw tables, after adding event arrivals, and after adding customer landings.

    Returns one row per run and table with the action (published, skipped or blocked) and the resulting versions.
    The first two runs publish historical input snapshots, so use `refresh` to keep production tables up to date.
    """
    warehouse, gate = warehouse or Warehouse.scratch(spark), QualityGate(
        min_rows, max_null_rate
    )
    customers, events = (
        read_base(spark, source, name) for name in ("customers_raw", "clickstream_raw")
    )
    all_events = read_all_events(spark, source)
    all_customers = customers.unionByName(
        read_table(spark, source, "customer_landings").select(*CUSTOMER_COLUMNS)
    )
    inputs = [(customers, events), (customers, all_events), (all_customers, all_events)]
    return union_all(
        [
            refresh_tables(warehouse, run_no, *tables, gate)
            for run_no, tables in enumerate(inputs, 1)
        ]
    )


def _refresh_table(
    warehouse: Warehouse,
    run_no: int,
    table_name: str,
    input_df: DataFrame,
    build: Callable[[], DataFrame | None],
) -> tuple:
    input_rows, input_version = input_df.agg(
        F.count("*"), content_hash(input_df.schema)
    ).first()
    table = warehouse.table(table_name)
    if table.version().notes.get("input_version") == input_version:
        action = "skipped"
        warehouse.register(table_name)
    elif (output_df := build()) is None:
        action = "blocked"
    else:
        action = "published"
        warehouse.publish_versioned(
            table_name, output_df, input_version=input_version, built_in_run=run_no
        )
    metadata_values = map(
        table.version().notes.get,
        ("built_in_run", "row_count", "data_version", "input_version"),
    )
    return run_no, table_name, input_rows, action, *metadata_values
