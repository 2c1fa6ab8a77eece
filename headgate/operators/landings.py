"""Monitoring of upstream deliveries: completeness, null rates, gaps, volume anomalies and schema drift.

The hourly operators first aggregate the landings to one row per hour and group, so their window sizes scale with
the time range rather than the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headgate.functions.json_values import json_type, object_to_map, parse_object
from headgate.functions.ratios import rate
from headgate.functions.text import is_blank
from headgate.functions.timestamps import HOUR, elapsed, timestamp_ntz_literal
from headgate.operators.customers import (
    KNOWN_STATUSES,
    quality_gate_aggregates,
    status_counts,
)
from headgate.operators.frames import alias_columns, union_all
from headgate.operators.hours import Period, landing_hour
from headgate.operators.keys import max_row_per_key, skew_safe_join
from headgate.operators.quality import PASSED, QualityGate
from headgate.sources.schemas import CUSTOMER_COLUMNS
from headgate.storage.scratch import materialize


def reconcile_deliveries(notices: DataFrame, landings: DataFrame) -> DataFrame:
    """Compare each file's landed row count with the count declared in its latest notice."""
    latest_notices = max_row_per_key(
        notices,
        ["delivery_id"],
        ["sent_at", "declared_rows"],
        F.count("*").alias("notices"),
    )
    landed_counts = landings.groupBy("delivery_id").agg(
        F.count("*").alias("landed_rows")
    )
    declared_rows = F.col("declared_rows")
    landed_rows = F.col("landed_rows")
    verdict = (
        F.when(F.col("notices") == 0, "unannounced")
        .when(declared_rows.isNull(), "undeclared")
        .when(landed_rows == declared_rows, "complete")
        .when(landed_rows == 0, "missing")
        .when(landed_rows < declared_rows, "short")
        .otherwise("excess")
    )
    return (
        latest_notices.join(landed_counts, "delivery_id", "full")
        .fillna(0, ["notices", "landed_rows"])
        .select("delivery_id", "notices", declared_rows, landed_rows)
        .withColumns({"difference": landed_rows - declared_rows, "verdict": verdict})
    )


def null_rates_by_source(landings: DataFrame, max_null_rate: float) -> DataFrame:
    """Count nulls and blanks per source and customer column. Rows with a null source are totals over all sources."""
    dtypes = dict(landings.dtypes)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(
                is_blank(F.col(name)) if dtypes[name] == "string" else F.lit(False)
            ).alias("blank_count"),
        )
        for name in CUSTOMER_COLUMNS
    ]
    return (
        landings.groupBy("source_system")
        .agg(F.array(*column_stats).alias("columns"))
        .select("source_system", F.inline("columns"))
        .groupingSets(
            [["source_system", "column_name"], ["column_name"]],
            "source_system",
            "column_name",
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "blank_count")
            ]
        )
        .withColumn("null_rate", rate("null_count", "row_count"))
        .withColumn("over_limit", F.col("null_rate") > max_null_rate)
    )


def find_delivery_gaps(landings: DataFrame) -> DataFrame:
    """Find each source's ranges of consecutive hours without data, within the period spanned by all landings."""
    hourly_counts = _rows_per_source_and_hour(landings)
    period = Period.covering(hourly_counts)
    # A sentinel row just before the period lets a leading gap be detected like any other.
    sentinels = hourly_counts.select(
        "source_system",
        (timestamp_ntz_literal(period.start) - F.lit(HOUR)).alias("landing_hour"),
    ).distinct()
    next_landing = F.lead("landing_hour").over(
        Window.partitionBy("source_system").orderBy("landing_hour")
    )
    return (
        union_all([hourly_counts, sentinels])
        .select(
            "source_system",
            (F.col("landing_hour") + F.lit(HOUR)).alias("gap_start"),
            F.coalesce(next_landing, timestamp_ntz_literal(period.end)).alias(
                "gap_end"
            ),
        )
        .filter(F.col("gap_start") < F.col("gap_end"))
        .withColumn(
            "missed_hours",
            elapsed(F.col("gap_start"), F.col("gap_end"), HOUR).cast("bigint"),
        )
        .withColumn("ongoing", F.col("gap_end") == timestamp_ntz_literal(period.end))
    )


def detect_volume_anomalies(
    landings: DataFrame, baseline_hours: int, low_factor: float, high_factor: float
) -> DataFrame:
    """Compare each source's hourly row count with its rolling median over the preceding `baseline_hours`."""
    hourly_counts = _rows_per_source_and_hour(landings)
    baseline_window = (
        Window.partitionBy("source_system")
        .orderBy("landing_hour")
        .rowsBetween(-baseline_hours, -1)
    )
    recent_counts = F.col("recent")
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    median = (
        F.get(recent_counts, (baseline_hours - 1) // 2)
        + F.get(recent_counts, baseline_hours // 2)
    ) / 2
    verdict = (
        F.when(baseline.isNull(), "no_baseline")
        .when(row_count < baseline * low_factor, "low")
        .when(row_count > baseline * high_factor, "high")
        .otherwise("normal")
    )
    return (
        Period.covering(hourly_counts)
        .fill(hourly_counts, ["source_system"])
        .withColumn(
            "recent", F.sort_array(F.collect_list(row_count).over(baseline_window))
        )
        .withColumn("baseline", F.when(F.size(recent_counts) == baseline_hours, median))
        .select(
            "source_system",
            "landing_hour",
            row_count,
            baseline,
            verdict.alias("verdict"),
        )
    )


def status_counts_per_run(customers: DataFrame, landings: DataFrame) -> DataFrame:
    """Compute `status_counts` at the end of each hour, over the raw customers plus all landings before `run_at`.

    Each row is counted once, in its landing hour; the per-run counts are running totals over those hours.
    """
    combined_df = union_all(
        [customers, landings.select(*CUSTOMER_COLUMNS, landing_hour())]
    )
    hourly_counts = materialize(status_counts(combined_df, "landing_hour"))
    # The raw customers have a null hour, which sorts first, so they are included in every run.
    filled_counts = (
        Period.covering(hourly_counts)
        .fill(hourly_counts, ["status"])
        .unionByName(hourly_counts.filter("landing_hour IS NULL"))
    )
    cumulative_window = Window.partitionBy("status").orderBy("landing_hour")
    agg_funcs = {
        "customers": F.sum,
        "null_emails": F.sum,
        "first_created": F.min,
        "last_created": F.max,
    }
    return filled_counts.select(
        (F.col("landing_hour") + F.lit(HOUR)).alias("run_at"),
        "status",
        *[
            agg_func(name).over(cumulative_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ],
    ).filter(F.col("run_at").isNotNull() & (F.col("customers") > 0))


def evaluate_gate_per_run(counts_per_run: DataFrame, gate: QualityGate) -> DataFrame:
    """Return each run's validation result and the status totals of the latest passing report as of that run."""
    status_totals = {
        f"{status}_customers": F.sum(
            F.when(F.col("status") == status, F.col("customers")).otherwise(0)
        )
        for status in KNOWN_STATUSES
    }
    runs = gate.judge(
        counts_per_run.groupBy("run_at").agg(
            *quality_gate_aggregates(), *alias_columns(status_totals)
        )
    )
    report = F.when(
        F.col("validation") == PASSED,
        F.struct(F.col("run_at").alias("report_as_of"), *status_totals),
    )
    # An unpartitioned window is safe here: one row per hour is under 9,000 rows a year.
    latest_report = F.last(report, ignorenulls=True).over(Window.orderBy("run_at"))
    return runs.withColumn("report", latest_report).select(
        "run_at", "row_count", "null_rate", "validation", "report.*"
    )


def json_fields_by_source(lines: DataFrame) -> DataFrame:
    """List each source's top-level JSON fields and types, and validate them against the customer columns."""
    # Append a null sentinel entry to each object; counting the sentinels gives the number of objects per source.
    entries = F.array_append(
        F.map_entries(object_to_map(parse_object(F.col("line_text")))), F.lit(None)
    )
    field_stats = materialize(
        lines.filter(F.col("file_format") == "json")
        .select("source_system", "landed_at", F.inline(entries))
        .groupBy(
            "source_system",
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    object_counts = field_stats.filter("field_name IS NULL").select(
        "source_system", F.col("line_count").alias("objects")
    )
    verdict = (
        F.when(~F.col("field_name").isin(*CUSTOMER_COLUMNS), "new_field")
        .when(~F.col("json_type").isin("string", "null"), "wrong_type")
        .otherwise("expected")
    )
    return skew_safe_join(
        field_stats.filter("field_name IS NOT NULL"), object_counts, ["source_system"]
    ).select(
        "source_system",
        "field_name",
        "json_type",
        "line_count",
        rate("line_count", "objects").alias("share"),
        "first_landed",
        "last_landed",
        verdict.alias("verdict"),
    )


def _rows_per_source_and_hour(landings: DataFrame) -> DataFrame:
    return materialize(
        landings.groupBy("source_system", landing_hour()).agg(
            F.count("*").alias("row_count")
        )
    )
