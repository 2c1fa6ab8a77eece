"""Load-level data quality checks: the row count and null rate gate, declarative rules and duplicate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.functions.ratios import percent, rate
from headgate.functions.text import join_matching_names, quoted
from headgate.operators.keys import skew_safe_join
from headgate.storage.scratch import materialize

PASSED = "passed"
FAILED_ROW_COUNT = "failed_row_count"
FAILED_NULL_RATE = "failed_null_rate"

# Default thresholds for a load: minimum row count and maximum null rate of the monitored column.
MIN_ROWS = 1000
MAX_NULL_RATE = 0.05


class CheckFailed(Exception):
    """Raised when data fails a quality check and downstream processing must not run."""


def email_counts(row_count_alias: str = "row_count") -> list[Column]:
    """Return the row count and null email count aggregates used by the customer quality gate."""
    return [
        F.count("*").alias(row_count_alias),
        F.count_if(F.col("email").isNull()).alias("null_emails"),
    ]


@dataclass(frozen=True)
class QualityGate:
    """Row count and null rate thresholds. Both are inclusive, and the row count is checked first."""

    min_rows: int = MIN_ROWS
    max_null_rate: float = MAX_NULL_RATE

    def judge(self, counts: DataFrame, nulls: str = "null_emails") -> DataFrame:
        """Add `null_rate` and `validation`, derived from `row_count` and the null count column named by `nulls`."""
        validation = (
            F.when(F.col("row_count") < self.min_rows, FAILED_ROW_COUNT)
            .when(F.col("null_rate") > self.max_null_rate, FAILED_NULL_RATE)
            .otherwise(PASSED)
        )
        return counts.withColumn("null_rate", rate(nulls, "row_count")).withColumn(
            "validation", validation
        )

    def explain(self, counts: DataFrame, nulls: str = "null_emails") -> DataFrame:
        """Apply `judge` and add a `message` for the rows that fail validation."""
        row_count = F.col("row_count")
        row_count_message = F.format_string(
            f"Row count %,d is below minimum threshold of {self.min_rows:,}", row_count
        )
        null_rate_message = F.format_string(
            f"Null rate %.1f%% exceeds maximum of {self.max_null_rate * 100:g}%%",
            percent(F.col(nulls), row_count, 1),
        )
        validation = F.col("validation")
        message = F.when(validation == FAILED_ROW_COUNT, row_count_message).when(
            validation == FAILED_NULL_RATE, null_rate_message
        )
        return self.judge(counts, nulls).withColumn("message", message)


@dataclass(frozen=True)
class Rule:
    """A threshold on `observed`, a SQL aggregate over the table. A rule that is not `blocking` only warns."""

    name: str
    observed: str
    threshold: float
    is_minimum: bool = False
    blocking: bool = True


def min_rows_rule(threshold: int = MIN_ROWS, *, blocking: bool = True) -> Rule:
    return Rule("min_rows", "count(*)", threshold, is_minimum=True, blocking=blocking)


def max_null_rate_rule(
    column: str, threshold: float = MAX_NULL_RATE, *, blocking: bool = True
) -> Rule:
    observed = f"coalesce(try_divide(count_if({quoted(column)} IS NULL), count(*)), 0)"
    return Rule("max_null_rate", observed, threshold, blocking=blocking)


def unique_key_rule(column: str, threshold: int = 0, *, blocking: bool = True) -> Rule:
    """Build a rule that limits the number of duplicates among non-null keys."""
    observed = f"count({quoted(column)}) - count(DISTINCT {quoted(column)})"
    return Rule("unique_key", observed, threshold, blocking=blocking)


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single aggregation and return one row per rule. A null observed value fails its rule."""
    observed_aggs = [
        F.expr(rule.observed).cast("double").alias(f"observed_{index}")
        for index, rule in enumerate(rules)
    ]
    results = [
        _build_rule_result(rule, F.col(f"observed_{index}"))
        for index, rule in enumerate(rules)
    ]
    return df.agg(*observed_aggs).select(F.inline(F.array(*results)))


def find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Find duplicate non-null keys and the columns in which their rows differ.

    Duplicates are detected from the key column alone, so full rows are compared only for those few keys.
    """
    key_counts = df.filter(F.col(key_col).isNotNull()).groupBy(key_col).count()
    duplicate_keys = materialize(key_counts.filter(F.col("count") > 1).select(key_col))
    # Wrap each column in a struct so that min and max treat null as a distinct value.
    mismatch_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in df.drop(key_col).columns
    }
    return (
        skew_safe_join(df, duplicate_keys, [key_col])
        .groupBy(*df.columns)
        .count()
        .groupBy(key_col)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            F.when(F.count("*") == 1, "exact").otherwise("conflicting").alias("kind"),
            join_matching_names(mismatch_conditions).alias("differing_columns"),
        )
    )


def _build_rule_result(rule: Rule, observed: Column) -> Column:
    passed = F.coalesce(
        observed >= rule.threshold if rule.is_minimum else observed <= rule.threshold,
        F.lit(False),
    )
    message = f"{rule.name} should be {'at least' if rule.is_minimum else 'at most'} {rule.threshold}"
    return F.struct(
        F.lit(rule.name).alias("rule"),
        observed.alias("observed"),
        F.lit(float(rule.threshold)).alias("threshold"),
        passed.alias("passed"),
        F.lit(rule.blocking).alias("blocking"),
        F.when(~passed, message).alias("message"),
    )
