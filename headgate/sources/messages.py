"""Parse the messages emitted by job runs: logs and reports with named metrics.

A report has the form `{"kind": "report", "metadata": {...}}`. Each metadata entry is either untyped,
`"row_count": 9285`, or typed, `"row_count": {"raw_value": 9285, "type": "int"}`.
A log message has the form `{"kind": "log", "level": ...}`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.functions.json_values import (
    json_type,
    may_contain,
    get_json_field,
    object_to_map,
    number_value,
    parse_object,
    string_value,
)


def filter_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose body is not a single JSON object."""
    return messages.filter(parse_object(F.col("body")).isNull())


def classify_messages(messages: DataFrame) -> DataFrame:
    """Replace `body` with the flags `is_report` and `is_failure` (an error log or a report whose `passed` is false)."""
    document = F.col("document")
    kind = string_value(get_json_field(document, "kind"))
    metadata = get_json_field(document, "metadata")
    passed = F.coalesce(
        get_json_field(get_json_field(metadata, "passed"), "raw_value"),
        get_json_field(metadata, "passed"),
    )
    is_report = (kind == "report") & object_to_map(metadata).isNotNull()
    is_error = (kind == "log") & (
        string_value(get_json_field(document, "level")) == "ERROR"
    )
    flags = {
        "is_report": is_report,
        "is_failure": is_error | (is_report & (F.to_json(passed) == "false")),
    }
    return (
        messages.withColumn("document", parse_object(F.col("body")))
        .withColumns({name: flag.eqNullSafe(True) for name, flag in flags.items()})
        .drop("body", "document")
    )


def extract_metrics(messages: DataFrame) -> DataFrame:
    """Explode each report into one typed row per metadata entry. Messages are not deduplicated."""
    document = F.col("document")
    entry = F.col("entry")
    value = F.col("value")
    metadata = F.when(
        string_value(get_json_field(document, "kind")) == "report",
        object_to_map(get_json_field(document, "metadata")),
    )
    return (
        messages.filter(may_contain(F.col("body"), "report"))
        .withColumn("document", parse_object(F.col("body")))
        .select("*", F.explode(metadata).alias("metric", "entry"))
        .withColumn("entry_type", json_type(entry))
        .withColumn(
            "value",
            F.when(
                F.col("entry_type") == "object", get_json_field(entry, "raw_value")
            ).otherwise(entry),
        )
        .select(
            "message_id",
            "metric",
            "tenant_id",
            "run_id",
            "step",
            "recorded_at",
            _infer_value_type(entry, F.col("entry_type")).alias("value_type"),
            number_value(value).alias("value_number"),
            F.when(
                json_type(value).isin("string", "boolean"), value.cast("string")
            ).alias("value_text"),
        )
    )


def _infer_value_type(entry: Column, entry_type: Column) -> Column:
    """Return a typed entry's declared type, or infer an untyped entry's type from its JSON literal."""
    # VARIANT does not preserve the notation of numbers outside the bigint range, so check the raw JSON for those.
    raw_literal = F.from_json("body", "metadata map<string, string>")["metadata"][
        F.col("metric")
    ]
    is_integer = F.when(
        F.abs(entry.cast("double")) >= 2.0**63, raw_literal.rlike(r"\A-?\d+\z")
    ).otherwise(F.schema_of_variant(entry) == "BIGINT")
    return (
        F.when(entry_type == "object", string_value(get_json_field(entry, "type")))
        .when(entry_type == "string", "text")
        .when(entry_type == "boolean", "bool")
        .when(entry_type == "number", F.when(is_integer, "int").otherwise("float"))
    )
