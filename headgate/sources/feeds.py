"""Read and parse customer feeds: CSV and JSON Lines files from upstream systems, with one record per line."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headgate.functions.csv_records import split_record
from headgate.functions.json_values import get_json_field, parse_object, string_value
from headgate.functions.timestamps import (
    as_utc,
    timestamp_ntz_literal,
    parse_plain_time,
)
from headgate.operators.keys import skew_safe_join
from headgate.sources.schemas import CUSTOMER_COLUMNS
from headgate.storage.files import Folder
from headgate.storage.scratch import materialize

LOADED = "loaded"
MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"


def read_feed_files(
    spark: SparkSession, feed_dir: str, since: datetime | None = None
) -> DataFrame:
    """Read the files under `<feed_dir>/<source_system>/` into the `customer_feed_lines` schema, one row per line.

    The format is inferred from the file extension, ignoring any compression suffix. The modification time is used
    as the landing time, and files that landed before `since` are not opened.

    Large files are read in multiple blocks, so each line number is its position in the block plus the line count of
    all preceding blocks. `line_id` hashes the file name, landing time and line number, so it is stable across runs.
    """
    prefix = Folder(spark, feed_dir).uri + "/"
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    landed_at = as_utc(F.col("_metadata.file_modification_time"))
    raw_df = spark.read.text(feed_dir, recursiveFileLookup=True)
    if since:
        raw_df = raw_df.filter(landed_at >= timestamp_ntz_literal(since))
    lines = materialize(
        raw_df.select(
            F.monotonically_increasing_id().alias("position"),
            F.substr(
                F.regexp_replace(path, r"\A(\w+):///", "$1:/"), F.lit(len(prefix) + 1)
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            landed_at.alias("landed_at"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (cumulative_line_count - F.col("last_position")).alias("offset"),
        )
    )
    line_no = F.col("position") + F.col("offset")
    return skew_safe_join(lines, block_offsets, ["file_name", "block"]).select(
        F.xxhash64("file_name", "landed_at", line_no).alias("line_id"),
        F.substring_index("file_name", "/", 1).alias("source_system"),
        "file_name",
        F.regexp_extract(
            F.lower("file_name"), r"\.(csv|json)l?(?:\.(?:gz|bz2))?\z", 1
        ).alias("file_format"),
        "landed_at",
        line_no.alias("line_no"),
        "line_text",
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Drop CSV headers and parse the remaining lines, adding `outcome` and the customer columns.

    The outcome is 'malformed' if a line does not match its file format, 'bad_timestamp' if `created_at` is present
    but invalid, and 'loaded' otherwise. Only loaded lines get customer values, and strings are not normalized.
    """
    raw_fields = F.col("_texts")
    raw_columns = {
        name: F.get(raw_fields, index) for index, name in enumerate(CUSTOMER_COLUMNS)
    }
    created_at = parse_plain_time(raw_columns["created_at"])
    outcome = (
        F.when(raw_fields.isNull(), MALFORMED)
        .when(
            raw_columns["created_at"].isNotNull() & created_at.isNull(), BAD_TIMESTAMP
        )
        .otherwise(LOADED)
    )
    typed_columns = {**raw_columns, "created_at": created_at}
    return (
        lines.filter((F.col("file_format") != "csv") | (F.col("line_no") != 1))
        .withColumn(
            "_object",
            F.when(F.col("file_format") == "json", parse_object(F.col("line_text"))),
        )
        .withColumn("_texts", _extract_raw_fields(F.col("_object")))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(F.col("outcome") == LOADED, value)
                for name, value in typed_columns.items()
            }
        )
        .drop("_object", "_texts")
    )


def _extract_raw_fields(json_object: Column) -> Column:
    """Return the customer fields as an array of strings, or null if the line cannot be parsed."""
    csv_fields = split_record(F.col("line_text"), len(CUSTOMER_COLUMNS))
    json_fields = F.array(
        *[string_value(get_json_field(json_object, name)) for name in CUSTOMER_COLUMNS]
    )
    return F.when(F.col("file_format") == "csv", csv_fields).when(
        json_object.isNotNull(), json_fields
    )
