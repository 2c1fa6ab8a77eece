"""Small synthetic corpora for the tests."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint component_id row key size cell shard slot length piece start ids sequence_id offset rank lane count"
    " id vector leaf block score toxic fold place found overlap spans items n_words gram"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we xa zo"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, empty, very long and non-Latin text, duplicate rows, and duplicate or null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "One"),
        (5, "!!! 123 ???"),
        (
            6,
            "Ünï 日本語 😀 İstanbul ΟΔΟΣ no\xa0break nul\x00byte é It's <|endoftext|>",
        ),
        (7, generate_text(7, 250_000)),
        (8, "x" * 50_000),
        (9, generate_text(9, 40)),
        (9, generate_text(9, 40)),
        (10, generate_text(10, 40)),
        (10, generate_text(11, 40)),
        (None, generate_text(12, 40)),
        (None, generate_text(9, 40)),
        (-(2**63), generate_text(13, 40)),
        (2**63 - 1, generate_text(13, 40).upper()),
    ]


def table(spark: SparkSession, rows: Sequence[Sequence], columns: str) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with extra columns to expose column name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def evaluate_column(
    spark: SparkSession, column: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression on a `text` column holding `texts` and return the results in input order."""
    rows = (
        table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def read_parquet_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{source}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]
