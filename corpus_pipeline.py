"""Pipeline that turns raw documents into packed training sequences.

    toxicity filtering -> near-deduplication -> decontamination -> secret redaction -> packing

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source containing the `labels` and `benchmark` tables.
A stage processes the full output of the previous one, and all but the last preserve the input columns. Null and empty
texts pass the content filters and form a single duplicate group, whose remaining row is packed as one end token. Empty
input produces empty output, and duplicate rows are reduced to one by the second stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.llm.decontamination import remove_contaminated
from headgate.llm.queries import packing_report, train_toxicity_model
from headgate.llm.secret_scan import redact_secrets
from headgate.llm.simhash import drop_near_duplicates
from headgate.llm.toxicity import remove_toxic
from headgate.sources.tables import read_table
from headgate.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it flags."""
    return remove_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` where the text changed. No rows are dropped."""
    redacted = redact_secrets("text")
    updated_columns = {"text": redacted}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            redacted != F.col("text"), F.length(redacted)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updated_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences and return the placement of each chunk."""
    return packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
