"""Queries that run each operator on its full source table with production parameters.

    documents    doc_id, text, lang, source, n_chars
    labels       doc_id, toxic
    benchmark    item_id, text
    pages        page_id, url, html
    embeddings   vec_id, embedding

The results are compact reports: long outputs are reduced to counts and digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.llm import toxicity
from headgate.llm.decontamination import find_benchmark_overlap
from headgate.llm.language import LanguageFilters
from headgate.llm.licenses import find_notices
from headgate.llm.main_text import MainTextModel
from headgate.llm.neighbours import VectorIndex
from headgate.llm.packing import chunk_documents, pack_chunks
from headgate.llm.secret_scan import FIXED_KINDS, find_secrets
from headgate.llm.sharding import assign_shards, grouping_key
from headgate.llm.simhash import find_near_duplicate_groups
from headgate.sources.tables import read_table

NUM_SHARDS = 24
# Storage overhead per document, in bytes, excluding its text.
RECORD_OVERHEAD = 8
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
# The license report counts exact matches of these phrases.
COUNTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def simhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex `fingerprint` and `component_id`, the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; see `packing_report`."""
    return packing_report(read_table(spark, source, "documents"))


def packing_report(documents_df: DataFrame) -> DataFrame:
    """Return each chunk's position in its document, the CRC-32 of its token ids, and its `sequence_id` and `offset`."""
    return pack_chunks(
        chunk_documents(documents_df)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's predicted language and score. A fifth of the documents are `held_out` from training."""
    documents_df = read_table(spark, source, "documents")
    is_holdout = _is_holdout(folds=5, fold=0)
    prediction = LanguageFilters.fit(documents_df.filter(~is_holdout)).identify("text")
    return documents_df.select(
        "doc_id",
        is_holdout,
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fixed-pattern match counts and digest, and all `spans` as kind:start:end."""
    secrets_df = read_table(spark, source, "documents").select(
        "doc_id", find_secrets("text").alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secrets_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the five nearest neighbours by cosine of each embedding whose id is divisible by 50, excluding itself."""
    embeddings_df = read_table(spark, source, "embeddings")
    return VectorIndex.build(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's count of words covered by benchmark n-grams, the matched items, and its longest match."""
    overlap_df = find_benchmark_overlap(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        *[
            F.col("longest")[name].alias(f"longest_{name}")
            for name in ("words", "first_word", "item_id", "item_word")
        ],
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size.

    Duplicate texts are adjacent and share a shard unless that would unbalance the shards. `law` is always `bytes`,
    a strategy under which adding a shard redistributes rows across all shards, so `grown_shard` is null.
    """
    text = F.coalesce("text", F.lit(""))
    sizes_df = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    key = grouping_key(F.struct("size", "text_crc32"), "doc_id")
    return assign_shards(sizes_df, key, F.col("size"), NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's exact match positions for `COUNTED_PHRASES`, all notice `labels`, and the best `score`."""
    notices_df = read_table(spark, source, "documents").select(
        "doc_id", find_notices("text").alias("found")
    )
    matches = F.col("found.matches")
    exact_matches = F.filter(
        matches,
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*COUNTED_PHRASES),
    )

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    def format_match(match: Column) -> Column:
        return F.concat_ws(
            ":", match["label"], match["start"], match["end"], match["edits"]
        )

    return notices_df.select(
        "doc_id",
        "found.n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["first_word"]).alias("first_word"),
        F.array_max(exact_matches["first_word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
        F.array_join(F.transform(matches, format_match), ",").alias("spans"),
    )


def html_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's article `text` and its length in code points."""
    pages_df = read_table(spark, source, "pages")
    extracted_df = pages_df.select(
        "page_id",
        "url",
        MainTextModel.fit_without_labels(pages_df).extract("html").alias("text"),
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and toxic `passages` as start:end."""
    documents_df = read_table(spark, source, "documents")
    model = train_toxicity_model(documents_df, read_table(spark, source, "labels"))
    scored_df = documents_df.select(
        "doc_id", _is_toxicity_holdout(), model.assess("text").alias("found")
    )
    passages = F.transform(
        "found.passages",
        lambda passage: F.concat_ws(":", passage["start"], passage["end"]),
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        F.col("found.probability").alias("score"),
        (F.col("found.probability") >= toxicity.THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.array_join(passages, ",").alias("passages"),
    )


def train_toxicity_model(
    documents_df: DataFrame, labels_df: DataFrame
) -> toxicity.ToxicityModel:
    """Train the model used by the report and the pipeline, holding out a third of the labels for evaluation."""
    return toxicity.ToxicityModel.fit(
        documents_df, labels_df.filter(~_is_toxicity_holdout())
    )


def _is_toxicity_holdout() -> Column:
    return _is_holdout(folds=3, fold=1)


def _is_holdout(folds: int, fold: int) -> Column:
    """Flag holdout rows using a CRC-32 split that other tools can reproduce. Rows with a null id are held out."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(assigned_fold == fold, F.lit(True)).alias("held_out")
