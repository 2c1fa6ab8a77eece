"""Best-fit packing of documents into fixed-capacity token sequences, splitting only documents that exceed the capacity.

The chunks stay distributed. Only their length histogram is collected for the planner, and only the plan is broadcast
back; both scale with the capacity rather than the corpus size.
"""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headgate.llm.batches import prefix_sums
from headgate.llm.literals import integer_array
from headgate.llm.packing_plan import Configuration, plan_sequences
from headgate.llm.tokens import ID_TYPE, TOKENIZER, token_ids
from headgate.storage.scratch import materialize

SEQUENCE_CAPACITY = 2048


def chunk_documents(
    documents_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_file: str = TOKENIZER,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and split documents, returning `doc_id`, `piece`, `start`, `length` and `ids` for each chunk.

    `ids` is encoded as in `token_ids`. `end_id` is appended to every document, so null or empty text yields one token.
    Only documents longer than `capacity` are split. Each row is a separate document, even with a duplicate or null id.
    """
    ids = token_ids(documents_df.sparkSession, text_column, tokenizer_file)
    ids_with_eos = F.concat(ids, F.lit(np.array([end_id], ID_TYPE).tobytes()))
    tokenized_df = documents_df.select(
        F.col(id_column).alias("doc_id"), ids_with_eos.alias("ids")
    )
    starts = F.sequence(
        F.lit(0).cast("long"), _token_count("ids") - 1, F.lit(capacity).cast("long")
    )
    chunk = F.substring(
        "ids",
        F.col("start").cast("int") * ID_TYPE.itemsize + 1,
        capacity * ID_TYPE.itemsize,
    )
    # `starts` is never empty; posexplode_outer stops Spark from adding a filter that would tokenize every text twice.
    chunks_df = tokenized_df.select(
        "doc_id", F.posexplode_outer(starts).alias("piece", "start"), "ids"
    ).withColumn("ids", chunk)
    return chunks_df.select(
        "doc_id", "piece", "start", _token_count("ids").alias("length"), "ids"
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. `length` must be from 1 to `capacity`.

    Existing columns with those two names are replaced. Sequence ids are consecutive from 0. Every row is assigned,
    including duplicates; the other columns break ties between chunks of the same length.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in chunks_df.groupBy(valid_length).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")

    slots_df = _build_slots(chunks_df.sparkSession, plan_sequences(demand))
    join_condition = F.expr(
        "length = run_length AND rank >= first_rank AND rank < first_rank + sequences * per_sequence"
    )
    return (
        _rank_within_length(chunks_df, demand)
        .join(F.broadcast(slots_df), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences: `sequence_id`, `ids`, and chunk `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )


def _token_count(ids_column: str) -> Column:
    return (F.octet_length(ids_column) / ID_TYPE.itemsize).cast("long")


def _rank_within_length(chunks_df: DataFrame, demand: np.ndarray) -> DataFrame:
    """Assign each chunk a zero-based rank among chunks of the same length.

    Lengths can be heavily skewed, so each is salted into a number of buckets proportional to its count. Bucket sizes
    are collected to the driver; there is at most one bucket per length plus four per shuffle partition.
    """
    num_partitions = int(
        chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = 1 + 4 * num_partitions * demand // max(demand.sum(), 1)
    first_bucket = prefix_sums(num_buckets)
    length = F.col("length").cast("int")
    bucket = integer_array(first_bucket)[length] + F.pmod(
        F.xxhash64("row"), integer_array(num_buckets)[length]
    )
    salted_df = chunks_df.select("length", F.struct("*").alias("row")).withColumn(
        "lane", bucket.cast("int")
    )

    bucket_sizes = dict(salted_df.groupBy("lane").count().collect())
    offsets = prefix_sums(
        [bucket_sizes.get(bucket_id, 0) for bucket_id in range(first_bucket[-1])]
    )
    offsets = integer_array(
        offsets[:-1] - np.repeat(offsets[first_bucket[:-1]], num_buckets)
    )[F.col("lane")]
    return salted_df.withColumn(
        "rank",
        offsets + F.row_number().over(Window.partitionBy("lane").orderBy("row")) - 1,
    )


def _build_slots(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build a lookup table with the rank range, first sequence and first offset of each (configuration, length)."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for configuration, copies in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(configuration):
            count = len(list(group))
            runs.append((length, next_rank[length], copies, count, sequence_id, offset))
            next_rank[length] += copies * count
            offset += length * count
        sequence_id += copies
    columns = [
        "run_length",
        "first_rank",
        "sequences",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(list(np.array(runs, np.int64).reshape(-1, len(columns)).T), columns)
    )
