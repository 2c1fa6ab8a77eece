"""Near-duplicate detection using SimHash (Charikar 2002) and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks, so fingerprints are
bucketed by block and candidates are verified within each bucket. Oversized buckets are split recursively in the same
way, using only the bits that vary within the bucket. No matches are lost, regardless of data size or skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.llm.batches import count_bits, map_texts, concat_ranges
from headgate.llm.stars import contract_to_stars
from headgate.llm.words import NON_SPACE, Words
from headgate.operators.frames import union_all
from headgate.operators.keys import skew_safe_join, nulls_last, filter_by_keys
from headgate.storage.scratch import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 4096


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is 1 if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        text,
        "long",
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_fingerprint` for each input row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most `max_distance`. The
    component columns identify its representative, the row with the smallest id (nulls last). Duplicate rows are all
    returned, and rows that share an id are grouped by their own texts. `max_bucket` limits the work per bucket and
    does not affect the result.
    """
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col(id_column).alias("doc_id"), fingerprint)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = contract_to_stars(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, max_bucket
        )
    )

    members = skew_safe_join(
        distinct, components.toDF("fingerprint", "centre"), ["fingerprint"], "left"
    )
    members = members.withColumn("centre", F.coalesce("centre", "fingerprint"))
    representatives = members.groupBy("centre").agg(
        F.min(F.struct(*nulls_last("doc_id"), "fingerprint")).alias("leader")
    )
    assignments = skew_safe_join(members, representatives, ["centre"]).select(
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        F.col("leader.fingerprint").alias("component_fingerprint"),
    )
    return skew_safe_join(fingerprints, assignments, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, per group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        documents,
        id_column=id_column,
        text_column=text_column,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    is_representative = F.expr(
        "doc_id <=> component_id AND fingerprint = component_fingerprint"
    )
    groups = materialize(
        groups.select("doc_id", "fingerprint", is_representative.alias("leads"))
    )
    duplicate_ids = materialize(
        groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.struct("*").alias("row")
    )

    excluded_ids = groups.filter("NOT leads").select("doc_id").union(duplicate_ids)
    retained_rows = skew_safe_join(rows, excluded_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )
    if duplicate_ids.isEmpty():
        return retained_rows
    # These rows have non-unique ids, so recompute their fingerprints to distinguish them.
    ambiguous = filter_by_keys(rows, duplicate_ids, ["doc_id"])
    ambiguous = materialize(
        ambiguous.withColumn(
            "fingerprint", simhash(F.col("row")[text_column], shingle_words)
        )
    )
    candidates = filter_by_keys(
        ambiguous, groups.filter("leads"), ["doc_id", "fingerprint"]
    )
    deduplicated = candidates.groupBy("doc_id", "fingerprint").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return retained_rows.union(deduplicated.select("row.*"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return `(node, parent)` edges with the same connectivity as all near-duplicate pairs of distinct fingerprints.

    Each bucket emits fewer edges than it has members, regardless of how many pairs match.
    """
    num_blocks = max_distance + 1
    # A bucket above this size has at least one varying bit per block, so every split yields strictly smaller buckets.
    max_bucket = max(max_bucket, 2**max_distance)
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("bucket"),
        _initial_block_masks(num_blocks).alias("blocks"),
    )
    finalized = []
    while True:
        entries = pending.select(
            "fingerprint", "bucket", F.explode("blocks").alias("block")
        )
        block_value = F.col("fingerprint").bitwiseAND(F.col("block"))
        entries = entries.select(
            "fingerprint", F.xxhash64("bucket", "block", block_value).alias("bucket")
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        sizes = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(
            sizes.filter(F.col("size") > max_bucket).select(
                "bucket", _varying_block_masks(num_blocks)
            )
        )
        if oversized.isEmpty():
            break
        entries = materialize(skew_safe_join(entries, oversized, ["bucket"], "left"))
        finalized.append(entries.filter("blocks IS NULL").drop("blocks"))
        pending = entries.filter("blocks IS NOT NULL")

    buckets = (
        union_all([*finalized, entries])
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    verify = partial(_verify_bucket_edges, max_distance=max_distance)
    return (
        buckets.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(verify, "node long, parent long")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, NON_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.first[:-1], shingle_counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(words.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )
    majority = (
        2 * count_bits(hashes.view(np.uint8).reshape(-1, 8), shingle_counts)
        > shingle_counts[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _initial_block_masks(num_blocks: int) -> Column:
    """Build bitmasks that assign all 64 bits to blocks round-robin."""
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    return F.lit(masks.view(np.int64))


def _varying_block_masks(num_blocks: int) -> Column:
    """Build bitmasks that assign the set bits of the `varying` column to blocks round-robin."""
    bits = F.expr(
        "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (bit & varying) != 0)"
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask).alias(
        "blocks"
    )


def _verify_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and link each fingerprint to the smallest one reachable from it."""
    for batch in batches:
        buckets = batch["members"].take(
            pc.array_sort_indices(batch["members"].value_lengths(), order="descending")
        )
        for start in range(0, len(buckets), 256):
            chunk = buckets[start : start + 256]
            members = chunk.flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            bits = members.view(np.uint64)
            roots = np.arange(len(nodes))
            for offset in range(1, len(chunk[0])):
                # A matching pair that crosses a bucket boundary is still a valid edge.
                matches = np.flatnonzero(
                    np.bitwise_count(bits[:-offset] ^ bits[offset:]) <= max_distance
                )
                roots = _union_sets(
                    roots, node_indices[matches], node_indices[matches + offset]
                )
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of `left[i]` and `right[i]`, and return the smallest member of each node's set."""
    while (disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[disjoint]], roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
