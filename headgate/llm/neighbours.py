"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Each query probes leaves in
best-bin-first order and is scored exactly against their rows. The number of leaves to probe is calibrated on a
bounded sample of the queries, whose true neighbours are found in one brute-force scan.

Rows and queries are cogrouped. Small leaves are coalesced into blocks, and each block's rows and queries are salted
in proportion to their counts. This keeps cogroups small under skew, even if one vector makes up a third of the table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.llm.kmeans_tree import KMeansTree
from headgate.llm.literals import integer_array
from headgate.llm.sampling import bounded_sample
from headgate.storage.scratch import materialize

# Maximum number of elements in one side of a cogroup or in one similarity matrix (32 MB).
MAX_NUMBERS = 1 << 22
# Maximum number of elements in the tree's training sample, regardless of vector dimension.
MAX_SAMPLE_ELEMENTS = 1 << 24

_PROBES_SCHEMA = "id long, vector array<double>, block int, leaves array<int>"
_PAIRS_SCHEMA = "query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaves: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `rows` of `(id, vector, leaf)`, their k-means tree, and the row count per node."""

    rows: DataFrame
    tree: KMeansTree
    leaf_rows: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        sample_size: int = 100_000,
        branching: int = 32,
        leaf_size: int = 32,
    ) -> "VectorIndex":
        """Index all valid rows, fitting the tree on at most `sample_size` of them.

        A row is dropped if its id is null, or if its vector is null, zero, contains a null or non-finite component,
        or does not have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.
        """
        valid_df = materialize(_prepare_vectors(vectors, id_column, vector_column))
        mode_row = (
            valid_df.groupBy(F.size("vector").alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        dim = mode_row.width if mode_row else 1
        valid_df = valid_df.filter(F.size("vector") == dim)
        sample = bounded_sample(
            valid_df, "id", min(sample_size, MAX_SAMPLE_ELEMENTS // dim)
        ).toArrow()
        tree = KMeansTree.fit(
            _l2_normalize(_to_matrix(sample, dim)).astype(np.float32),
            branching,
            leaf_size,
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(
                    "leaf", pa.array(tree.leaves_of(_to_matrix(batch, dim)))
                )
                for batch in batches
            )

        rows = materialize(
            valid_df.mapInArrow(
                assign_leaves, "id long, vector array<double>, leaf int"
            )
        )
        return cls(rows, tree, _collect_counts(rows, "leaf", len(tree.children)))

    @property
    def width(self) -> int:
        return self.tree.centres.shape[1]

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        recall: float = 0.95,
        calibration_size: int = 500,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

        Queries are validated as in `build`, and the row with the query's own id is excluded. Each query returns `k`
        rows unless the index has fewer candidates. Ties are broken by ascending id. The number of leaves to probe is
        calibrated to `recall` on at most `calibration_size` queries.
        """
        queries = materialize(
            _prepare_vectors(queries, id_column, vector_column).filter(
                F.size("vector") == self.width
            )
        )
        calibration = self.calibrate(
            bounded_sample(queries, "id", calibration_size), k, recall
        )

        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_group_rows = max(1, MAX_NUMBERS // self.width)
        # Each cogroup emits k rows per query, so blocks must be much larger than k for top-k to prune any output.
        block_rows = min(
            max(int(self.leaf_rows.sum()) // (2 * num_partitions), 50 * k),
            max_group_rows,
        )
        block_of = _assign_blocks(self.leaf_rows, block_rows)
        generate_probes = partial(
            _visits, self.tree, self.leaf_rows, block_of, calibration.leaves, k
        )
        probes = materialize(
            queries.repartition(num_partitions, "id").mapInArrow(
                generate_probes, _PROBES_SCHEMA
            )
        )

        row_buckets = _partitions_per_block(
            np.bincount(block_of, self.leaf_rows), 2 * block_rows
        )
        query_buckets = _partitions_per_block(
            _collect_counts(probes, "block", block_of[-1] + 1), max_group_rows
        )
        rows = self.rows.withColumn(
            "block", integer_array(block_of, "int")[F.col("leaf")]
        )
        rows = _spread(rows, "row_part", row_buckets, "query_part", query_buckets)
        probes = _spread(probes, "query_part", query_buckets, "row_part", row_buckets)
        group_keys = ["block", "row_part", "query_part"]
        cogrouped = probes.groupBy(group_keys).cogroup(rows.groupBy(group_keys))
        pairs = cogrouped.applyInArrow(
            lambda left, right: _find_nearest_neighbours(left, right, k), _PAIRS_SCHEMA
        )
        return _top_k(pairs, k).select("query_id", "rank", "vec_id", "score")

    def calibrate(self, sample: DataFrame, k: int, recall: float) -> Calibration:
        """Increase the probe count until a small sample of `(id, vector)` queries reaches the target `recall`.

        Mean recall must meet the target with a margin of two standard errors.
        """
        queries = sample.toArrow()

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pairs
                for batch in batches
                for pairs in _find_nearest_neighbours(
                    queries, pa.table(batch), k
                ).to_batches()
            )

        true_leaves: dict[int, list[int]] = {}
        for row in _top_k(
            self.rows.mapInArrow(brute_force, _PAIRS_SCHEMA), k
        ).collect():
            true_leaves.setdefault(row.query_id, []).append(row.leaf)
        # Number of leaves each query must probe to reach each of its true neighbours.
        required_probes = np.full((len(true_leaves), k), np.nan)
        vectors = dict(
            zip(
                queries["id"].to_pylist(),
                _l2_normalize(_to_matrix(queries, self.width)),
                strict=True,
            )
        )
        for i, (query_id, leaves) in enumerate(sorted(true_leaves.items())):
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    self.tree.best_bins_first(vectors[query_id]), 1
                )
            }
            required_probes[i, : len(leaves)] = [rank_by_leaf[leaf] for leaf in leaves]

        leaves = 1
        while len(required_probes):
            recalls = (required_probes <= leaves).sum(axis=1) / (
                required_probes > 0
            ).sum(axis=1)
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(leaves, float(recalls.mean()))
            leaves += 1 + leaves // 10
        return Calibration(leaves, 1.0)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>").alias("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector)
    # Null, infinity and NaN propagate to the sum and fail the range check, as Spark orders NaN above all numbers.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    rows = rows.filter(
        F.col("id").isNotNull()
        & squared_norm.between(np.finfo(float).tiny, np.finfo(float).max)
    )
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return (
        pa.table(rows)["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _collect_counts(df: DataFrame, column: str, length: int) -> np.ndarray:
    counts = np.zeros(length, np.int64)
    for value, count in df.groupBy(column).count().collect():
        counts[value] = count
    return counts


def _assign_blocks(leaf_rows: np.ndarray, block_rows: int) -> np.ndarray:
    """Map nodes to blocks, coalescing adjacent leaves up to about `block_rows`. Larger leaves get their own block."""
    starts_block = (
        np.diff((np.cumsum(leaf_rows) - leaf_rows) // block_rows, prepend=0) > 0
    )
    return np.cumsum(starts_block | (leaf_rows > block_rows))


def _partitions_per_block(block_sizes: np.ndarray, bucket_size: int) -> Column:
    """Return the number of salt buckets for each row's `block`."""
    return integer_array(
        np.maximum(np.ceil(block_sizes / bucket_size), 1).astype(int), "int"
    )[F.col("block")]


def _spread(
    df: DataFrame,
    salt_column: str,
    num_salts: Column,
    replica_column: str,
    num_replicas: Column,
) -> DataFrame:
    """Salt each row by the hash of its id, and replicate it once per salt bucket on the other side of the cogroup."""
    salted_df = df.withColumn(
        salt_column, F.pmod(F.xxhash64("id"), num_salts).cast("int")
    )
    return salted_df.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )


def _visits(
    tree: KMeansTree,
    leaf_rows: np.ndarray,
    block_of: np.ndarray,
    leaves: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and block, listing the leaves to probe in that block.

    A query probes more than `leaves` leaves if needed to cover `k` candidates besides its own row.
    """
    sizes = leaf_rows.tolist()
    blocks = block_of.tolist()
    step = max(1, MAX_NUMBERS // (leaves * tree.centres.shape[1]))
    for queries in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        probes = []
        for row, query in enumerate(
            _l2_normalize(_to_matrix(queries, tree.centres.shape[1]))
        ):
            probed, num_candidates = [], 0
            for leaf in tree.best_bins_first(query):
                probed.append(leaf)
                num_candidates += sizes[leaf]
                if len(probed) >= leaves and num_candidates > k:
                    break
            probes += [
                (row, block, list(group))
                for block, group in groupby(sorted(probed), blocks.__getitem__)
            ]
        rows, block_ids, leaf_ids = zip(*probes, strict=True)
        replicated = queries.take(list(rows)).append_column(
            "block", pa.array(block_ids, pa.int32())
        )
        yield replicated.append_column(
            "leaves", pa.array(leaf_ids, pa.list_(pa.int32()))
        )


def _find_nearest_neighbours(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest rows for each query, restricted to its `leaves` if that column is present."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "leaf": pa.int32(),
            "score": pa.float64(),
        }
    )
    results = [schema.empty_table()]
    if not len(queries) or not len(rows):
        return results[0]
    dim = len(rows["vector"][0])
    rows = _limit_duplicate_vectors(rows, dim, k + 1).sort_by("leaf")
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows, dim)
    step = max(1, MAX_NUMBERS // len(rows))
    unit_rows = _l2_normalize(vectors)
    for chunk in (queries[i : i + step] for i in range(0, len(queries), step)):
        query_ids, query_vectors = chunk["id"].to_numpy(), _to_matrix(chunk, dim)
        approx_scores = _similarity_matrix(
            chunk, _l2_normalize(query_vectors), leaves, unit_rows
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
            :, [-min(k, len(rows))]
        ]
        # Matrix multiplication can round identical pairs differently, so rescore pairwise, including all near ties.
        query, row = np.nonzero(approx_scores > np.maximum(kth_score, -2) - 1e-9)
        pair_slices = (slice(i, i + 4096) for i in range(0, len(row) + 1, 4096))
        scores = np.concatenate(
            [
                _cosine_similarities(query_vectors[query[pairs]], vectors[row[pairs]])
                for pairs in pair_slices
            ]
        )
        ranked = np.lexsort((ids[row], -scores, query))
        top = ranked[np.arange(len(ranked)) - np.searchsorted(query, query[ranked]) < k]
        results.append(
            pa.table(
                [query_ids[query[top]], ids[row[top]], leaves[row[top]], scores[top]],
                schema=schema,
            )
        )
    return pa.concat_tables(results)


def _limit_duplicate_vectors(rows: pa.Table, dim: int, max_copies: int) -> pa.Table:
    """Keep the `max_copies` lowest ids per distinct vector. Duplicates always tie, so the rest are never returned."""
    _, group_ids = np.unique(
        _to_matrix(rows, dim).view(f"V{8 * dim}").ravel(), return_inverse=True
    )
    order = np.lexsort((rows["id"].to_numpy(), group_ids))
    return rows.take(
        order[
            np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
            < max_copies
        ]
    )


def _similarity_matrix(
    queries: pa.Table,
    unit_queries: np.ndarray,
    leaves: np.ndarray,
    unit_rows: np.ndarray,
) -> np.ndarray:
    """Compute the query-by-row similarity matrix, with -inf for unprobed leaves. `leaves` must be sorted."""
    if "leaves" not in queries.column_names:
        return unit_queries @ unit_rows.T
    probed = queries["leaves"].combine_chunks()
    query_indices = probed.value_parent_indices().to_numpy()
    probed = probed.flatten().to_numpy()
    similarities = np.full((len(queries), len(leaves)), -np.inf)
    for leaf, start, count in zip(
        *np.unique(leaves, return_index=True, return_counts=True), strict=True
    ):
        indices = query_indices[probed == leaf]
        similarities[indices, start : start + count] = (
            unit_queries[indices] @ unit_rows[start : start + count].T
        )
    return similarities


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
