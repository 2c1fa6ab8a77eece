import numpy as np
import pytest

from headgate.llm.neighbours import VectorIndex
from headgate.llm.queries import nearest_neighbours
from tests.llm import brute_force
from tests.llm.corpus import read_parquet_rows, table


def make_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def collect_by_query(result_df):
    neighbours = {}
    for query_id, rank, neighbour_id, score in sorted(result_df.collect()):
        neighbours.setdefault(query_id, []).append((neighbour_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(actual, ground_truth):
    return np.mean(
        [
            neighbour_id in dict(actual[query_id])
            for query_id in ground_truth
            for neighbour_id, _ in ground_truth[query_id]
        ]
    )


def test_sample_meets_recall_target_with_exact_scores(spark, sample_source):
    vectors = dict(
        read_parquet_rows(sample_source, "embeddings", "vec_id", "embedding")
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    actual = collect_by_query(nearest_neighbours(spark, sample_source))
    assert (
        sorted(actual) == sorted(query_ids)
        and recall(actual, brute_force.exact_nearest_neighbours(vectors, query_ids, 5))
        >= 0.9
    )
    for query_id, all_neighbours in brute_force.exact_nearest_neighbours(
        vectors, query_ids, len(vectors)
    ).items():
        expected = [
            (vec_id, pytest.approx(score, abs=1e-14))
            for vec_id, score in all_neighbours
            if vec_id in dict(actual[query_id])
        ]
        assert actual[query_id] == expected and len(expected) == 5


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.3 * rng.normal(
        size=(6000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    index = VectorIndex.build(
        embeddings_df, sample_size=3000, branching=8, leaf_size=16
    )
    assert index.leaf_rows.sum() == 6000
    assert (
        index.calibrate(index.rows.filter("id < 100"), 5, 0.95).leaves
        < np.count_nonzero(index.leaf_rows) / 10
    )
    actual = collect_by_query(
        index.search(embeddings_df.filter("vec_id % 5 = 0"), 5, calibration_size=100)
    )
    assert (
        recall(
            actual, brute_force.exact_nearest_neighbours(vectors, range(0, 6000, 5), 5)
        )
        >= 0.9
    )


def test_duplicate_vectors_break_ties_by_smallest_id_with_small_cells(
    spark, monkeypatch
):
    monkeypatch.setattr("headgate.llm.neighbours.MAX_NUMBERS", 400)
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[::3] = points[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    actual = collect_by_query(
        VectorIndex.build(embeddings_df).search(
            embeddings_df.filter("vec_id % 3 = 0"), 3
        )
    )
    for query_id in range(0, 600, 3):
        assert [neighbour_id for neighbour_id, _ in actual[query_id]] == [
            vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id
        ][:3]


def test_excludes_invalid_vectors(spark):
    valid_rows = [(1, [1, 0]), (2, [3, 3]), (2, [3, 3]), (3, [-2, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
        [1, 2, 3],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    actual = collect_by_query(VectorIndex.build(embeddings_df).search(embeddings_df, 5))
    assert {
        query_id: list(dict(neighbours)) for query_id, neighbours in actual.items()
    } == {1: [2, 3], 2: [1, 3], 3: [2, 1]}
