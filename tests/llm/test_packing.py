import zlib
from collections import Counter

import numpy as np
import pytest

from headgate.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from headgate.llm.packing_plan import plan_sequences
from headgate.llm.queries import best_fit_packing, packing_report
from tests.llm.brute_force import id_bytes, token_ids
from tests.llm.corpus import (
    evaluate_column,
    make_edge_case_documents,
    read_parquet_rows,
    table,
)
from tests.support import sort_rows, collect_sorted


def expected_pieces(documents, capacity):
    for (doc_id, _), ids in zip(
        documents, token_ids(text for _, text in documents), strict=True
    ):
        ids.append(0)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(
                ids[start : start + capacity]
            ), id_bytes(ids[start : start + capacity])


def assert_contiguous_and_count_sequences(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(demand):
    plan = plan_sequences(demand)
    planned_counts = np.zeros_like(demand)
    for configuration, copies in plan.items():
        assert 0 < sum(configuration) < len(demand) and copies > 0
        np.add.at(planned_counts, list(configuration), copies)
    assert planned_counts.tolist() == demand.tolist()
    return sum(plan.values())


def test_sample_is_chunked_correctly_and_packed_with_minimal_padding(
    spark, sample_source
):
    packed_df = best_fit_packing(spark, sample_source)
    chunks = list(
        expected_pieces(
            read_parquet_rows(sample_source, "documents", "doc_id", "text"), 2048
        )
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == sort_rows(
        (*rest, zlib.crc32(ids)) for *rest, ids in chunks
    )
    assert (
        assert_contiguous_and_count_sequences(packed_df, 2048)
        <= sum(chunk[3] for chunk in chunks) / 2048 + 2
    )


def test_edge_case_documents_round_trip_through_packing(odd_frame, as_on_a_cluster):
    packed_df = pack_chunks(chunk_documents(odd_frame, capacity=128), 128)
    assert_contiguous_and_count_sequences(packed_df, 128)
    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked = [
        (*row[:4], ids_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(unpacked) == sort_rows(
        expected_pieces(make_edge_case_documents(), 128)
    )


def test_packs_skewed_chunk_lengths(spark):
    chunks_df = table(
        spark,
        [(doc_id, 3 if doc_id % 5 else 7) for doc_id in range(5000)],
        "doc_id long, length long",
    )
    assert assert_contiguous_and_count_sequences(pack_chunks(chunks_df, 10), 10) == 2000


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(table(spark, [(11,), (None,), (4,)], "length long"), 10)


def test_empty_input_returns_no_rows(no_documents):
    assert packing_report(no_documents).count() == 0


@pytest.mark.parametrize("copies", [60, 6 * 10**9])
def test_plan_is_near_optimal_on_greedy_worst_case(copies):
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = copies, copies, copies, 2 * copies
    assert count_planned_sequences(demand) <= 1.001 * (1.5 * copies) + 1


@pytest.mark.parametrize("seed", range(3))
def test_plan_uses_at_most_one_more_sequence_than_best_fit_decreasing(seed):
    lengths, free_capacities = np.random.default_rng(seed).integers(1, 257, 600), []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=256
        )
        free_capacities = [
            *(Counter(free_capacities) - Counter([best_fit])).elements(),
            best_fit - length,
        ]
    assert (
        count_planned_sequences(np.bincount(lengths, minlength=257))
        <= len(free_capacities) + 1
    )


@pytest.mark.parametrize("seed", range(12))
def test_plan_covers_random_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([1, 2, 7, 64, 200]))
    demand = np.bincount(
        rng.integers(1, capacity + 1, rng.choice([0, 3, 500])), minlength=capacity + 1
    )
    count_planned_sequences(demand * 1000 ** (seed % 3))
