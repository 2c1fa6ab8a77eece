import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headgate.llm.decontamination import find_benchmark_overlap, remove_contaminated
from headgate.llm.queries import benchmark_contamination
from headgate.llm.suffix_array import build_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support import sort_rows, collect_sorted

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "ONE"),
    (9, generate_text(9, 10)),
    (None, "日本語"),
] + [(10, generate_text(9, 14))] * 2


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=60))
def test_suffixes_are_sorted(token_ids):
    tokens = [*token_ids, 0]
    suffix_starts = build_suffix_array(np.array(tokens)).tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_starts]
    assert sorted(suffix_starts) == np.flatnonzero(
        tokens
    ).tolist() and suffixes == sorted(suffixes)


def test_sample_matches_brute_force(spark, sample_source):
    windows = brute_force.benchmark_windows(
        read_parquet_rows(sample_source, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in read_parquet_rows(sample_source, "documents", "doc_id", "text"):
        n_words, positions, item_ids = brute_force.benchmark_hits(text, windows)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert sort_rows(
        row[:6] for row in benchmark_contamination(spark, sample_source).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("part_bytes", [400, 2**20])
def test_edge_case_and_repetitive_texts_match_brute_force_for_any_part_size(
    spark, part_bytes
):
    items = EDGE_CASE_ITEMS + [
        (20 + seed, generate_text(seed, 4 + 2 * seed, "a")) for seed in range(14)
    ]
    documents = make_edge_case_documents() + [
        (100 + seed, generate_text(100 + seed, 300, "a")) for seed in range(40)
    ]
    windows = brute_force.benchmark_windows(items)
    overlap_df = find_benchmark_overlap(
        table(spark, documents, DOCUMENT_SCHEMA),
        make_benchmark_df(spark, items),
        part_bytes=part_bytes,
    )
    expected = []
    for doc_id, text in documents:
        n_words, positions, item_ids = brute_force.benchmark_hits(text, windows)
        starts = sorted(i for i in positions if i - 1 not in positions)
        ends = sorted(i + 1 for i in positions if i + 1 not in positions)
        expected.append(
            (
                doc_id,
                n_words,
                list(zip(starts, ends, strict=True)),
                len(positions),
                item_ids,
            )
        )
    assert sort_rows(
        (*row[:2], list(map(tuple, row.spans)), *row[3:5])
        for row in overlap_df.collect()
    ) == sort_rows(expected)


def test_longest_match_reports_document_and_item_offsets(spark):
    items = [(seed, generate_text(seed, 30, "a")) for seed in range(5)]
    documents = [(seed, generate_text(seed, 60, "a")) for seed in range(10, 20)]
    overlap_df = find_benchmark_overlap(
        table(spark, documents, DOCUMENT_SCHEMA),
        make_benchmark_df(spark, items),
        window=4,
    )
    longest_matches = dict(overlap_df.select("doc_id", "longest").collect())
    for doc_id, text in documents:
        negated_length, *location = min(
            (
                -len(
                    commonprefix(
                        [text.split()[doc_offset:], item_text.split()[item_offset:]]
                    )
                ),
                doc_offset,
                str(item_id),
                item_offset,
            )
            for item_id, item_text in items
            for doc_offset in range(60)
            for item_offset in range(30)
        )
        assert longest_matches[doc_id] == (-negated_length, *location)


def test_removes_only_contaminated_rows(spark, odd_frame):
    clean_df = remove_contaminated(
        odd_frame, make_benchmark_df(spark, EDGE_CASE_ITEMS), part_bytes=100
    )
    windows = brute_force.benchmark_windows(EDGE_CASE_ITEMS)
    expected = [
        row
        for row in make_edge_case_documents()
        if not brute_force.benchmark_hits(row[1], windows)[1]
    ]
    assert (
        clean_df.columns == odd_frame.columns
        and len(expected) == len(make_edge_case_documents()) - 5
    )
    assert collect_sorted(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_empty_benchmark_removes_no_rows(spark, odd_frame):
    assert remove_contaminated(odd_frame, make_benchmark_df(spark, [])).count() == len(
        make_edge_case_documents()
    )
