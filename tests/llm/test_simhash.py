from itertools import pairwise
from random import Random

import pytest

from headgate.llm.queries import simhash_near_duplicates
from headgate.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from headgate.llm.stars import contract_to_stars
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support import make_df, sort_rows, collect_sorted


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def expected_groups(documents):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in documents]
    components = brute_force.connected_components(bits for _, bits in fingerprints)
    ids_by_component = {}
    for doc_id, bits in fingerprints:
        ids_by_component.setdefault(components[bits], set()).add(doc_id)
    return [
        (doc_id, bits, min(ids_by_component[components[bits]] - {None}, default=None))
        for doc_id, bits in fingerprints
    ]


def test_sample_matches_brute_force(spark, sample_source):
    expected = expected_groups(
        read_parquet_rows(sample_source, "documents", "doc_id", "text")
    )
    assert collect_sorted(simhash_near_duplicates(spark, sample_source)) == sort_rows(
        (doc_id, f"{bits:016x}", min_doc_id) for doc_id, bits, min_doc_id in expected
    )


def test_edge_cases_and_transitive_duplicates_match_brute_force(spark):
    words = generate_text(0, 1500).split()
    documents = make_edge_case_documents() + [
        (200 - step, " ".join(words[2 * step : 1200 + 2 * step])) for step in range(60)
    ]
    groups_df = find_near_duplicate_groups(
        table(spark, documents, DOCUMENT_SCHEMA)
    ).drop("component_fingerprint")
    expected = expected_groups(documents)
    assert collect_sorted(groups_df) == sort_rows(
        (doc_id, signed(bits), min_doc_id) for doc_id, bits, min_doc_id in expected
    )
    first, last = expected[-60], expected[-1]
    assert first[2] == last[2] and (first[1] ^ last[1]).bit_count() > 4


@pytest.mark.parametrize("max_bucket", [64, 4096])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, as_on_a_cluster, max_bucket
):
    rng = Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 31)]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, 6))
        for _ in range(500)
    }
    fingerprints |= {rng.getrandbits(64) for _ in range(200)}
    edges_df = find_near_duplicate_edges(
        make_df(
            spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
        ),
        max_bucket=max_bucket,
    )
    roots = {
        signed(bits): min(map(signed, component))
        for bits, component in brute_force.connected_components(fingerprints).items()
    }
    assert 200 < len(set(roots.values())) < 650
    assert dict(contract_to_stars(edges_df).collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_edge_count_is_linear_in_dense_group_size(spark):
    assert (
        find_near_duplicate_edges(spark.range(2048).toDF("fingerprint")).count()
        < 5 * 2048
    )


def test_permuted_path_graph_contracts_to_single_star(spark):
    edges = [
        (max(pair), min(pair)) for pair in pairwise(Random(2).sample(range(40), 40))
    ]
    stars_df = contract_to_stars(make_df(spark, edges, "node bigint, parent bigint"))
    assert dict(stars_df.collect()) == dict.fromkeys(range(1, 40), 0)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_frame):
    deduplicated_df = drop_near_duplicates(odd_frame)
    assert deduplicated_df.dtypes == odd_frame.dtypes
    expected_ids = [1, 4, 5, 6, 7, 8, 9, 10, 10, None, -(2**63)]
    assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0
