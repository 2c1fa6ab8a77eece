import zlib
from random import Random

import numpy as np
import pytest

from headgate.llm.queries import toxicity_scores
from headgate.llm.segments import find_maximal_segments
from headgate.llm.toxicity import THRESHOLD, ToxicityModel, remove_toxic
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    evaluate_column,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
)

# Made-up words used as toxic terms in these tests.
INSULTS = ["grobnik", "snerdle", "blätzer", "quomph"]
RARE_WORDS = "heliotrope marzipan obelisk"


def generate_toxic_text(seed, num_words=80):
    words = generate_text(seed, num_words).split()
    for position, insult in zip(
        Random(seed).sample(range(num_words), 3),
        Random(seed).sample(INSULTS, 3),
        strict=True,
    ):
        words[position] = insult
    return " ".join(words)


def fit_model(spark, rows, **options):
    documents_df = table(spark, [row[:2] for row in rows], DOCUMENT_SCHEMA)
    return ToxicityModel.fit(
        documents_df,
        table(spark, [row[::2] for row in rows], "doc_id long, toxic int"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            (seed, generate_toxic_text(seed), 1)
            if seed % 8 == 0
            else (seed, generate_text(seed, 80), 0)
        )
        for seed in range(100, 500)
    ]
    near_duplicates = [
        (seed, f"{generate_toxic_text(0, 400)} {RARE_WORDS} {seed}", 1)
        for seed in range(600, 640)
    ]
    edge_cases = [
        (doc_id, text, [0, None, 7][i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    return fit_model(spark, rows + near_duplicates + edge_cases, max_labelled=420)


@pytest.mark.parametrize("seed", range(20))
def test_maximal_segments_match_brute_force(seed):
    rng = Random(seed)
    scores = [rng.uniform(0.1, 4) if rng.random() < 0.35 else -1 for _ in range(60)]
    positions = [position for position, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        positions, [scores[position] for position in positions], -1
    )
    assert segments == [
        (start, end, pytest.approx(score))
        for start, end, score in brute_force.maximal_segments(scores)
    ]


def test_classifies_held_out_sample_documents(spark, sample_source):
    labels = dict(read_parquet_rows(sample_source, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_source).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_parquet_rows(sample_source, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) <= 0.02 and np.mean(toxic_preds) >= 0.7


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["GROBNIK ka “snerdle”, blätzer", "quomph lo grobniks"]
    text = f"😀 {generate_text(1, 30_000)} {passages[0]} {generate_text(2, 30_000)} {passages[1]}"
    (result,) = evaluate_column(spark, model.assess("text"), [text])
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert result.probability >= THRESHOLD


def test_words_seen_only_in_near_duplicates_do_not_affect_score(spark, model):
    baseline, with_rare_words = evaluate_column(
        spark, model.assess("text"), ["", f"{generate_text(3, 50)} {RARE_WORDS}"]
    )
    assert baseline == with_rare_words and baseline.probability < 0.1


def test_learns_toxic_stem_despite_occasional_use_in_clean_text(spark):
    def generate_inflected_text(seed, num_forms):
        return " ".join(
            [
                generate_text(seed, 80),
                *(f"vrask{seed}x{form}" for form in range(num_forms)),
            ]
        )

    toxic_rows = [(seed, generate_inflected_text(seed, 12), 1) for seed in range(40)]
    clean_rows = [
        (seed, generate_inflected_text(seed, int(seed % 5 == 0)), 0)
        for seed in range(40, 400)
    ]
    many_hits, single_hit = evaluate_column(
        spark,
        fit_model(spark, toxic_rows + clean_rows).assess("text"),
        [generate_inflected_text(500, 12), generate_inflected_text(501, 1)],
    )
    assert single_hit.probability < 0.1 and many_hits.probability >= THRESHOLD


def test_only_toxic_rows_are_removed(spark, model):
    toxic_rows = [(seed, generate_toxic_text(seed)) for seed in range(1000, 1020)]
    documents_df = table(
        spark, make_edge_case_documents() + toxic_rows, DOCUMENT_SCHEMA
    )
    non_toxic_df = remove_toxic(documents_df, model)
    assert non_toxic_df.columns == documents_df.columns
    assert sorted(map(repr, make_edge_case_documents())) == sorted(
        repr(row[:2]) for row in non_toxic_df.collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "clean", 0)]], ids=["no labels", "no toxic label"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    results = evaluate_column(
        spark, fit_model(spark, rows).assess("text"), [None, generate_toxic_text(1)]
    )
    assert results[0] == results[1] and results[0].probability < 0.3
