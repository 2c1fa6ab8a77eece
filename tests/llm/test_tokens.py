from random import Random

import pytest

from headgate.llm.tokens import token_ids
from tests.llm import brute_force
from tests.llm.corpus import evaluate_column, make_edge_case_documents, generate_text
from tests.support import settings


def assert_matches_unchunked_tokenization(
    spark, texts, tokenizer_name="word_bpe_49k.json"
):
    expected = map(brute_force.id_bytes, brute_force.token_ids(texts, tokenizer_name))
    assert evaluate_column(
        spark, token_ids(spark, "text", tokenizer_name), texts
    ) == list(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_unchunked_tokenization(spark, name):
    texts = [text for _, text in make_edge_case_documents() if len(text or "") < 1000]
    assert_matches_unchunked_tokenization(
        spark, [*texts, "a\x0bb\x1cc\x85d \N{COMBINING ACUTE ACCENT}e ' s 'll"], name
    )


def test_tokenizes_random_mix_of_unicode_and_special_tokens(spark):
    fragments = [
        *"aZéßİǅΣ日😀'.,!7   \n\xa0\N{COMBINING CARON}",
        "'ll",
        "word",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    assert_matches_unchunked_tokenization(
        spark,
        ["".join(Random(seed).choices(fragments, k=seed % 60)) for seed in range(1500)],
    )


def test_handles_word_with_two_end_of_word_tokens(spark):
    assert_matches_unchunked_tokenization(spark, ["from İstanbul to İzmir by sea"])


def test_token_ids_match_for_cached_and_uncached_words(spark, monkeypatch):
    monkeypatch.setattr("headgate.llm.tokens.REMEMBERED_WORDS", 150)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_unchunked_tokenization(
            spark,
            [
                f"{generate_text(seed % 40, 30)} no.{seed}" if seed % 7 else ""
                for seed in range(120)
            ],
        )
