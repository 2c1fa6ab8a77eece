"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from headgate.llm.queries import secret_scan
from headgate.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpus import (
    evaluate_column,
    make_edge_case_documents,
    read_parquet_rows,
)

RANDOM_KEY = "Zq8xV2mK9pLw4RtY7uJn3BcX6fGh1DsA"
ALPHABETS = [
    ascii_letters + digits + "+/",
    ascii_lowercase + digits,
    ascii_uppercase + "234567",
]
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "convert_utf8_to_base64_string_v2",
    "MAX_CONNECTION_POOL_SIZE_2024",
    "https://example.com/docs/reference/getting-started/index",
    "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
    "123E4567-E89B-12D3-A456-426614174000",
    "commit " + hashlib.sha1(b"").hexdigest().upper(),
    f'integrity="sha384-{RANDOM_KEY}{RANDOM_KEY}"',
    f"checksum: {RANDOM_KEY}",
    f"data:image/png;base64,{RANDOM_KEY * 100}",
    "-" * 80,
]


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_sample_matches_brute_force(spark, sample_source):
    rows_by_id = {
        row.doc_id: row for row in secret_scan(spark, sample_source).collect()
    }
    for doc_id, text in read_parquet_rows(sample_source, "documents", "doc_id", "text"):
        spans = brute_force.fixed_secret_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id.pop(doc_id) == (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(spans).encode()).hexdigest(),
            format_spans(spans),
        )
    assert not rows_by_id


def test_fixed_patterns_match_brute_force_on_edge_cases(spark):
    fragments = ["token", "API_KEY", "ſecret", "to\N{KELVIN SIGN}en", "=", " : ", '"']
    fragments += ["AKIA", "Q7" * 7, "abcdef01", "😀é", " ", "\n"]
    texts = [text for _, text in make_edge_case_documents()] + [
        "".join(Random(seed).choices(fragments, k=90)) for seed in range(300)
    ]
    detected_spans = evaluate_column(spark, find_secrets("text"), texts)
    pattern_spans = [
        [span[:3] for span in spans if span.kind != "random"]
        for spans in detected_spans
    ]
    assert pattern_spans == list(map(brute_force.fixed_secret_spans, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_detects_random_strings_without_keyword(spark, alphabet):
    keys = [
        "".join(Random(seed).choices(alphabet, k=24 + seed % 24)) for seed in range(200)
    ]
    detected_spans = evaluate_column(
        spark, find_secrets("text"), [f"é {key} then" for key in keys]
    )
    assert (
        sum(
            ("random", 2, 2 + len(key), 2) in spans
            for key, spans in zip(keys, detected_spans, strict=True)
        )
        >= 185
    )


def test_digests_and_identifiers_are_not_redacted(spark):
    assert evaluate_column(spark, redact_secrets("text"), NON_SECRETS) == NON_SECRETS


def test_redaction_replaces_only_secret_values(spark):
    texts = [
        f'😀 token = "{"ab12" * 10}" and {RANDOM_KEY}.',
        "0123456789abcdef",
        None,
        "",
    ]
    expected = ['😀 token = "[REDACTED]" and [REDACTED].', "[REDACTED]", None, ""]
    assert evaluate_column(spark, redact_secrets("text"), texts) == expected
    assert evaluate_column(spark, find_secrets("text"), expected) == [[]] * 4
