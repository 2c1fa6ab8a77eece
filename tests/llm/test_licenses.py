from random import Random

from headgate.llm.licenses import NOTICES, find_notices
from headgate.llm.queries import license_scan
from tests.llm import brute_force
from tests.llm.corpus import (
    evaluate_column,
    make_edge_case_documents,
    read_parquet_rows,
)

LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_sample_matches_brute_force(spark, sample_source):
    rows_by_id = {
        row.doc_id: row for row in license_scan(spark, sample_source).collect()
    }
    for doc_id, text in read_parquet_rows(sample_source, "documents", "doc_id", "text"):
        labels_by_offset = {
            offset: label
            for phrase, label in LABELS.items()
            for offset in brute_force.phrase_positions(text, phrase)
        }
        row, offset_bounds = rows_by_id.pop(doc_id), (
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row[1:5] == (
            len(brute_force.alphanumeric_words(text)),
            len(labels_by_offset),
            *offset_bounds,
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert not rows_by_id


def test_finds_all_exact_matches_within_document_boundaries(spark):
    fragments = [
        *LABELS,
        "CC-BY",
        "nc",
        "Under the",
        "MIT\nLicense",
        "licenses",
        "x",
        "apache license version",
        "20",
        "é",
    ]
    texts = [text for _, text in make_edge_case_documents()] + [
        " ".join(Random(seed).choices(fragments, k=12)) for seed in range(300)
    ]
    for text, result in zip(
        texts, evaluate_column(spark, find_notices("text"), texts), strict=True
    ):
        assert result.n_words == len(brute_force.alphanumeric_words(text))
        assert all(
            0 <= match.first_word < match.end_word <= result.n_words
            for match in result.matches
        )
        for phrase in LABELS:
            exact_offsets = [
                match.first_word
                for match in result.matches
                if match.phrase == phrase and not match.edits
            ]
            assert exact_offsets == brute_force.phrase_positions(text, phrase)


def test_fuzzy_match_reports_edit_distance_and_span(spark):
    # The typos are intentional test data.
    text = "Café 😀, released UNDR the  MIT Licence. Thanks"
    ((match,),) = evaluate_column(spark, find_notices("text")["matches"], [text])
    assert (match.label, match.edits, match.first_word, match.end_word) == (
        "mit",
        2,
        3,
        7,
    )
    assert text[match.start : match.end] == "UNDR the  MIT Licence"


def test_fuzzy_match_allows_up_to_max_edits_at_any_position(spark):
    def inject_typos(notice, n_edits, seed):
        letter_positions = [i for i, char in enumerate(notice.phrase) if char.isalpha()]
        edit_positions = Random(seed).sample(letter_positions, n_edits)
        return (
            "so "
            + "".join(
                "ø" if i in edit_positions else char
                for i, char in enumerate(notice.phrase)
            )
            + " ok"
        )

    cases = [
        (notice, notice.max_edits + extra, seed)
        for notice in NOTICES
        for extra in (0, 1)
        for seed in range(8)
    ]
    results = evaluate_column(
        spark, find_notices("text")["matches"], [inject_typos(*case) for case in cases]
    )
    for (notice, n_edits, _), matches in zip(cases, results, strict=True):
        edit_distances = [
            match.edits for match in matches if match.phrase == notice.phrase
        ]
        assert edit_distances == ([n_edits] if n_edits <= notice.max_edits else [])


def test_different_license_name_or_version_is_not_fuzzy_matched(spark):
    texts = [
        "under the MPL license",
        "Apache License, Version 1.1",
        "under the site license",
        "CC BY-ND",
    ]
    assert evaluate_column(spark, find_notices("text")["matches"]["label"], texts) == [
        [],
        [],
        [],
        ["cc-by-nd"],
    ]
