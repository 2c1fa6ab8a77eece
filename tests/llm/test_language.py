import zlib

import numpy as np
import pytest

from headgate.llm.language import LanguageFilters
from headgate.llm.queries import language_id
from tests.llm.corpus import (
    evaluate_column,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
)

# Syllables for ten synthetic languages, enough to need a bitmask wider than one byte.
SYLLABLES = {
    f"l{consonant}": " ".join(consonant + vowel for vowel in "aeiou")
    for consonant in "bdfgklmn"
} | {
    "greek": "κα λο μι νυ πε",
    "kana": "か ろ み ぬ ぺ",
}


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    mislabelled_rows = [
        (lang, generate_text(0, 100, SYLLABLES["ld"])) for lang in SYLLABLES
    ]
    return LanguageFilters.fit(
        make_labelled_df(
            spark,
            [
                *rows,
                *mislabelled_rows,
                (None, "no label"),
                ("lb", None),
                ("digits", "123"),
            ],
        )
    )


def test_identifies_held_out_sample_documents(spark, sample_source):
    true_labels = dict(read_parquet_rows(sample_source, "documents", "doc_id", "lang"))
    rows = language_id(spark, sample_source).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_identifies_short_unseen_texts_despite_label_noise(spark, filters):
    predictions = evaluate_column(
        spark,
        filters.identify("text"),
        [generate_text(99, 4, syllables).upper() for syllables in SYLLABLES.values()],
    )
    assert [prediction.language for prediction in predictions] == list(SYLLABLES)


def test_prediction_uses_full_text(spark, filters):
    mixed_text = (
        generate_text(1, 20_000, SYLLABLES["lb"])
        + " "
        + generate_text(2, 30_000, SYLLABLES["lk"])
    )
    (prediction,) = evaluate_column(spark, filters.identify("text"), [mixed_text])
    assert prediction == ("lk", pytest.approx(0.6, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = evaluate_column(
        spark,
        filters.identify("text"),
        [text for _, text in make_edge_case_documents()] + ["😀 ٣"],
    )
    assert [
        i for i, prediction in enumerate(predictions) if prediction == ("und", 0)
    ] == [0, 1, 2, 4, len(predictions) - 1]
    assert {prediction.language for prediction in predictions} <= {"und", *SYLLABLES}


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(spark):
    diverse_syllables = " ".join("cfhjpqrstvwxyz")
    rows = [
        ("rich", generate_text(0, 3000, diverse_syllables)),
        ("lb", generate_text(0, 30, SYLLABLES["lb"])),
    ]
    small_filters = LanguageFilters.fit(
        make_labelled_df(spark, rows), sections=(2039, 2029, 2027)
    )
    assert (
        small_filters.languages[0] == "rich"
        and small_filters.false_positive_rates()[0] > 0.8
    )
    assert (
        evaluate_column(
            spark,
            small_filters.identify("text"),
            [generate_text(5, 400, SYLLABLES["lb"])],
        )[0].language
        == "lb"
    )


def test_empty_training_set_predicts_undetermined(spark):
    assert evaluate_column(
        spark,
        LanguageFilters.fit(make_labelled_df(spark, [])).identify("text"),
        ["words"],
    ) == [("und", 0)]
