"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored slot by slot, one bit per language,
so ANDing an n-gram's slots gives a bitmask of the languages that contain it. To classify a text, count the hits per
language, subtract each filter's expected false positives, and pick the language with the highest corrected count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headgate.llm.batches import (
    as_text,
    count_bits,
    map_texts,
    concat_ranges,
    iter_slices,
    sum_by_key,
)
from headgate.llm.words import LETTERS, Words, normalize_texts, sliding_uint64
from headgate.storage.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 5)
# One filter partition per hash function. An n-gram's slot is its value modulo the partition's prime size.
BLOOM_PARTITION_SIZES = (524_287, 524_269, 524_261)
# Each filter takes 200 kB, so this limits the amount of data sent to tasks.
MAX_LANGUAGES = 1024


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters.

    `languages` is sorted by amount of training text, descending. `sections` holds one (slots, bytes) matrix per
    filter partition, with one bit per language.
    """

    languages: list[str]
    sections: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        min_rate: float = 4e-6,
        min_rate_ratio: float = 0.25,
        sections: tuple[int, ...] = BLOOM_PARTITION_SIZES,
    ) -> "LanguageFilters":
        """Fit on all rows with a non-null language. Rows are not deduplicated, and texts without letters are ignored.

        An n-gram is added to a language's filter if its relative frequency is at least `min_rate`, which bounds the
        number of entries, and at least `min_rate_ratio` times its highest frequency in any language. Without the
        second rule, quotations and mislabelled rows in a large corpus would put every n-gram into every filter.
        """
        labelled = documents.select(
            F.col(language_column).cast("string"), as_text(text_column)
        ).toDF("lang", "text")
        counts = labelled.filter("lang IS NOT NULL").mapInArrow(
            _count_ngrams, "lang string, gram long, count long"
        )
        counts = materialize(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = dict(totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
        if not totals:
            return cls([], [])

        total_map = F.map_from_arrays(
            F.lit(list(totals)), F.lit([float(total) for total in totals.values()])
        )
        frequent = counts.withColumn(
            "rate", F.col("count") / total_map[F.col("lang")]
        ).filter(F.col("rate") >= min_rate)
        typical = frequent.withColumn(
            "best", F.max("rate").over(Window.partitionBy("gram"))
        )
        typical = typical.filter(F.col("rate") >= min_rate_ratio * F.col("best"))
        return cls(list(totals), _build_bit_slices(typical, list(totals), sections))

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratios."""
        indices = range(len(self.languages))
        fill_ratios = [
            [np.mean(section[:, i // 8] >> i % 8 & 1) for i in indices]
            for section in self.sections
        ]
        return np.prod(fill_ratios, axis=0)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `language` and its `score`, its share of the corrected hits from 0 to 1.

        The language is `und`, with score 0, if the text is null or has no letters, or if the model is empty. Ties,
        including texts that match no filter, resolve to the language with the most training text.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
            )
        fp_rates = self.false_positive_rates()

        def classify(texts: pa.Array) -> pa.Array:
            hits = 0
            for ngrams, ngram_counts in _extract_ngrams(texts):
                raw_hits = count_bits(self._containing(ngrams), ngram_counts)[
                    :, : len(fp_rates)
                ]
                hits += raw_hits - np.outer(ngram_counts, fp_rates)
            corrected = np.maximum(hits, 0) / np.maximum(1 - fp_rates, 1e-9)
            score = corrected.max(axis=1) / np.maximum(corrected.sum(axis=1), 1e-9)
            has_letter = pc.match_substring_regex(texts, r"\pL")
            language = pc.if_else(
                has_letter,
                pa.array(self.languages).take(corrected.argmax(axis=1)),
                UNDETERMINED,
            )
            return pa.StructArray.from_arrays(
                [language, pc.if_else(has_letter, score, 0.0)], ["language", "score"]
            )

        return map_texts(
            text, "language string, score double", lambda: classify, slice_bytes=1 << 17
        )

    def _containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages whose filter contains it."""
        masks = 0xFF
        for section in self.sections:
            masks = masks & section.take(ngrams % len(section), axis=0)
        return masks


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the integer-encoded n-grams and their count per text for each order. Words are padded with spaces."""
    words = Words.of(normalize_texts(texts), LETTERS)
    bounds = words.offsets[words.first]
    windows = sliding_uint64(b" " + words.data)
    for order in NGRAM_ORDERS:
        ngram_counts = np.maximum(np.diff(bounds) + 2 - order, 0)
        yield windows[concat_ranges(bounds[:-1], ngram_counts)].view(np.int64) & (
            256**order - 1
        ), ngram_counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in iter_slices(texts, 2 << 20):
                    for ngrams, _ in _extract_ngrams(texts[rows]):
                        values, counts = pc.value_counts(pa.array(ngrams)).flatten()
                        yield pa.table(
                            {
                                "lang": pa.repeat(language, len(values)),
                                "gram": values,
                                "count": counts,
                            }
                        )

    return sum_by_key(iter_partial_counts(), ["lang", "gram"])


def _build_bit_slices(
    ngrams: DataFrame, languages: list[str], sizes: tuple[int, ...]
) -> list[np.ndarray]:
    """Aggregate the bits into 64-bit words in Spark, so the data collected is bounded by the size of the filters."""
    slots = ngrams.select(
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
        F.posexplode(F.array(*[F.col("gram") % size for size in sizes])).alias(
            "section", "slot"
        ),
    )
    words = slots.groupBy(
        "section", F.expr("language DIV 8 AS plane"), F.expr("slot DIV 8 AS word")
    )
    collected = words.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + language % 8)))")
    ).toArrow()
    section, plane, word, bits = (column.to_numpy() for column in collected.columns)
    packed = np.zeros((len(sizes), -(-len(languages) // 8), max(sizes) // 8 + 1), "<i8")
    packed[section, plane, word] = bits
    return [
        planes.view(np.uint8)[:, :size].T.copy()
        for planes, size in zip(packed, sizes, strict=True)
    ]
