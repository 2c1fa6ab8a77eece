"""Detect toxic passages as maximal-scoring segments and estimate the probability that a text is toxic.

1. Score words and their stems by the log-odds of toxic versus clean text under a Dirichlet prior. Terms strongly
   associated with toxic text become markers; all others share a slightly negative background score.
2. Find all maximal segments of a text in one linear scan (Ruzzo and Tompa 1999).
3. In clean text of n words, segments scoring at least x occur about K n exp(-lambda x) times (Karlin and Altschul
   1990). This gives each segment an E-value; significant segments are summed into the text's evidence score.
4. Convert the evidence score to a probability with a logistic curve.

K, lambda and the logistic curve are fitted on out-of-fold scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.llm.batches import (
    as_text,
    map_texts,
    concat_ranges,
    iter_slices,
    sum_by_key,
)
from headgate.llm.sampling import bounded_sample
from headgate.llm.segments import ExtremeValueLaw, find_maximal_segments
from headgate.llm.words import ALPHANUMERIC, Words, normalize_texts, sliding_uint64
from headgate.storage.scratch import materialize

THRESHOLD = 0.7
MAX_LABELLED = 200_000
NUM_FOLDS = 5
STEM_LENGTH = 5
# Dirichlet prior pseudocount per term, split between the classes in proportion to their amount of text.
PRIOR_TEXTS = 1.0
# Minimum log-odds for a marker, and minimum log-likelihood ratio against equal frequency in both classes.
MIN_LOG_ODDS = 3.0
MIN_LIKELIHOOD_RATIO = 7.0
# Minimum share of toxic term counts for a marker. Its inverse bounds the number of marker words and of marker stems.
MIN_TOXIC_SHARE = 1e-6

_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class Markers:
    """Log-odds of the marker terms and a background score for other words. Words end in a space; stems do not."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def segments(
        self, texts: pa.Array
    ) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """Return each text's word count and maximal segments as `(start, end, score)`, with code point offsets."""
        words = Words.of(normalize_texts(texts), ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        scores = np.maximum(
            self._of(encoded.dictionary), self._of(_extract_stems(encoded.dictionary))
        )[encoded.indices.to_numpy()]
        marker_positions = np.flatnonzero(scores)
        results = [(count, []) for count in words.counts.tolist()]
        rows, row_starts = np.unique(words.text_of(marker_positions), return_index=True)
        for row, positions in zip(
            rows.tolist(), np.split(marker_positions, row_starts[1:]), strict=False
        ):
            for start, end, score in find_maximal_segments(
                positions.tolist(), scores[positions].tolist(), self.background
            ):
                results[row][1].append((*words.span(start, end), score))
        return results

    def _of(self, terms: pa.Array) -> np.ndarray:
        return np.append(self.log_odds, 0.0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class ToxicityModel:
    markers: Markers
    law: ExtremeValueLaw
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        max_labelled: int = MAX_LABELLED,
    ) -> "ToxicityModel":
        """Fit the model on documents labelled 0 or 1 in `labels`, sampling at most `max_labelled` ids by hash.

        Null ids and other labels are ignored, and an id with both labels is treated as toxic. Exact and near
        duplicates are removed so that their rare words are not mistaken for markers. If there are no toxic examples,
        every text gets the same low probability.
        """
        valid_labels = labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")
        )
        valid_labels = (
            valid_labels.filter("id IS NOT NULL AND toxic IN (0, 1)")
            .groupBy("id")
            .agg(F.max("toxic").alias("toxic"))
        )
        texts = documents.select(
            F.col(id_column).alias("id"), as_text(text_column).alias("text")
        )
        examples = _deduplicate_by_minhash(
            texts.join(
                F.broadcast(bounded_sample(valid_labels, "id", max_labelled)), "id"
            )
        )

        *by_fold, markers = _learn_markers(examples)
        scored = examples.mapInArrow(
            partial(_score_by_fold, by_fold),
            "toxic int, n_words long, scores array<double>",
        )
        scored = materialize(scored)
        distribution = ExtremeValueLaw.fit(scored.filter("toxic = 0"))
        evidence = F.round(
            F.log1p(distribution.evidence(F.col("scores"), F.col("n_words"))), 2
        )
        return cls(
            markers,
            distribution,
            *_fit_logistic_curve(
                scored.groupBy(evidence).agg(F.count("*"), F.sum("toxic")).collect()
            ),
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the text's toxicity `probability` and its significant `passages`.

        Each passage has `start` and `end` code point offsets, a `score`, and the `expected` number of such segments in
        clean text of the same length. Null and empty texts have no passages and get the baseline probability.
        """
        markers = self.markers

        def build_assessment(segmented: Column) -> Column:
            evidence = self.law.evidence(
                segmented["segments"]["score"], segmented["n_words"]
            )
            probability = 1 / (
                1 + F.exp(-self.intercept - self.slope * F.log1p(evidence))
            )
            passages = self.law.significant(segmented["segments"], segmented["n_words"])
            return F.struct(
                probability.alias("probability"), passages.alias("passages")
            )

        # Spark does not allow Python UDFs inside a lambda, so bind the UDF result to a lambda variable.
        return F.transform(
            F.array(map_texts(text, _SEGMENTS_SCHEMA, lambda: markers.segments)),
            build_assessment,
        )[0]


def remove_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the rows whose toxicity probability is below `threshold`, preserving all columns."""
    return documents.filter(model.assess(text_column)["probability"] < threshold)


def _extract_stems(words: pa.Array) -> pa.Array:
    """Return the first `STEM_LENGTH` characters of each word, or null if the word is no longer than that."""
    stems = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)
    return pc.if_else(pc.greater(pc.utf8_length(words), STEM_LENGTH), stems, None)


def _deduplicate_by_minhash(labelled: DataFrame) -> DataFrame:
    """Return `(toxic, fold, text)` for texts that share no MinHash value with an earlier text of the same class."""
    signature = map_texts("text", "array<long>", lambda: _compute_minhashes)
    rows = materialize(
        labelled.select("id", "toxic", "text", signature.alias("sketch"))
    )
    rows = rows.withColumn(
        "place",
        F.struct("id", F.xxhash64("_metadata.file_path"), "_metadata.row_index"),
    )
    first_per_hash = rows.select(
        "toxic", "place", F.size("sketch").alias("hashes"), F.posexplode("sketch")
    )
    first_per_hash = first_per_hash.groupBy("toxic", "hashes", "pos", "col").agg(
        F.min("place").alias("place")
    )
    retained_keys = (
        first_per_hash.groupBy("place", "hashes").count().filter("count = hashes")
    )
    # Keep at most one row per labelled id to bound the broadcast size.
    retained_keys = materialize(
        retained_keys.groupBy("place.id")
        .agg(F.min("place").alias("place"))
        .select("place")
    )
    fold = F.pmod(F.xxhash64("id"), NUM_FOLDS).alias("fold")
    return rows.join(F.broadcast(retained_keys), "place", "left_semi").select(
        "toxic", fold, "text"
    )


def _compute_minhashes(texts: pa.Array) -> list[list[int]]:
    """Compute four MinHash values per text over 16-byte shingles starting at each word. Short texts are padded."""
    words = Words.of(pc.binary_join_element_wise(texts, "0" * 16, " "), ALPHANUMERIC)
    shingle_counts = np.maximum(words.counts - 1, 1)
    starts = words.offsets[concat_ranges(words.first[:-1], shingle_counts)]
    windows = sliding_uint64(words.data)
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=(4, 2, 1), dtype=np.uint64) * 2
        + 1
    )
    hashes = (
        windows[starts] * multipliers[:, 0] >> 7 ^ windows[starts + 8]
    ) * multipliers[:, 1]
    return np.minimum.reduceat(
        hashes.view(np.int64), np.cumsum(shingle_counts) - shingle_counts, axis=1
    ).T.tolist()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute toxic and clean document frequencies per fold and word. Each word counts once per text.

    A stem's count is the sum of its words' counts. Counting a stem once per text would give many inflections the
    same weight as a single incidental one.
    """

    def iter_partial_counts() -> Iterator[pa.Table]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], 4 << 20)
        ):
            words = Words.of(normalize_texts(chunk["text"]), ALPHANUMERIC)
            encoded = words.to_arrow().dictionary_encode()
            pairs = pa.table(
                {
                    "row": np.repeat(np.arange(len(chunk)), words.counts),
                    "code": encoded.indices,
                }
            )
            row, code = (
                pairs.group_by(["row", "code"], use_threads=False).aggregate([]).columns
            )
            occurrences = pa.table(
                {
                    "code": code,
                    "fold": chunk["fold"].take(row),
                    "toxic": chunk["toxic"].take(row),
                }
            )
            sums = occurrences.group_by(["code", "fold"], use_threads=False).aggregate(
                [("toxic", "sum"), ([], "count_all")]
            )
            columns = [
                sums["fold"],
                sums["toxic_sum"],
                pc.subtract(sums["count_all"], sums["toxic_sum"]),
            ]
            full_words = encoded.dictionary.take(sums["code"])
            for terms in full_words, _extract_stems(full_words):
                yield pa.table(
                    [terms, *columns], ["term", "fold", "toxic", "clean"]
                ).drop_null()

    return sum_by_key(iter_partial_counts(), ["term", "fold"])


def _learn_markers(examples: DataFrame) -> list[Markers]:
    """Learn one set of markers per held-out fold, followed by a final set from all folds."""
    counts = examples.mapInArrow(
        _count_terms, "term string, fold long, toxic long, clean long"
    )
    training_sums = [
        F.sum(F.when(F.col("fold") != fold, F.col(name)).otherwise(0)).alias(
            f"{name}_{fold}"
        )
        for fold in range(NUM_FOLDS + 1)
        for name in ("toxic", "clean")
    ]
    counts = materialize(counts.groupBy("term").agg(*training_sums))
    totals = [
        total or 0
        for total in counts.filter(F.col("term").endswith(" ")).groupBy().sum().first()
    ]

    def compute_marker_stats(fold: int) -> Column:
        toxic = F.col(f"toxic_{fold}")
        clean = F.col(f"clean_{fold}")
        total_toxic = totals[2 * fold] + 1
        prior = total_toxic / (total_toxic + totals[2 * fold + 1] + 1)
        posterior = (toxic + PRIOR_TEXTS * prior) / (toxic + clean + PRIOR_TEXTS)
        log_odds = F.log(posterior / prior) - F.log((1 - posterior) / (1 - prior))
        log_likelihood_ratio = toxic * F.log(posterior / prior) + clean * F.log(
            (1 - posterior) / (1 - prior)
        )
        is_marker = (
            (log_odds >= MIN_LOG_ODDS)
            & (log_likelihood_ratio >= MIN_LIKELIHOOD_RATIO)
            & (toxic >= MIN_TOXIC_SHARE * total_toxic)
        )
        stats = F.struct(
            F.lit(fold).alias("fold"),
            log_odds.alias("log_odds"),
            (toxic / total_toxic).alias("mass"),
        )
        return F.when(is_marker, stats)

    fold_stats = F.array_compact(
        F.array(*map(compute_marker_stats, range(NUM_FOLDS + 1)))
    )
    marker_table = (
        counts.filter(f"toxic_{NUM_FOLDS} > 0")
        .select("term", F.inline(fold_stats))
        .toArrow()
        .sort_by("term")
    )
    return [
        _markers_from_counts(marker_table.filter(pc.field("fold") == fold))
        for fold in range(NUM_FOLDS + 1)
    ]


def _markers_from_counts(table: pa.Table) -> Markers:
    """Build `Markers`, giving other words the remaining toxic probability mass so clean words have mean odds near 1."""
    mass = table.filter(pc.ends_with(table["term"], " "))["mass"].to_numpy().sum()
    return Markers(
        table["term"].combine_chunks(),
        table["log_odds"].to_numpy(),
        log(1 - np.clip(mass, 0.001, 0.5)),
    )


def _score_by_fold(
    by_fold: Sequence[Markers], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, markers in enumerate(by_fold):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            for rows in iter_slices(held_out["text"]):
                n_words, segments_by_text = zip(
                    *markers.segments(held_out["text"][rows]), strict=True
                )
                scores = pa.array(
                    [
                        [score for _, _, score in segments]
                        for segments in segments_by_text
                    ],
                    pa.list_(pa.float64()),
                )
                yield pa.record_batch(
                    {
                        "toxic": held_out["toxic"][rows],
                        "n_words": n_words,
                        "scores": scores,
                    }
                )


def _fit_logistic_curve(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit an intercept and a non-negative slope to `(evidence, text count, toxic count)` bins by Newton's method.

    A small pseudocount for each class at zero evidence and a weak L2 penalty on the slope keep both finite.
    """
    evidence, text_counts, toxic_counts = np.array(
        [*sorted(bins), (0, 1, 0.25)], float
    ).T
    inputs = np.column_stack([np.ones(len(text_counts)), evidence])
    weights = np.zeros(2)
    penalty = np.diag([0, 0.1])
    for _ in range(100):
        probability = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (
            inputs.T * text_counts * probability * (1 - probability)
        ) @ inputs + penalty
        step = np.linalg.solve(
            hessian,
            inputs.T @ (toxic_counts - text_counts * probability) - penalty @ weights,
        )
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
