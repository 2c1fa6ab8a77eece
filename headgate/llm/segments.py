"""Find maximal-scoring segments in a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum significant E-value: the expected number of segments scoring at least as high in clean text of equal length.
MAX_EXPECTED = 0.1


class _Candidate(NamedTuple):
    first: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower `total_before`, or -1. These pointers keep the scan linear.
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background_score: float
) -> list[tuple[int, int, float]]:
    """Return all maximal segments as `(first, end, score)`, in order, using the Ruzzo-Tompa algorithm (1999).

    The sequence has positive `scores` at the ascending `positions` and the negative `background_score` elsewhere.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for index, (position, score) in enumerate(zip(positions, scores, strict=True)):
        first = position
        total_before = total + (
            background_score * (position - positions[index - 1] - 1) if index else 0
        )
        total = total_before + score
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].total_before >= total_before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].total_after >= total:
                break
            merged = stack[lower]
            del stack[lower:]
            first = merged.first
            total_before = merged.total_before
            lower = merged.lower
        stack.append(_Candidate(first, position + 1, total_before, total, lower))
    return [
        (segment.first, segment.end, segment.total_after - segment.total_before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model in which n words of text have about `per_word * n * exp(-decay * x)` maximal segments scoring >= x.

    The maximum score then follows a Gumbel distribution (Karlin and Altschul 1990).
    """

    per_word: float
    decay: float

    @classmethod
    def fit(cls, background_df: DataFrame) -> "ExtremeValueLaw":
        """Fit by maximum likelihood to rows of `n_words` and `scores`, smoothed with one extra segment of score 1."""
        sum_exprs = (
            "sum(n_words)",
            "sum(size(scores))",
            "sum(aggregate(scores, 0D, (sum, x) -> sum + x)::decimal(28, 9))",
        )
        n_words, n_segments, total_score = (
            float(total or 0) + 1
            for total in background_df.selectExpr(*sum_exprs).first()
        )
        return cls(n_segments / n_words, n_segments / total_score)

    def significant(self, segments: Column, n_words: Column) -> Column:
        """Return the segments with a significant `score`, adding each one's E-value as the `expected` field."""

        def add_e_value(segment: Column) -> Column:
            return segment.withField(
                "expected", F.exp(-self._surprise(segment["score"], n_words))
            )

        return F.filter(
            F.transform(segments, add_e_value),
            lambda segment: segment["expected"] <= MAX_EXPECTED,
        )

    def evidence(self, scores: Column, n_words: Column) -> Column:
        """Sum the normalised scores' excess over the significance threshold (Karlin-Altschul sum statistic, 1993)."""
        threshold = -F.log(F.lit(MAX_EXPECTED))
        excess = F.transform(
            scores,
            lambda score: F.greatest(
                self._surprise(score, n_words) - threshold, F.lit(0.0)
            ),
        )
        return F.aggregate(excess, F.lit(0.0), lambda acc, x: acc + x)

    def _surprise(self, score: Column, n_words: Column) -> Column:
        return self.decay * score - F.log(self.per_word * n_words)
