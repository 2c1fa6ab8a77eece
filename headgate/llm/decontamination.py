"""Detect benchmark contamination in training documents using suffix arrays of the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches it for every
suffix of every benchmark item. Documents are never shuffled. Instead, the benchmark is shipped to the tasks in
size-limited parts, each of which requires one pass over the documents.

A word is a run of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. A window is `window`
consecutive words of an item, or the entire item if it is shorter. Null and empty texts have no words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headgate.llm.batches import as_text, map_texts, concat_ranges
from headgate.llm.sharding import assign_shards
from headgate.llm.suffix_array import (
    Matches,
    suffix_lengths,
    search,
    build_suffix_array,
)
from headgate.llm.words import ALPHANUMERIC, Words
from headgate.operators.frames import union_all
from headgate.operators.keys import skew_safe_join
from headgate.storage.scratch import materialize

WINDOW_WORDS = 10
PART_BYTES = 16 << 20

_OVERLAP_SCHEMA = (
    "n_words long, spans array<struct<first_word: long, end_word: long>>, items array<string>,"
    " longest struct<words: long, first_word: long, item_id: string, item_word: long>"
)


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Compute each document's overlap with a benchmark table of `item_id` and `text`. Word offsets are zero-based.

    doc_id, n_words
    spans, n_hit   the `(first_word, end_word)` spans covered by matching windows, and their total word count
    items          the ids of items with a matching window, as distinct, sorted strings
    longest        the longest exact match containing a window: its length (`words`), document offset (`first_word`),
                   `item_id` and `item_word`. Ties resolve to the earliest, then the smallest item id. Null if none.

    Duplicate documents are preserved. Items that share an id count as one. Items with a null id contribute to the
    spans but are omitted from `items`.
    """
    # The result depends only on the text, so the text hash disambiguates rows that share an id.
    join_keys = [
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
    ]
    part_dfs = _split_benchmark(benchmark, part_bytes)
    overlap_dfs = (
        documents.select(
            *join_keys, _Items.of(part_df, window).overlap(text_column).alias("overlap")
        ).select("doc_id", "text_hash", "overlap.*")
        for part_df in part_dfs
    )
    merged_df = (
        next(overlap_dfs)
        if len(part_dfs) == 1
        else _merge_overlaps([materialize(df) for df in overlap_dfs])
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    return merged_df.select(
        "doc_id", "n_words", "spans", n_hit.alias("n_hit"), "items", "longest"
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    for part_index, part_df in enumerate(_split_benchmark(benchmark, part_bytes)):
        # Materialize between passes so that a task never holds two benchmark parts in memory.
        documents = materialize(documents) if part_index else documents
        documents = documents.filter(
            _Items.of(part_df, window).overlap(text_column)["longest"].isNull()
        )
    return documents


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark and split it into parts that exceed `part_bytes` by at most about one item."""
    items_df = materialize(
        benchmark.select(
            F.col("item_id").cast("string"), as_text("text").alias("text")
        ).distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_parts = ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / part_bytes)
    if n_parts <= 1:
        return [items_df]
    sharded_df = materialize(
        assign_shards(items_df, F.xxhash64("item_id", "text"), item_bytes, n_parts)
    )
    return [
        sharded_df.filter(F.col("shard") == part_index).select(items_df.columns)
        for part_index in range(n_parts)
    ]


def _merge_overlaps(dfs: list[DataFrame]) -> DataFrame:
    """Merge the overlap results from all benchmark parts. Only rows with a match are aggregated."""
    merge_spans_sql = """aggregate(spans, slice(spans, 1, 1), (fused, span) -> IF(
        span.first_word > element_at(fused, -1).end_word,
        array_append(fused, span),
        array_append(slice(fused, 1, size(fused) - 1), named_struct(
            'first_word', element_at(fused, -1).first_word,
            'end_word', greatest(element_at(fused, -1).end_word, span.end_word)))))"""
    matched_df = (
        union_all(dfs)
        .filter("longest IS NOT NULL")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.expr("sort_array(flatten(collect_set(spans))) AS spans"),
            F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
            F.expr("min_by(longest, struct(-longest.words, longest)) AS longest"),
        )
        .withColumn("spans", F.expr(merge_spans_sql))
    )
    df = skew_safe_join(
        dfs[0].select("doc_id", "text_hash", "n_words"),
        matched_df,
        ["doc_id", "text_hash"],
        "left",
    )
    return df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "items")}
    )


@dataclass(frozen=True)
class _Text:
    """Texts encoded as one array of token ids, each terminated by 0, with their start offsets in `opens`."""

    tokens: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Text":
        """Encode words as token ids. Out-of-vocabulary words never match, so they also map to the terminator 0."""
        token_ids = (
            pc.index_in(words.to_arrow(), vocabulary).fill_null(-1).to_numpy() + 1
        )
        return cls(
            np.insert(token_ids, words.first[1:], 0),
            words.first + np.arange(len(words.first)),
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.opens, positions, "right") - 1
        return text_indices, positions - self.opens[text_indices]


@dataclass(frozen=True)
class _Items:
    """Index of one benchmark part, sorted by item id. `windows` holds the window length at each position, or 0."""

    ids: pa.Array
    vocabulary: pa.Array
    text: _Text
    suffixes: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, part_df: DataFrame, window: int) -> "_Items":
        table = part_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        words = Words.of(table["text"].combine_chunks(), ALPHANUMERIC)
        vocabulary = words.to_arrow().unique()
        text = _Text.of(words, vocabulary)
        window_lengths = np.where(
            suffix_lengths(text.tokens) >= window, window, 0
        ).astype(np.int32)
        window_lengths[text.opens[:-1]] = np.minimum(words.counts, window)
        return cls(
            table["item_id"].combine_chunks(),
            vocabulary,
            text,
            build_suffix_array(text.tokens),
            window_lengths,
        )

    def overlap(self, text_column: str) -> Column:
        # Every shard repeats the searches, so size shards to match the part to keep search cost below sort cost.
        shard_bytes = min(max(4 * len(self.text.tokens), 2 << 20), 16 << 20)
        return map_texts(
            text_column, _OVERLAP_SCHEMA, lambda: self._search_shard, shard_bytes
        )

    def _search_shard(self, texts: pa.Array) -> list[tuple]:
        words = Words.of(texts, ALPHANUMERIC)
        shard = _Text.of(words, self.vocabulary)
        self._blank_short_runs(shard.tokens)
        suffix_array = build_suffix_array(shard.tokens)

        # Per shard position, track the length and benchmark position of the longest match starting with a window.
        match_lengths, item_positions = np.zeros((2, len(shard.tokens)), np.int64)
        items_by_doc: list[set[int]] = [set() for _ in range(len(texts))]
        for matches in search(
            shard.tokens, suffix_array, self.text.tokens, self.suffixes
        ):
            starts, low, high = _distinct_suffix_ranges(
                matches, self.windows[matches.starts]
            )
            positions = suffix_array[concat_ranges(low, high - low)]
            match_lengths[positions], item_positions[positions] = (
                matches.length,
                np.repeat(starts, high - low),
            )
            for suffix_range, matched_items in self._completed_windows(matches):
                for doc_index in set(
                    shard.locate(suffix_array[suffix_range])[0].tolist()
                ):
                    items_by_doc[doc_index] |= matched_items

        rows = [(n_words, [], [], None) for n_words in words.counts.tolist()]
        for doc_index in (
            i for i, matched_items in enumerate(items_by_doc) if matched_items
        ):
            doc_slice = slice(shard.opens[doc_index], shard.opens[doc_index + 1])
            longest_start = int(match_lengths[doc_slice].argmax())
            item_index, item_word = self.text.locate(
                item_positions[doc_slice][longest_start]
            )
            item_ids = (
                self.ids.take(sorted(items_by_doc[doc_index]))
                .drop_null()
                .unique()
                .to_pylist()
            )
            longest = (
                match_lengths[doc_slice][longest_start],
                longest_start,
                self.ids[item_index].as_py(),
                item_word,
            )
            rows[doc_index] = (
                rows[doc_index][0],
                _covered_spans(match_lengths[doc_slice]),
                item_ids,
                longest,
            )
        return rows

    def _blank_short_runs(self, tokens: np.ndarray) -> None:
        """Zero out, in place, in-vocabulary runs too short to contain a window, to avoid sorting their suffixes."""
        min_window = self.windows.min(
            where=self.windows > 0, initial=np.iinfo(np.int32).max
        )
        lengths_with_terminator = np.diff(np.flatnonzero(tokens == 0), prepend=-1)
        tokens[
            np.repeat(lengths_with_terminator <= min_window, lengths_with_terminator)
        ] = 0

    def _completed_windows(self, matches: Matches) -> Iterator[tuple[slice, set[int]]]:
        """Return the suffix array range and item indices of each distinct window of exactly `matches.length` words."""
        is_full = self.windows[matches.starts] == matches.length
        item_indices, _ = self.text.locate(matches.starts[is_full])
        items_by_range: dict[tuple[int, int], set[int]] = {}
        for item, low, high in np.column_stack(
            [item_indices, matches.low[is_full], matches.high[is_full]]
        ).tolist():
            items_by_range.setdefault((low, high), set()).add(item)
        return (
            (slice(*suffix_range), matched_items)
            for suffix_range, matched_items in items_by_range.items()
        )


def _distinct_suffix_ranges(
    matches: Matches, window_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(starts, low, high)` for matches containing a window, keeping the earliest suffix per range."""
    valid_indices = np.flatnonzero(
        (window_lengths > 0) & (window_lengths <= matches.length)
    )
    sorted_indices = valid_indices[np.argsort(matches.starts[valid_indices])]
    unique_indices = sorted_indices[
        np.unique(matches.low[sorted_indices], return_index=True)[1]
    ]
    return (
        matches.starts[unique_indices],
        matches.low[unique_indices],
        matches.high[unique_indices],
    )


def _covered_spans(match_lengths: np.ndarray) -> list[tuple[int, int]]:
    """Merge the matches starting at each position into spans. Assumes no match covers the last position."""
    positions = np.arange(len(match_lengths))
    is_covered = np.maximum.accumulate(positions + match_lengths) > positions
    return list(
        map(
            tuple,
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).tolist(),
        )
    )
