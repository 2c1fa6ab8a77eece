"""Fuzzy matching of license notices in text, tolerating typos and OCR errors.

If a phrase is split into k + 1 seeds, any match with at most k edits contains at least one seed unchanged. An
Aho-Corasick automaton finds the seeds of all notices in a single pass, and the fuzzy matcher runs only on a small
window around each hit. Both operate on lowercase, single-spaced words, so punctuation and line breaks do not count
as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from headgate.llm.batches import map_texts
from headgate.llm.words import ALPHANUMERIC, Words


class Notice(NamedTuple):
    """A license label and a phrase that identifies it, written as lowercase, single-spaced words."""

    label: str
    phrase: str

    @property
    def max_edits(self) -> int:
        return min(len(self.phrase) // 10, 3)


# Common wordings of short license notices.
NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("mit", "spdx license identifier mit"),
    Notice(
        "mit", "permission is hereby granted free of charge to any person obtaining"
    ),
    Notice("apache-2", "apache license version 2"),
    Notice("apache-2", "under the apache 2 0 license"),
    Notice("apache-2", "spdx license identifier apache 2 0"),
    Notice("bsd", "under the bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("isc", "under the isc license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("mpl-2", "mozilla public license v 2"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "licensed under cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0"),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    Notice("all-rights-reserved", "all rights reserved"),
)
# Short license identifiers. Substituting one for another indicates a different license, not a typo.
_LICENSE_NAMES = frozenset(
    "mit bsd isc gpl lgpl agpl mpl epl ofl sil zlib site nc nd sa".split()
)

_MATCH_SCHEMA = (
    "struct<label: string, phrase: string, edits: int, similarity: double,"
    " first_word: long, end_word: long, start: long, end: long>"
)


def find_notices(text: Column | str, notices: Sequence[Notice] = NOTICES) -> Column:
    """Return a struct of `n_words` and `matches`, the notices found in the text, ordered by position.

    Each match has a `label`, `phrase`, `edits`, `similarity` (1 if exact), word span [`first_word`, `end_word`) and
    code point span [`start`, `end`). Words are runs of ASCII letters, digits and non-ASCII characters. Every exact
    match is reported. A fuzzy match is reported only if no better match of the same phrase overlaps it and its
    version number and license name agree with the phrase. Null text has no words.
    """
    return map_texts(
        text,
        f"n_words long, matches array<{_MATCH_SCHEMA}>",
        lambda: _NoticeMatcher(notices).search,
    )


class _NoticeMatch(NamedTuple):
    edits: int
    first_word: int
    end_word: int


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        seed_index = defaultdict(list)
        for notice in notices:
            for start, end in pairwise(
                np.linspace(
                    0, len(notice.phrase), notice.max_edits + 2, dtype=int
                ).tolist()
            ):
                seed_index[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def search(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        words = Words.of(texts, ALPHANUMERIC)
        # Prepend a space so that each word's offset points to the space before it.
        buffer = " " + words.data.decode()
        candidates = {
            (notice, hit_end - end)
            for hit_end, entries in self._seeds.iter(buffer)
            for notice, end in entries
        }
        verified: dict[tuple[int, Notice], set[_NoticeMatch]] = defaultdict(set)
        for notice, start in candidates:
            for row, match in _verify_candidate(notice, start, buffer, words):
                verified[row, notice].add(match)

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, notice), notice_matches in verified.items():
            for edits, first, end in _select_best_matches(notice_matches):
                word_span = first - words.first[row], end - words.first[row]
                matches[row].append(
                    (
                        *notice,
                        edits,
                        1 - edits / len(notice.phrase),
                        *word_span,
                        *words.span(first, end),
                    )
                )
        sorted_matches = [
            sorted(row_matches, key=lambda match: (match[4], match))
            for row_matches in matches
        ]
        return list(zip(words.counts.tolist(), sorted_matches, strict=True))


def _verify_candidate(
    notice: Notice, start: int, buffer: str, words: Words
) -> Iterator[tuple[int, _NoticeMatch]]:
    """Yield the row and the match with the fewest edits for each text that overlaps the window around `start`."""
    low = max(start - notice.max_edits, 0)
    high = start + len(notice.phrase) + notice.max_edits + 2
    first, end = np.searchsorted(words.char_offsets, [low, high]).tolist()
    for row in set(words.text_of(np.arange(first, end - 1)).tolist()):
        left, right = words.char_offsets[
            [max(first, words.first[row]), min(end - 1, words.first[row + 1])]
        ].tolist()
        if right - left <= len(notice.phrase) - notice.max_edits:
            continue
        for edits in range(notice.max_edits + 1):
            if match := regex.search(
                f" (?:{notice.phrase}){{e<={edits}}} ", buffer[left : right + 1]
            ):
                if _is_same_license(match[0], notice.phrase):
                    bounds = np.searchsorted(
                        words.char_offsets,
                        [left + match.start(), left + match.end() - 1],
                    )
                    yield row, _NoticeMatch(edits, *bounds.tolist())
                break


def _is_same_license(matched_text: str, phrase: str) -> bool:
    """Check that the edits preserve the version numbers and neither drop the license name nor swap it for another."""
    missing = set(phrase.split()) - set(matched_text.split())
    extra = set(matched_text.split()) - set(phrase.split())
    name_dropped = missing & _LICENSE_NAMES and all(word.isdigit() for word in extra)
    version_preserved = set(regex.findall("[0-9]+", phrase)) <= set(
        regex.findall("[0-9]+", matched_text)
    )
    return version_preserved and not name_dropped and not extra & _LICENSE_NAMES


def _select_best_matches(matches: set[_NoticeMatch]) -> Iterator[_NoticeMatch]:
    covered_words: set[int] = set()
    for match in sorted(matches):
        if not match.edits or covered_words.isdisjoint(
            range(match.first_word, match.end_word)
        ):
            covered_words.update(range(match.first_word, match.end_word))
            yield match
