"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from tokenizers import Tokenizer

from headgate.llm.vocabularies import resolve_vocabulary_path

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )
    shingles = [
        words[i : i + shingle_words]
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(
    fingerprints: Iterable[int], max_distance: int = 4
) -> dict[int, frozenset[int]]:
    """Map each unsigned fingerprint to its connected component, linking pairs within Hamming distance `max_distance`."""
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    components = {}
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            is_neighbour = np.bitwise_count(unvisited ^ member) <= max_distance
            component.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        components |= dict.fromkeys(map(int, component), frozenset(map(int, component)))
    return components


def benchmark_windows(
    items: Iterable[tuple], window_size: int = 10
) -> dict[tuple[str, ...], set]:
    windows: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            windows.setdefault(tuple(words[start : start + window_size]), set()).add(
                item_id
            )
    return windows


def benchmark_hits(
    text: str | None, windows: dict[tuple[str, ...], set]
) -> tuple[int, set[int], list[str]]:
    """Return the word count, the matched word positions and the IDs of the matching benchmark items."""
    words, matched_positions, item_ids = alphanumeric_words(text), set(), set()
    for length in {len(window) for window in windows}:
        for start in range(len(words) - length + 1):
            if matched_ids := windows.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return (
        len(words),
        matched_positions,
        sorted(str(item_id) for item_id in item_ids if item_id is not None),
    )


def fixed_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def phrase_positions(text: str | None, phrase: str) -> list[int]:
    words = alphanumeric_words(text)
    phrase_words = phrase.split()
    return [
        start
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]


def exact_nearest_neighbours(
    vectors: dict[int, Sequence[float]], query_ids: Iterable[int], k: int
) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()), float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        ranked_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ]
        neighbours[query_id] = [
            (int(ids[i]), float(scores[i])) for i in ranked_indices[:k]
        ]
    return neighbours


def maximal_segments(
    scores: Sequence[float], offset: int = 0
) -> list[tuple[int, int, float]]:
    """Find the maximum-sum positive segment, preferring the shortest on ties, then recurse on both sides of it."""
    segments = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(len(scores))
        for j in range(i + 1, len(scores) + 1)
    ]
    score, _, start, end = max(segments, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left = maximal_segments(scores[:start], offset)
    right = maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, score), *right]


def token_ids(texts, vocabulary_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def id_bytes(ids):
    return np.array(ids, "<u4").tobytes()
