"""Suffix arrays over word ids. Id 0 is a sentinel that terminates a suffix, and every sequence must end with it."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Pattern suffixes whose first `length` words match, each with its `low:high` range in the suffix array."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_lengths(tokens: np.ndarray) -> np.ndarray:
    """Return the length of the suffix starting at each position."""
    sentinels = np.flatnonzero(tokens == 0)
    return np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(len(tokens))


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Sort the non-empty suffixes by prefix doubling (Manber and Myers 1993) and return their start positions."""
    lengths = suffix_lengths(tokens)
    suffix_array = np.flatnonzero(tokens)
    rank = np.zeros(len(tokens), np.int64)
    tied = np.arange(len(suffix_array))
    keys = tokens[suffix_array].astype(np.int64)
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (lengths[suffixes] >= prefix_length)]
        keys = (
            rank[suffix_array[tied]] * (len(tokens) + 1)
            + rank[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def search(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    pattern: np.ndarray,
    starts: np.ndarray,
) -> Iterator[Matches]:
    """Binary-search for the suffixes of `pattern` at `starts`, extending by one word per step until none match.

    If `starts` is the pattern's own suffix array, suffixes with a common prefix are adjacent and share one search.
    """
    length = 0
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    while len(starts):
        targets = pattern[starts + length]
        is_group_start = (np.diff(low, prepend=-1) != 0) | (
            np.diff(targets, prepend=-1) != 0
        )
        group_low = _lower_bound(
            tokens[length:],
            suffix_array,
            low[is_group_start],
            high[is_group_start],
            targets[is_group_start],
        )
        group_high = _lower_bound(
            tokens[length:],
            suffix_array,
            group_low,
            high[is_group_start],
            targets[is_group_start] + 1,
        )
        low = group_low[np.cumsum(is_group_start) - 1]
        high = group_high[np.cumsum(is_group_start) - 1]
        has_match = (low < high) & (targets != 0)
        length = length + 1
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        if len(starts):
            yield Matches(length, starts, low, high)


def _lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        below_target = tokens[suffix_array[mid]] < targets[active]
        low[active[below_target]], high[active[~below_target]] = (
            mid[below_target] + 1,
            mid[~below_target],
        )
        active = active[low[active] < high[active]]
    return low
