"""Vectorized word splitting for batches of texts, using flat arrays instead of Python strings."""

from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headgate.llm.batches import prefix_sums

SPACE = ord(" ")


def _build_translation_table(word_chars: str) -> bytes:
    """Build a translation table that maps ASCII characters outside `word_chars` to spaces and keeps all other bytes."""
    return bytes(
        byte if byte > 127 or chr(byte) in word_chars else SPACE for byte in range(256)
    )


# Translation tables that define the word characters. All but the first also lowercase A-Z.
NON_SPACE_CASED = _build_translation_table(
    "".join(chr(byte) for byte in range(128) if chr(byte) not in whitespace)
)
NON_SPACE = NON_SPACE_CASED.lower()
ALPHANUMERIC = _build_translation_table(ascii_letters + digits).lower()
LETTERS = _build_translation_table(ascii_letters).lower()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `data` holds each word followed by one space, with word i at `offsets[i]`. Text t contains the words in the range
    `first[t]:first[t + 1]`. `origins[i]` is the byte offset of word i in its source text.
    """

    data: bytes
    offsets: np.ndarray
    first: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words. `texts` must not contain nulls."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        text_starts = prefix_sums(pc.binary_length(terminated).to_numpy())
        raw = np.frombuffer(
            concat_bytes(terminated).translate(translation_table), np.uint8
        )
        in_word = raw != SPACE
        is_boundary = np.diff(in_word, prepend=False)
        starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        first_words = np.searchsorted(starts, text_starts)
        source_offsets = starts - np.repeat(text_starts[:-1], np.diff(first_words))
        return cls(
            raw[in_word | is_boundary].tobytes(),
            prefix_sums(ends - starts + 1),
            first_words,
            source_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    @cached_property
    def char_offsets(self) -> np.ndarray:
        """`offsets` in code points instead of bytes."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        return self.offsets - np.searchsorted(continuations, self.offsets)

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Return the start and end code point offsets of words `start:stop` in their source text."""
        first_word = self.first[self.text_of(start)]

        def get_source_offset(word: int) -> int:
            byte_offset = self.offsets[word] - self.offsets[first_word]
            return (
                self.origins[word]
                - byte_offset
                + self.char_offsets[word]
                - self.char_offsets[first_word]
            )

        last_length = self.char_offsets[stop] - self.char_offsets[stop - 1] - 1
        return int(get_source_offset(start)), int(
            get_source_offset(stop - 1) + last_length
        )

    def to_arrow(self) -> pa.Array:
        """Return all words, with their trailing spaces, as an Arrow array without copying the data."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self.origins), buffers)


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate the bytes of all values in a string or binary array."""
    if not len(values):
        return b""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)
    return data[
        bounds[values.offset] : bounds[values.offset + len(values)]
    ].to_pybytes()


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset in `data` as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts in any script and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
