"""Encode texts as token ids, caching the ids of each distinct word when the tokenizer allows it."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from headgate.llm.batches import map_texts, prefix_sums
from headgate.llm.vocabularies import resolve_vocabulary_path
from headgate.llm.words import NON_SPACE_CASED, SPACE, Words, concat_bytes

TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Maximum number of words in each worker's token id cache, at about 40 bytes per entry.
REMEMBERED_WORDS = 500_000
WORDS_PER_CALL = 512


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_file: str = TOKENIZER
) -> Column:
    """Encode a text as little-endian 32-bit token ids, without adding special tokens. Null is treated as empty.

    If the tokenizer discards whitespace, each distinct word is encoded once and the per-word ids are concatenated.
    """
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(tokenizer_file)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each worker loads a broadcast variable once, so a cache stored in it is reused across that worker's tasks.
    cache = [pa.array([], pa.string()), pa.array([], pa.binary())]
    broadcast = spark.sparkContext.broadcast((tokenizer, _word_ends(tokenizer), cache))
    if _encodes_word_by_word(tokenizer):
        return map_texts(
            text,
            "binary",
            lambda: _WordEncoder(*broadcast.value).encode,
            slice_bytes=4 << 20,
        )
    return map_texts(
        text, "binary", lambda: partial(_encode_full_texts, broadcast.value[0])
    )


class _WordEncoder:
    """Encodes texts word by word. `cache` holds distinct words and their token ids, and is updated in place."""

    def __init__(
        self, tokenizer: Tokenizer, word_ends: np.ndarray | None, cache: list[pa.Array]
    ):
        self._tokenizer = tokenizer
        self._word_ends = word_ends
        self._remembered = cache

    def encode(self, texts: pa.Array) -> pa.Array:
        words = Words.of(
            _separate_punctuation(texts.cast(pa.string())), NON_SPACE_CASED
        )
        encoded = words.to_arrow().dictionary_encode()
        _, offsets, data = (
            self._recall(encoded.dictionary).take(encoded.indices).buffers()
        )
        return _to_binary_array(np.frombuffer(offsets, np.int32)[words.first], data)

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding and caching any misses.

        The hash table is built from the small set of input words and probed with the much larger cache.
        """
        cached_words, cached_ids = self._remembered
        positions = pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        words = [cached_words]
        ids = [cached_ids]
        is_alpha = pc.match_substring_regex(
            distinct_words.take(misses), r"^\pL+ $"
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (misses[is_alpha], self._by_word_ends), (
            misses[~is_alpha],
            self._by_offsets,
        ):
            cache_indices[indices] = sum(map(len, words)) + np.arange(len(indices))
            words.append(distinct_words.take(indices))
            ids += [
                encode(words[-1][i : i + WORDS_PER_CALL])
                for i in range(0, len(indices), WORDS_PER_CALL)
            ]
        all_ids = pa.concat_arrays(ids)
        self._remembered[:] = (
            pa.concat_arrays(words)[:REMEMBERED_WORDS],
            all_ids[:REMEMBERED_WORDS],
        )
        return all_ids.take(cache_indices)

    def _by_word_ends(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words and split the ids at end-of-word tokens, which is faster than `_by_offsets`.

        Every word has at least one such token, so the split is valid when their count equals the word count.
        """
        if self._word_ends is not None:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [concat_bytes(words).decode()], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            ends = np.flatnonzero(self._word_ends[ids]) + 1
            if len(ends) == len(words):
                return _to_binary_array(
                    np.append(0, ends) * ID_TYPE.itemsize, pa.py_buffer(ids)
                )
        return self._by_offsets(words)

    def _by_offsets(self, words: pa.Array) -> pa.Array:
        """Encode space-terminated words in one tokenizer call and split the ids by character offset."""
        encoding = self._tokenizer.encode(
            concat_bytes(words).decode(), add_special_tokens=False
        )
        token_starts = [start for start, _ in encoding.offsets]
        first_tokens = np.searchsorted(
            token_starts, prefix_sums(pc.utf8_length(words).to_numpy())
        )
        return _to_binary_array(
            first_tokens * ID_TYPE.itemsize,
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        )


def _word_ends(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return an end-of-word mask indexed by token id, or None if any byte lacks an end-of-word token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or any(
        byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_word_end


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer drops whitespace and splits off punctuation, using a sample of every boundary type."""
    sample = "It's a  Test,\n12\t3\r\né ! ? end."
    words = _separate_punctuation(pa.array([sample]))[0].as_py().split()
    text_ids, *ids_by_word = (
        tokenizer.encode(part, add_special_tokens=False).ids
        for part in [sample, *words]
    )
    return tokenizer.pre_tokenizer is not None and text_ids == list(chain(*ids_by_word))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a-z, to reduce the number of distinct words."""
    raw = np.frombuffer(concat_bytes(texts), np.uint8)
    offsets = prefix_sums(pc.binary_length(texts).to_numpy())
    positions = np.flatnonzero((raw == ord(".")) | (raw == ord(",")))
    positions = positions[
        (raw[positions - 1] >= ord("a")) & (raw[positions - 1] <= ord("z"))
    ]
    buffers = (offsets + np.searchsorted(positions, offsets)).astype(
        np.int32
    ), np.insert(raw, positions, SPACE)
    return pa.Array.from_buffers(
        pa.string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _to_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )
