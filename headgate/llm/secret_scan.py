"""Detect secrets in text with three fixed patterns, plus a token-efficiency test for the random strings they miss.

A tokenizer's vocabulary compresses human-written text to three or more characters per token. It has no merges for
random strings, which average only one or two characters per token. Digests and identifiers can look just as random
without being secrets, so they are detected first and excluded.
"""

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from headgate.llm.batches import map_texts
from headgate.llm.vocabularies import resolve_vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 1.9
PLACEHOLDER = "[REDACTED]"

# Maps each kind to its regex, whose last group captures the secret value, and the minimum length of that value.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "random": (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}
# Kinds detected by regex alone.
FIXED_KINDS = ("assign", "access", "hex")

# The vocabulary's pre-tokenization regex, applied before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches UUIDs, hex strings of MD5, SHA-1 or SHA-2 length, and subresource integrity values.
_KNOWN_DIGEST_PATTERN = re.compile(
    r"(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-[a-z0-9+/]+=*)(?![a-z0-9])"
)
# Matches a prefix that labels the following value as a digest or embedded data.
_DIGEST_LABEL_PATTERN = re.compile(
    r"""(?i)(?:(?:md5|sha-?\d+|checksum|digest|etag)["']? *[:=]? *["']?|;base64,)\Z"""
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_INNER_DIGITS_PATTERN = re.compile(r"[A-Za-z][0-9]++(?=[A-Za-z])")
# Maximum length of a word within an identifier.
_MAX_WORD_LENGTH = 31

Span = tuple[str, int, int, int]
_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, value_start: long>"


def find_secrets(
    text: Column | str,
    *,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> Column:
    """Return an array of `(kind, start, end, value_start)` spans, sorted by start and then by `PATTERNS` order.

    Offsets are in code points, and `end` is exclusive. An `assign` span starts at its keyword, before the value. Spans
    of the same kind never overlap, and a `random` span is dropped if a span of another kind covers it. Null or empty
    text yields no spans.
    """
    scanner = _SecretScanner(
        resolve_vocabulary_path(vocabulary).read_bytes(), max_chars_per_token
    )
    return map_texts(text, f"array<{_SPAN_SCHEMA}>", lambda: scanner.scan)


def redact_secrets(
    text: Column | str,
    *,
    placeholder: str = PLACEHOLDER,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> Column:
    """Replace each secret value with `placeholder`, merging overlapping values. Nulls are preserved."""
    scanner = _SecretScanner(
        resolve_vocabulary_path(vocabulary).read_bytes(), max_chars_per_token
    )

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = enumerate(scanner.scan(texts))
        redacted = [
            _redact_spans(texts[row].as_py(), spans, placeholder) if spans else None
            for row, spans in spans_by_row
        ]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return F.when(F.isnotnull(text), map_texts(text, "string", lambda: redact))


def is_digest_or_identifier(candidate: str, prefix: str = "") -> bool:
    """Return whether a string is labelled as a digest, or consists of known digests, numbers and identifier words."""
    if _DIGEST_LABEL_PATTERN.search(prefix):
        return True
    remainder = _KNOWN_DIGEST_PATTERN.sub("", candidate)
    word_lengths = [
        len(part)
        for part in _IDENTIFIER_PART_PATTERN.findall(remainder)
        if part.isalpha()
    ]
    is_word_like = (
        sum(word_lengths) >= 3.5 * len(word_lengths)
        and max(word_lengths, default=0) <= _MAX_WORD_LENGTH
    )
    return is_word_like and len(_INNER_DIGITS_PATTERN.findall(remainder)) <= 1


class _SecretScanner:
    def __init__(self, rank_file: bytes, max_chars_per_token: float):
        self._rank_file = rank_file
        self._max_chars_per_token = max_chars_per_token

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, _) in PATTERNS.items():
            # Prefilter with Arrow's regex engine, which skips the many non-matching texts far faster than Python's.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                text = texts[row].as_py()
                spans = _find_matches(kind, text)
                spans_by_row[row] += list(
                    spans
                    if kind in FIXED_KINDS
                    else self._random(text, spans, spans_by_row[row])
                )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _random(
        self, text: str, candidates: Iterator[Span], fixed_spans: list[Span]
    ) -> Iterator[Span]:
        covered = bytearray(len(text))
        for _, start, end, _ in fixed_spans:
            covered[start:end] = b"\1" * (end - start)
        for span in candidates:
            _, start, end, _ = span
            if all(covered[start:end]) or is_digest_or_identifier(
                text[start:end], text[max(0, start - 20) : start]
            ):
                continue
            # BPE merging is superlinear in the input length, so encode very long candidates in chunks.
            chunks = (
                text[offset : min(offset + 1024, end)]
                for offset in range(start, end, 1024)
            )
            num_tokens = sum(
                len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
            )
            if end - start <= self._max_chars_per_token * num_tokens:
                yield span

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _find_matches(kind: str, text: str) -> Iterator[Span]:
    pattern, min_length = PATTERNS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        if len(match[1]) >= min_length:
            yield kind, match.start(), match.end(), match.start(1)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
