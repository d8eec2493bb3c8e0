"""Vectorised word and shingle hashes of one text, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

# Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

# Bytes that belong to words cut at ASCII white space only.
NON_SPACE_BYTES = np.ones(256, bool)
NON_SPACE_BYTES[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a UTF-8 byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of a byte array: a polynomial in the byte position, then scrambled."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    first = np.cumsum(lengths) - lengths
    offset = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = data[offset + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[offset], first))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; a shorter non-empty text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + count]
    return mix(total)


def text_shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Word-shingle hashes of a text, ignoring case, punctuation and white space; empty for null."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    return shingle_hashes(span_hashes(data, *word_spans(data, WORD_BYTES)), size)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by folding their occurrence number into the hash."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, bool)
    if fresh.all():
        return shingles
    position = np.arange(len(ranked))
    number = np.empty(len(ranked), np.uint64)
    number[order] = position - np.maximum.accumulate(np.where(fresh, position, 0))
    return np.where(number > 0, mix(shingles + number * _STEP), shingles)
