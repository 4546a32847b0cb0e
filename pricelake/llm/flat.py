"""Word hashes of many texts at once, from their UTF-8 bytes in one flat numpy array.

The hash of a word is a polynomial in its bytes modulo 2^64. Running sums over
the whole array give the polynomial of any stretch by one subtraction, so there
is no loop over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_UNBASE = pow(_BASE, -1, 1 << 64)
_SPACES = (9, 10, 11, 12, 13, 32)
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit integers that spreads every bit (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, doubled as longer texts come."""
    global _powers
    while _powers.shape[1] < n:
        size = _powers.shape[1]
        step = np.array([[pow(_BASE, size, 1 << 64)], [pow(_UNBASE, size, 1 << 64)]], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets of their ends, with 0 in front; NULL has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """The words of many texts: their bytes in one array, and where each word starts and ends in it."""

    data: np.ndarray
    text_ends: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Words of all texts end to end, hashed with A-Z lower-cased. Words end at ASCII white space."""
    data, ends = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, ends, none, none, np.zeros(0, np.uint64), np.zeros(len(texts), np.int64))
    inside = ~np.isin(data, _SPACES)
    upper = (data >= 65) & (data <= 90)
    lower = np.where(upper, data + 32, data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]  # a text also ends a word
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers_up_to(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[lower] * up[:len(data)], dtype=np.uint64)])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, ends, start, end, hashes, np.diff(np.searchsorted(start, ends)))


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches between consecutive ``ends`` (the first is where the first one starts)."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return np.diff(total[ends])
