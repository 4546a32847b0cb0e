"""Cutting text into pieces that a tokenizer treats independently, and remembering their tokens.

A tokenizer that splits text into words before merging gives a text the tokens
of its pieces, one after the other, as long as every cut lies where two words
meet. A space followed by a visible character always starts a new word, so text
is cut before such spaces. Natural text repeats its pieces, so a worker encodes
each piece once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The characters that byte-level tokenizers' split pattern takes as white space.
SPACE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPACE_RUN = re.compile(f" [{SPACE}]")
#: The public split pattern of byte-level BPE vocabularies.
WORD = regex.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?\\p{{L}}+| ?\\p{{N}}+| ?[^{SPACE}\\p{{L}}\\p{{N}}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

BLOCK_BYTES = 1 << 19
#: Remembered pieces take some 100 MB for each 200,000, in every worker of an executor.
REMEMBERED_PIECES = 200_000


def cut(text: str, special: regex.Pattern | None = None) -> list[str]:
    """Keys of the pieces of ``text``, in order; ``piece_text`` turns a key back into its text.

    A key without a leading space stands for a space and the key. A key with a
    leading space stands for what follows that space. Text in which white space
    comes in runs, where a cut before a space could change the words, is cut
    with the full split pattern instead, after its special strings are set apart.
    """
    if _SPACE_RUN.search(text) is None:
        keys = text.split(" ")
        keys[0] = " " + keys[0]
        return keys
    parts = special.split(text) if special else [text]
    return [" " + word for k, part in enumerate(parts)
            for word in ([part] if k % 2 else WORD.findall(part))]


def piece_text(key: str) -> str:
    return key[1:] if key[:1] == " " else " " + key


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``block_bytes`` of text each; a longer text has a range of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                      dtype=np.int64)
    start = 0
    while start < len(sizes):
        done = int(sizes[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + block_bytes, side="right")))
        yield start, end
        start = end


class PieceMemory:
    """Token ids of the pieces met so far, in one flat array; emptied when it has grown too large.

    ``encode`` takes piece texts and returns (ids of all pieces end to end, ids per piece).
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 special: regex.Pattern | None = None, limit: int = REMEMBERED_PIECES):
        self.encode, self.special, self.limit = encode, special, limit
        self._clear()

    def _clear(self) -> None:
        self.code: dict[str, int] = {}
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, keys: list[str]) -> None:
        ids, count = self.encode([piece_text(k) for k in keys])
        self.code.update(zip(keys, range(len(self.code), len(self.code) + len(keys))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32, copy=False)])

    def look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts end to end, and how many pieces each text has."""
        if len(self.code) > self.limit:
            self._clear()
        keys: list[str] = []
        ends = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                keys += cut(text, self.special)
            ends[i] = len(keys)
        new = list(set(keys).difference(self.code))
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.code.__getitem__, keys), np.int64, len(keys))
        return codes, np.diff(ends, prepend=0)

    def token_counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens per text."""
        codes, pieces = self.look_up(texts)
        return _sums(self.count[codes], pieces)

    def token_ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and tokens per text."""
        codes, pieces = self.look_up(texts)
        return gather(self.ids, self.start[codes], self.count[codes]), _sums(self.count[codes], pieces)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def gather(pool: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The slices ``pool[start:start + count]`` end to end."""
    shift = start - (np.cumsum(count) - count)
    return pool[np.repeat(shift, count) + np.arange(int(count.sum()))]
