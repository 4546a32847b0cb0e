"""Passages that go round in circles: runs of words that repeat with a period.

A run is a stretch in which every word equals the one a period later, as far as that
holds on both sides. Whoever looks at positions a fixed step apart, for every period,
meets each run at least once; how far it reaches from there is asked of an index of
longest common extensions. The steps grow with the period, so all periods together
take few looks per word.

The index sorts a sample of the suffixes only. The positions in the sample form a
difference cover: for any two positions, the same few words further on both lie in the
sample. So two positions are compared word by word until then, and the rest is the
least common prefix between two places in the sorted sample, read from a sparse table.

Many texts are searched together, each closed by a mark of its own, which ends
every extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.byte_words import Codes, word_slices
from pricelake.llm.pieces import blocks

#: Every residue modulo 31 is a difference of two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
MODULUS = 31
#: Positions looked at together.
LOOKS = 1 << 19
RUN_TYPE = "struct<runs array<struct<start bigint, length bigint, period bigint>>, collapsed string>"


def _cover_shifts() -> np.ndarray:
    """For two residues, how many words further both positions lie in the cover."""
    ahead = np.arange(MODULUS)
    covered = np.isin((np.arange(MODULUS)[:, None] + ahead) % MODULUS, COVER)
    return (covered[:, None, :] & covered[None, :, :]).argmax(axis=2)


_SHIFTS = _cover_shifts()


def equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, direction: int = 1) -> np.ndarray:
    """How many words are equal from the positions ``a`` and ``b`` on, up to ``limit``, by comparing them one by one."""
    count = np.zeros(len(a), np.int64)
    going = np.flatnonzero(limit > 0)
    while len(going):
        step = direction * count[going]
        going = going[words[a[going] + step] == words[b[going] + step]]
        count[going] += 1
        going = going[count[going] < limit[going]]
    return count


class CommonExtensions:
    """Longest common extensions of positions of a sequence whose last word occurs nowhere else in it."""

    def __init__(self, words: np.ndarray):
        self.words = words
        n = len(words)
        per_residue = [np.arange(r, n, MODULUS) for r in COVER]
        self.position = np.concatenate(per_residue)
        self.offset = np.zeros(MODULUS, np.int64)
        self.offset[COVER] = np.cumsum([0] + [len(p) for p in per_residue[:-1]])
        self.rank, levels = self._sorted_sample()
        self.lows = self._sparse_table(self._neighbour_prefixes(levels))

    def _sorted_sample(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Places of the sampled suffixes in sorted order, and their places by the first 31, 62, 124 ... words."""
        padded = np.concatenate([self.words + 1, np.zeros(MODULUS + 1, np.int64)])
        m = len(self.position)
        keys = [padded[self.position + k] << 32 | (padded[self.position + k + 1] if k + 1 < MODULUS else 0)
                for k in range(0, MODULUS, 2)]
        levels, width = [], 1
        while True:
            order = np.lexsort(keys[::-1])
            new = np.zeros(m, bool)
            for key in keys:
                new[1:] |= key[order[1:]] != key[order[:-1]]
            rank = np.empty(m, np.int64)
            rank[order] = np.cumsum(new)
            levels.append(rank)
            if not m or rank.max() == m - 1:
                return rank, levels
            follows = self.position + MODULUS * width < len(self.words)
            keys = [rank, np.where(follows, rank[np.minimum(np.arange(m) + width, m - 1)] + 1, 0)]
            width *= 2

    def _neighbour_prefixes(self, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of each sampled suffix and the next one in sorted order."""
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][a] == levels[k][b]
            a[same] += 1 << k
            b[same] += 1 << k
        a, b = self.position[a], self.position[b]
        return a - self.position[order[:-1]] + equal_words(self.words, a, b, np.full(len(a), MODULUS))

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table, width = [values.astype(np.int32)], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from the different positions ``a`` and ``b`` on."""
        shift = _SHIFTS[a % MODULUS, b % MODULUS]
        count = equal_words(self.words, a, b, shift)
        far = np.flatnonzero(count == shift)
        place = [self.rank[self.offset[p % MODULUS] + p // MODULUS] for p in (a[far] + shift[far], b[far] + shift[far])]
        low, high = np.minimum(*place), np.maximum(*place)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            count[far[at]] += np.minimum(self.lows[k][low[at]], self.lows[k][high[at] - (1 << k)])
        return count


def _looks(n: int, longest: int, min_length: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to look at, so that every run is met."""
    periods = np.arange(1, longest // repeats + 1) if longest >= min_length else np.zeros(0, np.int64)
    # A run holds at least so many positions whose word comes again a period later.
    step = np.maximum(min_length, repeats * periods) - periods
    counts = np.maximum(-(-(n - periods) // step), 0)
    ends = np.cumsum(counts)
    first = 0
    while first < len(periods):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + LOOKS, side="right")))
        size = counts[first:last]
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        yield nth * np.repeat(step[first:last], size), np.repeat(periods[first:last], size)
        first = last


def _closed(words: np.ndarray, counts: np.ndarray, marks: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words with a mark of its own before each text and after the last, and where each text starts."""
    starts = np.cumsum(counts) - counts + np.arange(1, len(counts) + 1)
    out = np.empty(len(words) + len(counts) + 1, np.int64)
    inside = np.ones(len(out), bool)
    at = np.append(starts - 1, len(out) - 1)
    inside[at] = False
    out[inside], out[at] = words, marks + np.arange(len(at))
    return out, starts


def find_runs(words: np.ndarray, counts: np.ndarray, min_length: int, repeats: int) -> tuple[np.ndarray, ...]:
    """All runs of at least ``min_length`` words and ``repeats`` periods: text number, start, length and smallest period.

    ``words`` holds the numbers of all texts' words end to end, ``counts`` how many each text has.
    The runs come by text, then start, then period.
    """
    none = (np.zeros(0, np.int64),) * 4
    if not len(words):
        return none
    marks = int(words.max()) + 1
    line, starts = _closed(words, counts, marks)
    at, period = [], []
    for i, p in _looks(len(line), int(counts.max()), min_length, repeats):
        same = np.flatnonzero(line[i] == line[i + p])
        i, p = i[same], p[same]
        # Of a run, at least half the words that must repeat lie on one side.
        half = (np.maximum(min_length, repeats * p) - p) // 2
        half = np.minimum(half, 8)
        near = (equal_words(line, i, i + p, half) == half) | (equal_words(line, i - 1, i + p - 1, half, -1) == half)
        at.append(i[near])
        period.append(p[near])
    at, period = np.concatenate(at or [none[0]]), np.concatenate(period or [none[0]])
    if not len(at):
        return none

    # Only texts in which something repeats are indexed.
    text = np.searchsorted(starts, at, side="right") - 1
    chosen = np.unique(text)
    kept = np.repeat(np.isin(np.arange(len(counts)), chosen), counts)
    line, new_starts = _closed(words[kept], counts[chosen], marks)
    at = at - starts[text] + new_starts[np.searchsorted(chosen, text)]
    backwards = np.where(line >= marks, line + len(chosen) + 1, line)[::-1]
    extension = CommonExtensions(np.concatenate([line, backwards]))
    before = extension(2 * len(line) - at, 2 * len(line) - at - period)
    start, length = at - before, before + extension(at, at + period) + period

    run = length >= np.maximum(min_length, repeats * period)
    start, length, period = start[run], length[run], period[run]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch is also met with multiples of its period.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    text = np.searchsorted(new_starts, start, side="right") - 1
    order = np.lexsort((period, start, text))
    return chosen[text[order]], (start - new_starts[text])[order], length[order], period[order]


def _searched(texts: pa.Array, min_length: int, repeats: int) -> pa.StructArray:
    codes = Codes()
    parts, counts = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for words in word_slices(text or b""):
            parts.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
            counts[k] += len(words)
    words = np.concatenate(parts)
    text, start, length, period = find_runs(words, counts, min_length, repeats)

    first = np.cumsum(counts) - counts
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, first[text] + start + period, 1)
    np.add.at(edges, first[text] + start + length, -1)
    stays = np.cumsum(edges)[:-1] == 0
    names = list(codes)
    collapsed = [b" ".join(map(names.__getitem__, words[a:a + n][stays[a:a + n]].tolist())) for a, n in zip(first, counts)]
    found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_periodic_runs(df: DataFrame, text: str = "text", min_length: int = 24, repeats: int = 3) -> DataFrame:
    """``df`` with the periodic ``runs`` of the whole ``text`` and the text ``collapsed`` to one period of each.

    A run is at least ``min_length`` words and ``repeats`` of its smallest periods long; no neighbouring word continues it.
    ``runs`` lists (start, length, period) in words, by start, then period. ``collapsed`` holds the words that lie in no
    run after its first period, joined by one space. Words end at ASCII white space and are compared exactly.

    NULL texts and texts without words have no runs and collapse to an empty text. Repeated rows give equal results, an
    empty table an empty one. Existing columns of the new names are replaced. A text is searched in one task, in about a
    few hundred bytes of memory per word if all of it repeats.
    """
    @F.arrow_udf(RUN_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_searched(texts[a:b], min_length, repeats) for a, b in blocks(texts)]
            yield pa.concat_arrays(parts or [_searched(texts, min_length, repeats)])

    rest = [c for c in df.columns if c not in ("runs", "collapsed")]
    return df.withColumn("_found", search(F.col(text))).select(*rest, "_found.*")


def with_strongest_run(df: DataFrame) -> DataFrame:
    """``df`` with ``strongest``, the run of ``runs`` with most periods; the earliest, then shortest-period one of several.

    Lengths and periods are compared as exact fractions. Without runs it is NULL.
    """
    def stronger(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    nothing = F.lit(None).cast("struct<start bigint, length bigint, period bigint>")
    return df.withColumn("strongest", F.aggregate("runs", nothing, stronger))
