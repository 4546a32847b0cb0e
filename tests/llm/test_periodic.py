"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pricelake.llm.periodic import CommonExtensions, find_runs, with_periodic_runs, with_strongest_run


def plain_runs(words, min_length, repeats):
    """(start, length, period) of every run, by start, then period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(min_length, repeats * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_texts(pick, n):
    texts = []
    for _ in range(n):
        text = []
        while pick.random() < 0.8:
            unit = [pick.randrange(pick.choice([2, 3, 50])) for _ in range(pick.randrange(1, 40))]
            whole = unit * pick.choice([1, 1, 2, 4, 9]) + unit[:pick.randrange(len(unit))]
            text += whole
        texts.append(text)
    return texts


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("min_length, repeats", [(24, 3), (4, 2)])
def test_runs_are_those_of_a_plain_search(seed, min_length, repeats):
    texts = made_texts(random.Random(seed), 40)
    words = np.array([w for t in texts for w in t], np.int64)
    found = find_runs(words, np.array([len(t) for t in texts]), min_length, repeats)
    got = [[] for _ in texts]
    for text, *run in zip(*(column.tolist() for column in found)):
        got[text].append(tuple(run))
    assert got == [plain_runs(t, min_length, repeats) for t in texts]


def test_common_extensions():
    pick = random.Random(3)
    words = np.array([pick.choice([0, 0, 0, 1]) for _ in range(700)] * 3 + [9])
    a, b = np.array([pick.sample(range(len(words)), 2) for _ in range(3000)]).T
    expected = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        expected.append(n)
    assert CommonExtensions(words)(a, b).tolist() == expected


def test_texts(spark):
    loop = "one two\tthree\n" * 12
    rows = [(1, "before " + loop + "after", "x"), (2, "One one " * 12, "x"), (3, None, None), (4, "", "x"), (5, " \n ", "x"),
            (6, "a" * 100, "x"), (1, "before " + loop + "after", "x"), (7, "é " * 30 + "b " * 90, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = with_strongest_run(with_periodic_runs(df)).orderBy("doc_id").collect()
    plain = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.strongest and tuple(r.strongest)) for r in found]
    first = (1, [(1, 36, 3)], "before one two three after", (1, 36, 3))
    assert plain == [first, first, (2, [(0, 24, 2)], "One one", (0, 24, 2)), (3, [], "", None), (4, [], "", None), (5, [], "", None),
                     (6, [], "a" * 100, None), (7, [(0, 30, 1), (30, 90, 1)], "é b", (30, 90, 1))]
    assert with_periodic_runs(df.limit(0)).count() == 0


def test_of_equally_strong_runs_the_earliest_is_named(spark):
    text = "a b " * 15 + "c " * 15 + "d e " * 15
    df = spark.createDataFrame([(text,)], "text string")
    assert tuple(with_strongest_run(with_periodic_runs(df, min_length=10)).first().strongest) == (0, 30, 2)
