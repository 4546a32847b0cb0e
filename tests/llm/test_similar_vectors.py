"""Links between vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from pricelake.llm import similar_vectors
from pricelake.llm.similar_vectors import mark_similar_vectors, nearest_points

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain_links(rows, min_cosine):
    """vec_id -> (links, smallest vec_id reachable), comparing all pairs of vectors."""
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, *_ in rows}
    label = {i: name for i, _, name, *_ in rows}
    links = {i: {j for j in units if i != j and label[i] == label[j] and units[i] @ units[j] >= min_cosine} for i in units}
    out = {}
    for i in units:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen))
    return out


def made_vectors(groups, spread, seed=1):
    pick = np.random.default_rng(seed)
    rows = []
    for size in groups:
        middle = pick.normal(size=32)
        for _ in range(size):
            rows.append((len(rows), (middle + pick.normal(size=32) * spread).astype(np.float32).tolist(), int(len(rows) % 7 == 0), ""))
    return rows


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE", 16)
    monkeypatch.setattr(similar_vectors, "PAIRS", 100)
    rows = made_vectors([1] * 200 + [2] * 60 + [5] * 20 + [90], 0.08)
    rows += [(len(rows) + i, rows[-1][1], 0, "") for i in range(40)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in mark_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain_links(rows, 0.98)
    assert sum(n for n, _ in expected.values()) > 5000
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in expected.values())
    assert sum(found[i] == expected[i] for i in expected) >= 0.98 * len(expected)


def test_odd_vectors_link_with_nothing(spark):
    good, inf = [1.0, 2.0, 3.0], float("inf")
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [1.0, inf, 3.0], [float("nan"), 1.0, 1.0], [1.0, 2.0]]
    rows = [(i, v, 1, "own") for i, v in enumerate(odd * 2)]
    rows += [(20, good, None, ""), (21, good, None, ""), (22, good, 2, ""), (23, good, 1, ""), (24, [2.0, 4.0, 6.0], 1, ""), (None, good, 1, "")]
    found = {r.vec_id: tuple(r)[2:] for r in mark_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, r in found.items() if r[0]} == {6, 13, 23, 24}  # 6 and 13 are equal vectors of two numbers
    assert found[24] == (1, 23, False) and found[23] == (1, 23, True) and found[None] == (0, None, True)
    assert mark_similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_points_are_points_of_the_lattice():
    x = np.random.default_rng(2).normal(0, 3, (2000, 8))
    points, distances = nearest_points(x)
    assert np.allclose(((points / 2 - x[:, None]) ** 2).sum(axis=2), distances)
    assert (points % 2 == points[:, :, :1] % 2).all()  # all whole or all halves
    assert (points.sum(axis=2) % 4 == 0).all()
    assert distances.min(axis=1).max() <= 1  # no place is further than one from the lattice
