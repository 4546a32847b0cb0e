"""Near duplicates among embeddings, found by hashing to the E8 lattice.

Vectors are scaled to length one and projected at random to a few times eight
dimensions. There the points of the E8 lattice, the densest packing of balls, divide
space into cells that are almost round, so near vectors mostly share one. Each vector
visits its own and the nearest neighbouring cells, in several tables with projections of
their own. Vectors that meet are compared by cosine.

A group of near copies can be large. Its links are counted, not listed: a cell's vectors
are dealt into tiles of bounded size, and each tile returns the number of links per vector
and just enough of them to connect what is connected. Two vectors may meet in many
cells; the pair counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.flat import mix
from pricelake.llm.storage import stored

#: Lattice points per cell name. Two leave chance meetings rare among billions of vectors.
LATTICES = 2
TABLES = 6
#: Cells that a vector visits per table, its own included.
VISITS = 5
#: Vectors of a cell that are compared in one piece, on each side.
TILE = 512
#: Pairs compared together.
PAIRS = 1 << 15


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of eight numbers, six near points of E8, doubled to integers, and their squared distances.

    The lattice is all whole points of even sum, and the same moved by a half. In both, the nearest point is the rounded
    one if its sum is even; else the number that was rounded most is rounded the other way. Neighbours round others.
    """
    points, distances = [], []
    nth = np.arange(3)[None, :, None]
    for half in (0.0, 0.5):
        whole = np.rint(x - half)
        error = x - half - whole
        place = np.argsort(np.argsort(-np.abs(error), axis=1), axis=1)[:, None, :]
        odd = (whole.sum(axis=1).astype(np.int64) & 1 == 1)[:, None, None]
        moved = np.where(odd, place == nth, (nth > 0) & ((place == 0) | (place == nth)))
        cost = ((1 - 2 * np.abs(error))[:, None, :] * moved).sum(axis=2)
        points.append(2 * (whole[:, None, :] + moved * np.where(error < 0, -1, 1)[:, None, :] + half))
        distances.append((error ** 2).sum(axis=1)[:, None] + cost)
    return np.concatenate(points, axis=1).astype(np.int64), np.concatenate(distances, axis=1)


@lru_cache(maxsize=8)
def _projections(dimensions: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    pick = np.random.default_rng(dimensions)
    return (pick.normal(0, scale, (TABLES, LATTICES, dimensions, 8)), pick.uniform(0, 2, (TABLES, LATTICES, 8)))


def visited_cells(units: np.ndarray, scale: float) -> np.ndarray:
    """Names of the cells that vectors of length one visit: a row per vector, ``VISITS`` columns per table."""
    matrix, shift = _projections(units.shape[1], scale)
    names = []
    factors = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
    for table in range(TABLES):
        name, distance = np.full((len(units), 1), table + 1, np.uint64), np.zeros((len(units), 1))
        for lattice in range(LATTICES):
            points, away = nearest_points(units @ matrix[table, lattice] + shift[table, lattice])
            hashed = mix((points.astype(np.uint64) * factors).sum(axis=2, dtype=np.uint64))
            name = mix(name[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + hashed[:, None, :]).reshape(len(units), -1)
            distance = (distance[:, :, None] + away[:, None, :]).reshape(len(units), -1)
            near = np.argsort(distance, axis=1, kind="stable")[:, :VISITS]
            name, distance = np.take_along_axis(name, near, 1), np.take_along_axis(distance, near, 1)
        names.append(name)
    return np.concatenate(names, axis=1)


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows in double precision, scaled to length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _cells(scale: float):
    @F.arrow_udf("array<bigint>")
    def visit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            sizes = np.diff(vectors.offsets.to_numpy())
            names = np.zeros((len(vectors), TABLES * VISITS), np.uint64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for part in np.array_split(at, -(-len(at) // 4096)):
                    names[part] = visited_cells(unit_rows(vectors.take(pa.array(part))), scale)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * names.shape[1], pa.int32()),
                                           pa.array(names.reshape(-1).view(np.int64)))

    return visit


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell name that two vectors have in common, for rows of cell names."""
    a, b = a.reshape(len(a), TABLES, VISITS, 1), b.reshape(len(b), TABLES, 1, VISITS)
    return np.where(a == b, a, np.iinfo(np.int64).max).min(axis=(1, 2, 3))


def _connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` things, the smallest one that the links ``a``, ``b`` connect it with."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def _links(rows: pa.Table, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within complete tiles, whose rows follow each other."""
    ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
    tile = np.stack([rows[c].to_numpy() for c in ("group", "cell", "tile_a", "tile_b")])
    cells = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    vectors = rows["vector"].combine_chunks()
    new = np.flatnonzero(np.append(True, (tile[:, 1:] != tile[:, :-1]).any(axis=0)))
    end = np.repeat(np.append(new[1:], len(rows)), np.diff(np.append(new, len(rows))))
    partners = end - np.arange(len(rows)) - 1
    total = np.cumsum(partners)
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, side="right")))
        count = partners[start:stop]
        a = np.repeat(np.arange(start, stop), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        across = (tile[2, a] == tile[3, a]) | (part[a] != part[b])
        a, b = a[across], b[across]
        if len(a):
            low = a[0]
            units = unit_rows(vectors[low:b.max() + 1]) if len(a) else None
            near = np.einsum("ij,ij->i", units[a - low], units[b - low]) >= min_cosine
            a, b = a[near], b[near]
            once = _first_shared(cells[a], cells[b]) == tile[1, a]
            a, b = a[once], b[once]
        if len(a):
            at, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            links = np.zeros(len(at), np.int64)
            np.add.at(links, place, np.concatenate([copies[b], copies[a]]))
            root = _connected(len(at), place[:len(a)], place[len(a):])
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links), pa.array(ids[at[root]])],
                                             ["id", "links", "other"])
        start = stop


def _compare(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            names = [rows[c].to_numpy() for c in ("group", "cell", "tile_a", "tile_b")]
            # The last tile may go on in the next batch.
            open_from = len(rows) - int(np.argmin(np.append(np.logical_and.reduce([n[::-1] == n[-1] for n in names]), False)))
            if open_from:
                yield from _links(rows.slice(0, open_from), min_cosine)
            waiting = rows.slice(open_from)
        if waiting is not None and len(waiting):
            yield from _links(waiting, min_cosine)

    return compare


def mark_similar_vectors(df: DataFrame, min_cosine: float = 0.98, vector: str = "embedding", key: str = "vec_id",
                         label: str = "label") -> DataFrame:
    """For each row: ``n_links``, ``component_id`` and ``kept`` (whether it is the one of its component to stay).

    Rows of the same ``label`` are linked when the cosine of their vectors, in double precision, is at least
    ``min_cosine``; no others are. Of the pairs that are just similar enough, more than 99 % are found, of closer ones
    nearly all. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest ``key`` that
    links reach. Returned with the other columns of ``df``, the vector excepted.

    Rows without key or label, and vectors that are NULL, empty, zero or hold NULL or non-finite numbers, link with
    nothing. Vectors of different lengths don't link. Equal vectors are compared as one. An empty table gives an
    empty result; existing columns of the new names are replaced. ``key`` must be an integer.
    """
    made = ["n_links", "component_id", "kept"]
    rest = [c for c in df.columns if c not in (vector, *made)]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    named = df.select(*rest, F.col(key).cast("bigint").alias("_id"), F.col(label).alias("_label"), F.col(vector).alias("_vector"),
                      F.when(usable, F.struct(F.xxhash64(label, F.size(vector)).alias("group"), F.xxhash64(vector).alias("a"),
                                              F.xxhash64(F.lit(1), vector).alias("b"))).alias("_name"))
    # The nearer vectors must be, the finer the cells.
    scale = 0.2 / max((2 - 2 * min_cosine) ** 0.5, 1e-6)
    classes = stored(named.filter("_name is not null").groupBy("_name")
                     .agg(F.min("_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("_vector").alias("vector"))
                     .withColumn("cells", _cells(scale)("vector")), "vectors")

    visits = classes.select("id", F.col("_name.group").alias("group"), F.explode("cells").alias("cell"))
    shared = visits.groupBy("group", "cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = (visits.join(shared, ["group", "cell"]).withColumn("parts", parts).withColumn("part", own)
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("id", "group", "cell", "part", F.least("part", "with").alias("tile_a"), F.greatest("part", "with").alias("tile_b")))
    tile = ["group", "cell", "tile_a", "tile_b"]
    compared = members.join(classes.select("id", "copies", "vector", "cells"), "id").repartition(*tile).sortWithinPartitions(*tile)
    links = stored(compared.mapInArrow(_compare(min_cosine), "id bigint, links bigint, other bigint"), "links")

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    result = (classes.select("_name", "id", "copies")
              .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
              .select("_name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (named.join(result, "_name", "left")
            .select(*rest, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
