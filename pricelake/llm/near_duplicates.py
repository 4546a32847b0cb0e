"""Near duplicates by chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Documents with equal
sets are one to begin with. Every tree sends each set down a path of nodes named
by its minwise tokens, so similar sets tend to stay together. A node is done
when its sets belong to one component; it is compared exhaustively when few
of them lie outside its main component; otherwise it branches by further tokens.
A set goes on by several tokens at once, so many that a similar pair is expected to
stay together by more than one of them. Its chance to meet then hardly falls with
depth, and the number of trees follows from the share of pairs to be found. Pairs are
screened by short sketches, and links are confirmed on the full sets.

A sketch has two parts. The first holds, for each of 1024 slots, whether an odd
number of shingles fall into it. Two sets differ in at least as many shingles as
these bits differ, so this screen drops no pair that is similar enough, and tells
texts of up to some 1500 words apart almost exactly. The second part, four bits of
each minwise token, screens longer texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.flat import find_words, mix
from pricelake.llm.pieces import blocks
from pricelake.llm.storage import stored
from pricelake.llm.worker_memory import memory_of

SHINGLE_WORDS = 5
#: Minwise tokens per set. Each tree starts at its own token, and each node goes on by others of its own choice.
TOKENS = 64
#: Expected share of the pairs just similar enough that meet in a compared node, if all of them lie at the greatest depth.
RECALL = 0.99999
#: A node is compared exhaustively when at most this many of its sets lie outside its main component.
LEAF_SIZE = 512
MAX_DEPTH = 10
PARITY_BITS = 1024
#: Links to confirm are sent to all tasks up to this many (two integers each), else they are shuffled.
BROADCAST_PAIRS = 1_000_000
#: Pairs are dropped that differ in more bits of their tokens than expected of similar ones by so many deviations.
DEVIATIONS = 5.5

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(101, TOKENS + 101, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and how many each text has."""
    found = find_words(texts)
    words, counts = found.hashes, found.counts
    ends = np.cumsum(counts)
    joined = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * np.uint64(0x100000001B3) + words[k:k + len(joined)]
    joined = mix(joined)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= SHINGLE_WORDS:
            own = np.sort(joined[end - n:end - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:  # the whole sequence is one shingle, unlike any of five words
            value = np.array([n], np.uint64)
            for word in words[end - n:end]:
                value = mix(value * np.uint64(0x100000001B3) + word)
            sets.append(value)
        else:
            sets.append(words[:0])
    return np.concatenate([words[:0], *sets]), np.fromiter(map(len, sets), np.int64, len(sets))


def signatures(text: Column) -> Column:
    """Size and 128-bit name of a text's shingle set, its minwise tokens, and its sketch."""

    @F.arrow_udf("struct<n_shingles bigint, name array<bigint>, tokens array<int>, sketch array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory_of("shingles")
        for texts in batches:
            parts = [_signatures(texts[a:b]) for a, b in blocks(texts)] or [_signatures(texts)]
            yield pa.concat_arrays(parts)

    return sign(text)


def _signatures(texts: pa.Array) -> pa.StructArray:
    shingles, counts = shingle_sets(texts)
    full = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[full]
    least = np.zeros((len(texts), TOKENS), np.uint64)
    name = np.zeros((len(texts), 2), np.uint64)
    if len(full):
        for k in range(TOKENS):
            least[full, k] = np.minimum.reduceat((shingles ^ _SEEDS[k]) * _FACTORS[k], starts)
        name[full, 0] = np.add.reduceat(shingles, starts)
        name[full, 1] = np.add.reduceat(mix(shingles), starts)
    least = mix(least)
    nibbles = (least >> np.uint64(60)).reshape(len(texts), 4, 16)
    tokens = np.bitwise_or.reduce(nibbles << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)
    slot = np.repeat(np.arange(len(texts)) * PARITY_BITS, counts) + (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(slot, minlength=len(texts) * PARITY_BITS) & 1).astype(np.uint8)
    sketch = np.concatenate([np.packbits(odd).view(np.uint64).reshape(len(texts), -1), tokens], axis=1)

    def rows(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
        width = values.shape[1]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()),
                                        pa.array(values.reshape(-1), kind))

    return pa.StructArray.from_arrays(
        [pa.array(counts), rows(name.view(np.int64), pa.int64()),
         rows((least & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), pa.int32()),
         rows(sketch.view(np.int64), pa.int64())],
        ["n_shingles", "name", "tokens", "sketch"])


def shingle_column(text: Column) -> Column:
    """The sorted distinct shingle hashes of a text."""

    @F.arrow_udf("array<bigint>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory_of("shingles")
        for texts in batches:
            shingles, counts = shingle_sets(texts)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                           pa.array(shingles.view(np.int64)))

    return of(text)


def _differing_bits(first: int, last: int) -> Column:
    """Bits that differ between ``sketch_a`` and ``sketch_b`` in a range of their integers."""
    return sum((F.bit_count(F.get("sketch_a", k).bitwiseXOR(F.get("sketch_b", k))) for k in range(first, last)), F.lit(0))


def _token_bits() -> Column:
    """Bits that differ between the sketches' second parts."""
    return _differing_bits(PARITY_BITS // 64, PARITY_BITS // 64 + 4)


def differing_token_bits(percent: int) -> tuple[float, float]:
    """Mean and deviation of the bits that differ in the sketches' second parts, if sets have ``percent`` in common.

    It holds four bits of each token. Tokens that differ, differ in two of them on average, with a variance of one.
    """
    other = 1 - percent / 100
    return 2 * other * TOKENS, math.sqrt((5 * other - 4 * other ** 2) * TOKENS)


def _may_be_similar(percent: int) -> Column:
    """Whether sketches and sizes allow two sets to have ``percent`` of their union in common."""
    mean, deviation = differing_token_bits(percent)
    differing = F.greatest(_differing_bits(0, PARITY_BITS // 64), F.abs(F.col("n_a") - F.col("n_b")))
    return (((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
            & (_token_bits() <= mean + DEVIATIONS * deviation))


def _side(sets: DataFrame, side: str) -> DataFrame:
    """What the screen needs of one side of a pair."""
    return sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The stored pairs (``a``, ``b``) of ids whose full shingle sets have at least ``percent`` of their union in common."""
    spread = F.broadcast if pairs.count() <= BROADCAST_PAIRS else lambda df: df
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(texts.join(spread(ids), "id", "left_semi").select("id", shingle_column(F.col("text")).alias("set")), "shingles")
    of_a = sets.withColumnsRenamed({"id": "a", "set": "set_a"}).join(spread(pairs), "a")
    of_b = sets.withColumnsRenamed({"id": "b", "set": "set_b"}).join(spread(pairs), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (of_a.join(of_b, ["a", "b"])
            .filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").distinct())


def tree_plan(percent: int, recall: float) -> tuple[int, int]:
    """How many trees, and by how many tokens at once a node branches, to find ``recall`` of the pairs at any depth."""
    alike = min(percent, 99) / 100
    branches = int(1 / alike) + 1
    meet = 1.0
    for _ in range(MAX_DEPTH - 1):
        meet = 1 - (1 - alike * meet) ** branches
    return math.ceil(math.log(1 - recall) / math.log(1 - alike * meet)), branches


def _next_nodes(branches: int) -> Column:
    """The nodes that a set goes on to from ``node``, which also chooses the tokens."""
    token = [F.get("tokens", F.pmod(F.col("node") + k * (TOKENS // branches), F.lit(TOKENS))) for k in range(branches)]
    return F.explode(F.array(*(F.xxhash64("node", F.lit(k), t) for k, t in enumerate(token))))


def _first_nodes(sets: DataFrame, trees: int) -> DataFrame:
    """Every set's first node in every tree, in place of its tokens."""
    return (sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
            .select(*(c for c in sets.columns if c != "tokens"), F.xxhash64("tree", F.get("tokens", F.pmod("tree", F.lit(TOKENS)))).alias("node")))


def _hub_pairs(classes: DataFrame, trees: int, percent: int) -> DataFrame:
    """At most two candidate links per set, to join large groups early.

    The hubs of a first node are its sets with the smallest and largest ids and hashed ids. A set gets its closest hub,
    most likely similar enough if any is, and the smallest likely one, which many sets have in common.
    """
    members = _first_nodes(classes.select("id", "tokens"), trees)
    hubs = members.groupBy("node").agg(
        F.array(F.min("id"), F.max("id"), F.min_by("id", F.xxhash64("id")), F.max_by("id", F.xxhash64("id"))).alias("hubs"))
    hubs = hubs.filter("hubs[0] < hubs[1]")
    pairs = (members.join(hubs, "node").select(F.col("id").alias("a"), F.explode("hubs").alias("b"))
             .filter("a <> b").distinct())
    return (pairs.join(_side(classes, "a"), "a").join(_side(classes, "b"), "b").filter(_may_be_similar(percent))
            .groupBy("a").agg(F.min(F.struct(_differing_bits(0, PARITY_BITS // 64 + 4), "b")).alias("closest"),
                              F.min(F.struct(_token_bits() > differing_token_bits(percent)[0], "b")).alias("smallest"))
            .select("a", F.explode(F.array_distinct(F.array("closest.b", "smallest.b"))).alias("b")))


def _similar_pairs(classes: DataFrame, groups: DataFrame, trees: int, branches: int, percent: int) -> DataFrame:
    """Candidate links between different components, from all trees."""
    members = _first_nodes(classes.select("id", "tokens").join(groups, "id", "left")
                           .select("id", F.coalesce("component", "id").alias("component"), "tokens"), trees)
    leaves = None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = (members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("total"))
                 .filter("total > main.n")
                 .select("node", F.col("main.component").alias("main"), (F.col("total") - F.col("main.n")).alias("others")))
        members = stored(members.join(sizes, "node"), "nodes")
        small = (members.filter((F.col("others") <= LEAF_SIZE) | F.lit(depth == MAX_DEPTH))
                 .select("id", "node", "component", "main"))
        leaves = small if leaves is None else leaves.unionByName(small)
        members = members.filter(F.col("others") > LEAF_SIZE).drop("main", "others")
        if depth == MAX_DEPTH or members.isEmpty():
            break
        members = (members.join(classes.select("id", "tokens"), "id")
                   .select("id", "component", _next_nodes(branches).alias("node")))
    sets = stored(leaves.join(classes.select("id", "n_shingles", "sketch"), "id"), "leaves")
    names = {"id": "a", "component": "component_a", "n_shingles": "n_a", "sketch": "sketch_a"}
    outside = sets.filter("component <> main").drop("main").withColumnsRenamed(names)
    return (sets.withColumnsRenamed({"id": "b", "n_shingles": "n_b", "sketch": "sketch_b"}).join(outside, "node")
            .filter((F.col("component") != F.col("component_a"))
                    & ((F.col("component") == F.col("main")) | (F.col("b") < F.col("a"))) & _may_be_similar(percent))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def mark_near_duplicates(df: DataFrame, percent: int = 75, text: str = "text", key: str = "doc_id",
                         recall: float = RECALL) -> DataFrame:
    """For each row: ``n_shingles``, ``component_id`` and ``kept`` (whether it is the one to stay).

    Texts are linked when their sets of five-word shingles, A-Z lower-cased, have
    ``percent`` of their union in common; the component is named by the smallest
    ``key`` that links reach. Texts of fewer words are one shingle. Texts without
    words, and NULL, link with nothing. Returned with the other columns of
    ``df``, text excepted; rows repeated with their key stay or go together.
    ``key`` must be an integer; rows without one are kept, each on its own.
    ``recall`` is the expected share of links found among pairs just similar enough.
    """
    trees, branches = tree_plan(percent, recall)
    made = ["n_shingles", "component_id", "kept"]
    rest = [c for c in df.columns if c not in (text, *made)]
    signed = stored(df.select(*rest, F.col(key).cast("bigint").alias("_id"), signatures(F.col(text)).alias("_s"))
                    .select(*rest, "_id", "_s.*"), "signatures")
    classes = stored(signed.filter("n_shingles > 0 and _id is not null").groupBy("name")
                     .agg(F.min("_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "tokens", "sketch"))), "classes")
    texts = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))

    links = stored(_confirmed(stored(_hub_pairs(classes, trees, percent), "pairs"), texts, percent), "links")
    more = stored(_similar_pairs(classes, connected_components(links), trees, branches, percent), "pairs")
    groups = connected_components(links.unionByName(_confirmed(more, texts, percent)))

    named = (classes.select("name", "id").join(groups, "id", "left")
             .select("name", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(named, "name", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id")))
            .select(*rest, "n_shingles", F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
