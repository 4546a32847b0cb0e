"""Ranked search the other way round: the documents stream past an index of the queries.

A corpus is far larger than a set of benchmark items, so the items are indexed, not the
documents. The index of a block of items is sent to all tasks. Each document's counts
of the items' terms go through it once, and every task keeps the best documents per
item in a bounded heap. The heaps are merged at the end.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z
is lower-cased. Scores are integers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from pricelake.llm.byte_words import Codes, word_slices
from pricelake.llm.pieces import blocks
from pricelake.llm.storage import stored
from pricelake.operators.ranking import top_k_per_group

#: Items are searched in blocks of about so much text, which bounds the index that is sent to all tasks.
BLOCK_BYTES = 4 << 20
#: Scores (documents times items) worked out together.
CELLS = 1 << 20
#: Percent of a document's length, against the mean, that its score takes into account.
LENGTH_PERCENT = 90

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str | None) -> set[bytes]:
    """The different terms of a short text."""
    return set((text or "").encode().translate(_LETTERS).split())


class _Known(dict):
    """Numbers of the indexed terms; all others are -1."""

    def __missing__(self, term: bytes) -> int:
        return -1


@dataclass
class ItemIndex:
    """For each term, the items that hold it: ``items[first[t]:first[t + 1]]``."""

    terms: dict[bytes, int]
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> ItemIndex:
        codes = Codes()
        pairs = [(codes[term], item) for item, text in enumerate(texts) for term in sorted(terms_of(text))]
        term, item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        return cls(_Known(codes), np.searchsorted(term, np.arange(len(codes) + 1)), item)


def term_counts(text: Column, index: ItemIndex, spark) -> Column:
    """Number of all terms of a whole text, and which indexed ``terms`` it holds how often."""
    shared = spark.sparkContext.broadcast(index.terms)

    @F.arrow_udf("struct<n_terms bigint, terms array<int>, counts array<int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Known(shared.value)
        for texts in batches:
            yield pa.concat_arrays([_counted(texts[a:b], known) for a, b in blocks(texts)] or [_counted(texts, known)])

    return count(text)


def _counted(texts: pa.Array, known: dict[bytes, int]) -> pa.StructArray:
    n_terms = np.zeros(len(texts), np.int64)
    found = [np.zeros(0, np.int64)]
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for words in word_slices((text or b"").translate(_LETTERS)):
            n_terms[row] += len(words)
            codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            found.append(codes[codes >= 0] + row * len(known))
    place, counts = np.unique(np.concatenate(found), return_counts=True)
    ends = pa.array(np.searchsorted(place, np.arange(len(texts) + 1) * len(known)), pa.int32())
    terms = place % max(len(known), 1)
    return pa.StructArray.from_arrays(
        [pa.array(n_terms), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
         pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["n_terms", "terms", "counts"])


class Heaps:
    """The ``size`` best (score, document) pairs of each item; equal scores go to the smaller document."""

    def __init__(self, items: int, size: int):
        self.size = size
        self.least = np.ones(items, np.int64)  # what a score must reach
        self.found = np.zeros((3, 0), np.int64)  # item, score, document

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        self.found = np.concatenate([self.found, [item, scores[row, item], documents[row]]], axis=1)
        if self.found.shape[1] > 2 * self.size * len(self.least):
            self.trim()

    def trim(self) -> None:
        item, score, document = self.found
        order = np.lexsort((document, -score, item))
        first = np.searchsorted(item[order], np.arange(len(self.least) + 1))
        place = np.arange(len(order)) - first[item[order]]
        self.found = self.found[:, order[place < self.size]]
        full = np.diff(first) >= self.size
        self.least[full] = score[order][first[:-1][full] + self.size - 1]


def _search_block(docs: DataFrame, block: list, text: str, key: str, item_type: StructField, k: int) -> DataFrame:
    """The best documents of each of the items (id, text) of one block."""
    spark = docs.sparkSession
    index = ItemIndex.of([t for _, t in block])
    counted = stored(docs.select(F.col(key).cast("bigint").alias("doc_id"), term_counts(F.col(text), index, spark).alias("_c"))
                     .select("doc_id", "_c.*"), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(index.terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
    shared = spark.sparkContext.broadcast((index.first, index.items, weight, [i for i, _ in block]))
    schema = StructType([item_type, StructField("doc_id", LongType()), StructField("score", LongType())])
    arrow_schema = to_arrow_schema(schema)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, items, weight, ids = shared.value
        heaps, step = Heaps(len(ids), k), max(1, CELLS // len(ids))
        for batch in batches:
            for a in range(0, len(batch), step):
                part = batch.slice(a, step)
                length = part["n_terms"].to_numpy()
                row = np.repeat(np.arange(len(part)), np.diff(part["terms"].offsets.to_numpy()))
                term, count = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                relative = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // max(n_terms, 1)
                gain = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * relative[row]))
                holders = first[term + 1] - first[term]
                nth = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
                scores = np.zeros(len(part) * len(ids), np.int64)
                np.add.at(scores, np.repeat(row * len(ids), holders) + items[np.repeat(first[term], holders) + nth],
                          np.repeat(gain, holders))
                heaps.add(scores.reshape(len(part), -1), part["doc_id"].to_numpy())
        heaps.trim()
        item, score, document = heaps.found
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in item], arrow_schema.field(0).type), pa.array(document),
                                          pa.array(score)], schema=arrow_schema)

    return counted.filter("doc_id is not null and size(terms) > 0").mapInArrow(best, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                   item_key: str = "item_id") -> DataFrame:
    """For each item, its ``k`` highest-scoring documents: ``item_key``, ``rank`` from 1, ``doc_id``, ``score`` above 0.

    A document scores, for each different term of the item, the term's rarity times a share that rises with its
    occurrences and falls with the document's length. Equal scores go by ascending ``doc_id``.
    All statistics are taken over all documents and whole texts.

    Items and documents whose text is NULL, empty or without terms find nothing and are not found. Documents without an id
    count in the statistics only. Repeated rows of a document are ranked each; equal rows of ``items`` count once.
    Items are searched in blocks of about ``BLOCK_BYTES`` of text, each in one pass over the documents.
    """
    asked = items.select(item_key, F.col(text).alias("_text")).dropna().distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    n_blocks = max(1, -(-size // BLOCK_BYTES))
    item_type = asked.schema[item_key]
    found = None
    for n in range(n_blocks):
        block = sorted(map(tuple, asked.filter(F.pmod(F.xxhash64(item_key, "_text"), F.lit(n_blocks)) == n).collect()))
        if block:
            part = _search_block(docs, block, text, key, item_type, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = asked.select(item_key, F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))
    return (top_k_per_group(found, [item_key], [F.desc("score"), F.asc("doc_id")], k)
            .select(item_key, F.col("rank").cast("int"), "doc_id", "score"))
