"""Ranked search against a score worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pricelake.llm import lexical_search
from pricelake.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    counts = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    sizes = {i: c.total() for i, c in counts.items()}
    n_docs, n_terms = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    out = []
    for item, text in items:
        scores = Counter()
        for term in set(TERM.findall((text or "").translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            for i, c in counts.items():
                if c[term]:
                    m = 10 + 90 * sizes[i] * n_docs // n_terms
                    scores[i] += weight * (10 ** 9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes, cells", [(1 << 22, 1 << 20), (300, 64)])
def test_search_is_that_of_a_plain_one(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    pick = random.Random(1)
    words = ["Été", "ÉTÉ", "x1", "X1", "über-all", "a_b", "n b", "中文", "it's", *"abcdefghijklmnop"]
    text = lambda n: "".join(pick.choice(words) + pick.choice(" \n.") for _ in range(n))
    docs = [(i, text(pick.randrange(60))) for i in range(200)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, text(5000))]
    items = [(i, text(pick.randrange(1, 12))) for i in range(30)] + [(90, None), (91, ""), (92, "nowhere"), (93, "x1 X1 x1")]
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items * 2, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 5)


def test_empty_tables_and_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "alpha beta"), (1, "alpha")], "doc_id long, text string")
    items = spark.createDataFrame([("first", "alpha", 5)], "item_id string, text string, score int")
    assert [r[:3] for r in best_documents(docs, items).collect()] == [("first", 1, 1)]
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert best_documents(docs, items.limit(0)).count() == 0
