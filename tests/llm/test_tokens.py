"""Encoding, counting and packing, against the tokenizers library and small hand-made rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm.bpe import BytePairCodec, decode_ids, encode_texts
from pricelake.llm.packing import best_fit, pack, sequence_plan, token_pieces
from pricelake.llm.token_counts import with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")
ODD_TEXTS = ["", "a  b", " a   b \n\n c  ", "don't we'll I'M 12 a1b2 !! ...", "<|endoftext|>",
             "a  <|endoftext|> b<|endoftext|>c", "a" * 5000, "aaaa aaa", "日本語 テスト 🎉🎉 é",
             "\t\ttab\n", "x \n y", "end ", "end  ", "\x1c a \x1f b", "\x85 a  　b", "word " * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture
def texts(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (97, None, None), (None, "no id", "x"), (3, ODD_TEXTS[3], "kept")],
                                 "doc_id long, text string, ids string")


def test_encodes_and_decodes_as_the_library(spark, texts, library):
    encoded = encode_texts(texts, VOCABULARY)
    assert encoded.columns == ["doc_id", "ids"]
    expected = sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids) for r in texts.collect())
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == expected
    decoded = decode_ids(encoded, VOCABULARY)
    assert sorted((str(r.doc_id), r.text) for r in decoded.collect()) == sorted(
        (str(r.doc_id), r.text or "") for r in texts.collect())


def test_memory_is_emptied_without_changing_results(library):
    codec = BytePairCodec(open(VOCABULARY).read())
    codec.memory.limit = 3
    for text in ODD_TEXTS:
        assert codec.memory.token_ids([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_as_the_library(spark, texts, name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        import sentencepiece
        size = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)
        size = lambda t: tokenizer.encode(t, add_special_tokens=False).ids
    rows = with_token_counts(texts, path, 5).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    for r in rows:
        n = len(size(r.text or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 5)


def test_pieces_and_places(spark, texts, library):
    capacity, end = 64, 2
    pieces = token_pieces(texts.filter("doc_id is null or doc_id <> 3"), VOCABULARY, capacity, end, keep_ids=True)
    rows = pack(pieces, capacity, ["doc_id", "piece"]).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for doc in texts.filter("doc_id is null or doc_id <> 3").collect():
        own = sorted(by_doc[doc.doc_id], key=lambda r: r.piece)
        ids = library.encode(doc.text or "", add_special_tokens=False).ids + [end]
        assert [x for r in own for x in r.ids] == ids
        assert all(r.length == capacity for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    assert len(filled) <= -(-sum(r.length for r in rows) // capacity) + 2


def test_packs_an_empty_table(spark, texts):
    assert pack(token_pieces(texts.limit(0), VOCABULARY, 64, 2), 64, ["doc_id"]).collect() == []


@pytest.mark.parametrize("seed, n", [(0, 1), (1, 50), (2, 5_000), (3, 200_000)])
def test_plan_holds_every_piece_and_is_near_the_bound(seed, n):
    lengths = np.random.default_rng(seed).integers(1, 257, n)
    counts = np.bincount(lengths, minlength=257)
    plan = sequence_plan(counts)
    held = Counter()
    for config, times in plan.items():
        assert sum(config) <= 256
        for x in config:
            held[x] += times
    assert [held[x] for x in range(257)] == counts.tolist()
    plain = sum(best_fit({int(x): int(counts[x]) for x in np.flatnonzero(counts)}, 256).values())
    assert sum(plan.values()) <= 1.001 * plain + 1
