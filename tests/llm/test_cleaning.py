"""Deduplication and classifiers on small rows made up for the tests, against SQL and brute force."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import queries
from pricelake.llm.components import connected_components
from pricelake.llm.duplicates import MODULI, combine, fingerprints, mark_exact_duplicates
from pricelake.llm.flat import find_words
from pricelake.llm.language import train_language_model, with_language
from pricelake.llm.lines import drop_frequent_lines
from pricelake.llm.near_duplicates import mark_near_duplicates
from pricelake.llm.quality import train_quality_scorer, training_texts, with_quality
from tests.conftest import assert_frames_match, data_dir

SQL = os.path.join(os.path.dirname(queries.__file__), "sql")
SCHEMA = "doc_id long, text string, kept string, n_lines string"


def rows(*texts):
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["frequent_lines_removed", "exact_duplicates"])
def test_matches_sql(spark, name, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir(scale)}/documents.parquet'")
    expected = con.sql(open(os.path.join(SQL, f"{name}.sql")).read()).df()
    assert_frames_match(getattr(queries, name)(spark, data_dir(scale)).toPandas(), expected)


def test_frequent_lines(spark):
    df = spark.createDataFrame([*rows(" Menu\na\nMENU\t\nb", "menu\n\nc", "x\nmenu", None, "", "a\n"), (0, " Menu\na\nMENU\t\nb", "", ""),
                                (None, "menu", "", "")], SCHEMA)
    out = sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in drop_frequent_lines(df, 4).collect())
    assert out == [("0", "a\nb", 4, 2), ("0", "a\nb", 4, 2), ("1", "\nc", 3, 1), ("2", "x", 2, 1), ("3", "", 1, 0),
                   ("4", "", 1, 0), ("5", "a\n", 2, 0), ("None", "", 1, 1)]
    assert drop_frequent_lines(df.limit(0), 4).collect() == []


@pytest.mark.parametrize("moduli", [MODULI, ((3, 2),)])
def test_exact_duplicates_even_if_fingerprints_collide(spark, moduli):
    texts = ["Same", "same", "sane", "came", None, "", "É", "é", "y" * 70_000 + "a", "Y" * 70_000 + "A", "y" * 70_000 + "b"]
    out = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in
           mark_exact_duplicates(spark.createDataFrame(rows(*texts), SCHEMA), moduli=moduli).collect()}
    lower = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    for i, t in enumerate(lower):
        same = [j for j, u in enumerate(lower) if u == t]
        assert out[i] == (max(same), len(same), i == max(same))


def test_fingerprints_compose():
    data = np.random.default_rng(0).integers(0, 256, 300_000).astype(np.uint8)
    for modulus, base in MODULI:
        whole, = fingerprints(data, np.array([300_000]), modulus, base)
        left, right = fingerprints(data, np.array([123_457, 176_543]), modulus, base).tolist()
        assert whole == combine(left, right, 176_543, modulus, base)


def test_components_of_long_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 100), (5, 100)]
    out = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 10 for i in range(10, 41)}, **{i: 5 for i in (5, *range(100, 160))}}


def test_near_duplicates(spark):
    pick = random.Random(3)
    base = [f"w{pick.randrange(10**6)}" for _ in range(200)]
    near, far = base.copy(), base.copy()
    near[50] = near[120] = "changed"
    for k in range(0, 200, 8):
        far[k] = "other"
    texts = [" ".join(base), " ".join(near).upper(), " ".join(far), " ".join(base[:160] + far[:40]), "one two", "ONE  two\n",
             "one two three", None, "", " \n", " ".join(pick.choice("ab") for _ in range(50))]
    sets = [{tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    expected = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    expected[i] = min(expected[i], expected[j])
    df = spark.createDataFrame([*rows(*texts), (None, "one two", "", "")], SCHEMA)
    out = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in mark_near_duplicates(df).collect()}
    assert out.pop(None)[2]
    assert out == {i: (len(sets[i]), expected[i], expected[i] == i) for i in range(len(texts))}


def test_pairs_among_thousands_that_share_a_passage(spark):
    passage = " ".join(f"common{k}" for k in range(74))
    texts = [" ".join([passage, *(f"pair{i // 2}of{k}" for k in range(5)), *(f"own{i}of{k}" for k in range(12))])
             for i in range(3000)]
    out = mark_near_duplicates(spark.createDataFrame(rows(*texts), SCHEMA)).collect()
    assert [r.doc_id for r in out if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_half_alike_pairs_are_found_if_asked_for(spark):
    texts = [" ".join([*(f"pair{i // 2}of{k}" for k in range(68)), *(f"own{i}of{k}" for k in range(32))]) for i in range(400)]
    out = mark_near_duplicates(spark.createDataFrame(rows(*texts), SCHEMA), percent=50).collect()
    assert [r.doc_id for r in out if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_languages_of_unseen_texts(spark):
    words = {"xx": ["lorem", "ipsum", "dolor", "sit"], "yy": ["größe", "über", "straße", "öde"]}
    texts = [(" ".join(random.Random(i).choices(words[c], k=6)), c) for i in range(40) for c in words]
    model = train_language_model(spark.createDataFrame([*texts, (None, "xx"), ("zzz", None)], "text string, lang string"))
    df = spark.createDataFrame([(0, "Dolores IPSUM!", 1), (1, "ößen über", 1), (2, None, 1), (3, "12 ...", 1), (4, "", 1),
                                (5, "½ ² ①", 1), (6, "Ⅷ x²", 1), (7, "Ⅷ", 1)], "doc_id long, text string, score int")
    out = {r.doc_id: (r.lang_pred, r.score) for r in with_language(df, model).collect()}
    assert [out[i][0] for i in (0, 1, 2, 3, 4, 5, 7)] == ["xx", "yy", "und", "und", "und", "und", "und"]
    assert out[6][0] != "und" and with_language(df.limit(0), model).count() == 0
    assert all(0 <= s <= 1 for _, s in out.values())


def test_rare_languages_are_learned(spark):
    common = [(f"lorem ipsum dolor {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}", "xx") for i in range(600)]
    rare = [("größe über straße", "yy"), ("öde über", "yy")]
    copies = [("один два три", "zz")] * 300
    df = spark.createDataFrame([*common, *rare, *copies], "text string, lang string")
    model = train_language_model(df, texts_per_language=20)
    assert model.languages == ["xx", "yy", "zz"] and {"größe", "öde"} <= set(model.levels[0])
    assert 5 < len(set(model.levels[0]) - {"lorem", "ipsum", "dolor"}) < 60


def test_language_accuracy_on_held_out_documents(spark):
    out = queries.document_languages(spark, data_dir("sf0.01")).filter("held_out")
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in out.join(truth, "doc_id").collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.98


def test_quality_agrees_with_labels_it_never_saw(spark):
    out = queries.document_quality(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").selectExpr("doc_id", "quality = 1 AS good")
    pairs = [(r.good, r.accepted) for r in out.join(labels, "doc_id").collect()]
    good = [kept for quality, kept in pairs if quality]
    bad = [kept for quality, kept in pairs if not quality]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.15


def test_quality_of_odd_rows(spark):
    df = spark.createDataFrame(rows("A plain sentence of ordinary words.", None, "", " \n", "x" * 100_000), SCHEMA)
    out = with_quality(df, train_quality_scorer(df)).collect()
    assert [r.accepted for r in out[1:4]] == [False] * 3 and all(0 <= r.quality <= 1 for r in out)
    assert with_quality(df.limit(0), train_quality_scorer(df.limit(0))).collect() == []


def test_training_texts_are_found_however_small_their_share(spark):
    df = spark.range(30_000_000).selectExpr("cast(id as string) as text")
    assert 3 <= training_texts(df, 5e-7).count() <= 40  # as of 5,000 among ten billion
    few = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "text string")
    assert sorted((str(r.text), r.copies) for r in training_texts(few, 1.0).collect()) == [("None", 1), ("a", 2), ("b", 1)]


def test_words_end_with_their_text():
    found = find_words(pa.array(["ab", "cd", None, "", " AB  cd ", "abcd"]))
    assert found.counts.tolist() == [1, 1, 0, 0, 2, 1]
    assert found.hashes[:2].tolist() == found.hashes[2:4].tolist() and len(set(found.hashes.tolist())) == 3
