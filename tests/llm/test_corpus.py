"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.llm import language
from pricelake.llm.language import familiarity_by_language, train_language_model, usual_familiarity, with_language
from pricelake.llm.pieces import PieceMemory
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"


def test_documents_without_an_id_stay(spark):
    text = "a few words that two documents have in common"
    df = spark.createDataFrame([(1, text), (2, text), (None, "no id but a text"), (None, None)], SCHEMA)
    out = corpus_pipeline.keep_one_of_alike(spark, df, "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in out) == [("1", text), ("None", "None"), ("None", "no id but a text")]


def test_documents_delivered_twice_stay_once(spark):
    df = spark.createDataFrame([(1, "delivered twice"), (1, "delivered twice"), (2, "delivered once")], SCHEMA)
    out = corpus_pipeline.keep_one_of_alike(spark, df, "").collect()
    assert sorted(map(tuple, out)) == [(1, "delivered twice"), (2, "delivered once")]


def test_texts_in_other_languages_go(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    pick = random.Random(5)
    others = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
              "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
              "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
              " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(50))]
    made = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(others)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(made), "").select("doc_id").collect()}
    with_letters = {r.doc_id for r in docs.filter(r"text rlike '\\p{L}'").select("doc_id").collect()}
    assert kept == with_letters


CLASHING = ["score", "lang_pred", "familiarity", "usual", "quality", "accepted", "n_lines", "n_dropped", "n_shingles", "kept",
            "component_id"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_the_documents_own_columns_alone(spark, stage):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").drop("n_chars")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    out = stage(spark, docs, "").collect()
    assert out and all(r[c] == f"{c}{r.doc_id}" for r in out for c in CLASHING)
    assert stage(spark, docs.limit(0), "").columns == docs.columns
    assert stage(spark, docs.limit(0), "").count() == 0


def test_each_text_is_predicted_once_by_the_language_stage(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    plan = corpus_pipeline.keep_known_languages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_whole_pipeline_packs_every_kept_document(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    used = found.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.filter("n > 1024 or n <> end").count() == 0
    assert 0 < found.select("doc_id").distinct().count() <= 200


def test_usual_familiarity_is_the_median_of_all_texts(spark):
    # Texts made up for the test: each mixes known words with ever more unknown ones.
    known = spark.createDataFrame([("en", "the small house stands near the river")] * 3, "lang string, text string")
    model = train_language_model(known)
    texts = spark.range(2001).select(F.lit("en").alias("lang"), F.concat(
        F.repeat(F.lit("house "), 2001 - F.col("id").cast("int")), F.repeat(F.lit("qqq "), F.col("id").cast("int"))).alias("text"))
    every = [r.familiarity for r in with_language(texts, model).select("familiarity").collect()]
    assert usual_familiarity(texts, model) == {"en": pytest.approx(float(np.median(every)), abs=1e-9)}


def test_usual_familiarity_predicts_each_text_once(spark):
    # Texts made up for the test; a language whose texts have no letters has no usual familiarity.
    labelled = spark.createDataFrame([("en", "the small house"), ("en", "12 34"), ("xx", "56 78")], "lang string, text string")
    model = train_language_model(labelled)
    assert usual_familiarity(labelled, model) == {"en": 1.0}
    plan = familiarity_by_language(labelled, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_a_worker_remembers_a_bounded_number_of_pieces():
    memory = PieceMemory(lambda pieces: (np.zeros(len(pieces), np.int32), np.ones(len(pieces), np.int64)))
    for start in range(0, 600_000, 50_000):
        assert memory.token_counts([" ".join(map(str, range(start, start + 50_000)))]).tolist() == [50_000]
        assert len(memory.code) <= 250_000


def test_a_worker_remembers_a_bounded_number_of_words():
    table = language.LanguageModel("small", ["en"], [{"house": (-1.0,)}, *({} for _ in range(language.LONGEST_GRAM))]).table()
    memory = language._Memory(table)
    for start in range(0, 250_000, 25_000):
        names, _, familiar = memory.predict([" ".join(f"house {n}" for n in range(start, start + 25_000)), "12 34"])
        assert (names, familiar.tolist()) == (["en", "und"], [1.0, 0.0])
        assert len(memory.code) <= 130_000
