"""A corpus prepared for training, from raw documents to packed sequences.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the
last return documents with the columns they came with, whatever these are called;
an empty table gives an empty one. ``run`` writes each stage's result to the
session's shared folder, and the next one reads it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.language import in_known_language, train_language_model, usual_familiarity
from pricelake.llm.lines import drop_frequent_lines
from pricelake.llm.near_duplicates import mark_near_duplicates
from pricelake.llm.packing import pack, token_pieces
from pricelake.llm.quality import quality_of, train_quality_scorer
from pricelake.llm.storage import stored
from pricelake.llm.vocabulary import vocabulary_path
from pricelake.sources.tables import read_table

#: Below this a text is in no single one of the languages that the corpus is labelled with.
MIN_LANGUAGE_SCORE = 0.4
#: A text whose words are less familiar than this part of what is usual for its language is in another one.
MIN_FAMILIARITY = 0.5
MIN_QUALITY = 0.5
SHARED_LINE_DOCUMENTS = 10
SEQUENCE_TOKENS = 1024
END_ID = 2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages."""
    model = train_language_model(docs)
    return docs.filter(in_known_language(F.col("text"), model, usual_familiarity(docs, model), spark,
                                         MIN_LANGUAGE_SCORE, MIN_FAMILIARITY))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, trained on these documents, accepts."""
    return docs.filter(quality_of(F.col("text"), train_quality_scorer(docs), spark) >= MIN_QUALITY)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars``, if there, is that of the new text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    aside = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    cleaned = drop_frequent_lines(aside, min_documents=SHARED_LINE_DOCUMENTS)
    n_chars = [F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")] if "n_chars" in docs.columns else []
    return cleaned.select("doc_id", "text", *n_chars, *(F.col("_others")[c].alias(c) for c in others)).select(*docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, delivered once, and all documents without an id."""
    named = docs.filter("doc_id is not null")
    kept = mark_near_duplicates(named.select("doc_id", "text")).filter("kept").select("doc_id")
    once = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    pieces = token_pieces(docs.select("doc_id", "text"), vocabulary_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID,
                          keep_ids=True)
    return pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("shared lines", remove_shared_lines),
    ("near duplicates", keep_one_of_alike),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
