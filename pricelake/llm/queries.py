"""Queries over the stored text tables: each applies one operator to a whole table.

They take ``(spark, data_dir)``; vocabularies lie in the folder that the
environment variable TOKENIZER_DIR names. Long results (texts, token ids) are
returned as digests, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.bpe import decode_ids, encode_texts
from pricelake.llm.duplicates import mark_exact_duplicates
from pricelake.llm.language import train_language_model, with_language
from pricelake.llm.lexical_search import best_documents
from pricelake.llm.lines import drop_frequent_lines
from pricelake.llm.near_duplicates import mark_near_duplicates
from pricelake.llm.packing import pack, token_pieces
from pricelake.llm.periodic import with_periodic_runs, with_strongest_run
from pricelake.llm.quality import train_quality_scorer, with_quality
from pricelake.llm.similar_vectors import mark_similar_vectors
from pricelake.llm.token_counts import with_token_counts
from pricelake.llm.vocabulary import vocabulary_path
from pricelake.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARED_LINE_DOCUMENTS = 10


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overfills one training sequence."""
    docs = read_table(spark, data_dir, "documents")
    counted = with_token_counts(docs, vocabulary_path(BYTE_VOCABULARY), SEQUENCE_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, each closed by the end token, packed into as few full sequences as possible."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, vocabulary_path(BYTE_VOCABULARY), SEQUENCE_TOKENS, END_ID)
    return pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def frequent_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_frequent_lines(docs, min_documents=SHARED_LINE_DOCUMENTS).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are alike in three quarters of their five-word shingles, and which one stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a scorer that learned from the documents alone, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(docs, train_quality_scorer(docs)).select("doc_id", "quality", "accepted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the quarter of them that is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = train_language_model(docs.filter("not held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def periodic_passages(docs: DataFrame) -> DataFrame:
    """For every document: its passages that go round in circles, the strongest of them, and the text without the rounds."""
    found = with_strongest_run(with_periodic_runs(docs.select("doc_id", "text")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label that point almost the same way, and which one stays."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    return mark_similar_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return best_documents(docs.select("doc_id", "text"), items.select("item_id", "text"))
