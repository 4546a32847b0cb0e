"""Removing lines that many documents share, such as menus, notices and other boilerplate.

Only DataFrame functions: lines are exploded with their positions, reduced to
128-bit hashes, and counted by distinct documents. The positions of the lines to
drop go back to their documents, where the stretches between them are joined.
Text is therefore shuffled once at most; the counting moves hashes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import ASCII_SPACE, hash128, lower_ascii


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space at the ends and ASCII case don't count."""
    return F.btrim(line, F.lit(ASCII_SPACE))


def drop_frequent_lines(df: DataFrame, min_documents: int, min_length: int = 1, text: str = "text",
                        key: str = "doc_id") -> DataFrame:
    """``df`` with the lines of ``text`` removed whose key occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (before) and ``n_dropped``. Lines end at ``\\n``; NULL and
    empty texts are one empty line and become empty. Keys shorter than
    ``min_length`` code points always stay. A document is a distinct pair of
    ``key`` and text, so a repeated row counts once, and each row is returned.
    Existing columns of the new names are replaced.

    A line that a third of all documents hold is counted by partial aggregates,
    and meets its few-byte entry in a join whose large partitions Spark splits.
    """
    docs = df.drop("n_lines", "n_dropped").withColumn(text, F.coalesce(text, F.lit("")))
    docs = docs.withColumn("_text_id", hash128(F.col(text)))
    identity = ["_doc", "_text_id"]
    lines = (docs.select(F.col(key).alias("_doc"), "_text_id",
                         F.posexplode(F.split(lower_ascii(F.col(text)), "\n")).alias("_at", "_line"))
             .withColumn("_line", line_key(F.col("_line")))
             .filter(F.char_length("_line") >= max(1, min_length))
             .select(*identity, "_at", hash128(F.col("_line")).alias("_line_id")))
    frequent = (lines.groupBy("_line_id").agg(F.count_distinct(F.struct(*identity)).alias("_documents"))
                .filter(F.col("_documents") >= min_documents).select("_line_id"))
    dropped = (lines.join(frequent, "_line_id", "left_semi")
               .groupBy(*identity).agg(F.array_sort(F.collect_set("_at")).alias("_drop")))
    joined = docs.join(dropped, docs[key].eqNullSafe(dropped["_doc"]) & (docs["_text_id"] == dropped["_text_id"]), "left")

    split = F.split(F.col(text), "\n")
    # Stretches of kept lines: one before each dropped line, one after the last.
    bounds = F.concat(F.array(F.lit(-1)), F.col("_drop"))
    ends = F.concat(F.col("_drop"), F.array(F.size(split)))
    kept = F.flatten(F.transform(F.arrays_zip(bounds.alias("a"), ends.alias("b")),
                                 lambda s: F.slice(F.col("_lines"), s["a"] + 2, s["b"] - s["a"] - 1)))
    rest = [c for c in docs.columns if c not in (text, "_text_id")]
    return (joined.select(*(docs[c] for c in rest), docs[text], "_drop", split.alias("_lines"))
            .select(*rest, F.when(F.col("_drop").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text),
                    F.size("_lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("_drop"), F.lit(0)).cast("bigint").alias("n_dropped"))
            .select(*df.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped"))
