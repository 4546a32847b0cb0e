"""Document fingerprints from closed syncmers over words.

Of every five words in a row, those are an anchor whose smallest word, by hash,
comes first or last. Whether a stretch is an anchor depends on its own words
alone, so an edit leaves all anchors outside it in place, and two texts share the
anchors of the passages they share. Only DataFrame functions are used.

Five words are much of a short text, so the sketches of texts with few words also
take stretches of characters. Their share falls evenly with the number of words, so
texts of about the same length take nearly the same stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import ASCII_SPACE

ANCHOR_WORDS = 5
SKETCH_SIZE = 64
STRETCH_CHARACTERS = 4
#: From this number of words on, a sketch holds no stretches of characters.
MANY_WORDS = 64
#: Words end at white space; kana, ideographs, hangul syllables and the letters of Thai, Lao, Tibetan, Burmese, Khmer,
#: Tai and Javanese, written without spaces, are words each.
WORD_END = (r"[\x20\x09-\x0D]+|(?<=[぀-ヿ㐀-鿿가-힯\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19FF}\x{1A20}-\x{1AAF}"
            r"\x{A980}-\x{A9FF}\x{AA60}-\x{AADF}\x{20000}-\x{3FFFF}])")


def with_anchors(df: DataFrame, text: str = "text", out: str = "anchors") -> DataFrame:
    """``df`` with the anchors of ``text`` in ``out``: an array of (position in words, hash), in text order.

    A text of fewer than five words is one anchor; without words it has none,
    like a NULL text. An existing column ``out`` is replaced.
    """
    return _with_words_and_anchors(df, text, out).drop("_words")


def _with_words_and_anchors(df: DataFrame, text: str, out: str) -> DataFrame:
    """As ``with_anchors``, with the hashes of all words in ``_words``."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE)), WORD_END)
    hashed = df.withColumn("_words", F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))
    word = [lambda i, k=k: F.get("_words", i + k) for k in range(ANCHOR_WORDS)]

    def at_edge(i: Column) -> Column:
        return F.least(word[0](i), word[-1](i)) <= F.least(*(w(i) for w in word[1:-1]))

    starts = F.filter(F.sequence(F.lit(0), F.size("_words") - ANCHOR_WORDS), at_edge)
    anchors = F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(*(w(i) for w in word)).alias("hash")))
    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64("_words").alias("hash")))
    return hashed.withColumn(out, F.when(F.size("_words") >= ANCHOR_WORDS, anchors)
                             .when(F.size("_words") > 0, whole).otherwise(F.slice(whole, 1, 0)))


def with_sketch(df: DataFrame, text: str = "text", out: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with the ``size`` smallest distinct hashes of the whole ``text`` in ``out``, in order.

    These are the hashes of its anchors and, for texts of few words, of stretches of characters.
    """
    few = F.size("_words") < MANY_WORDS
    split = _with_words_and_anchors(df, text, "_anchors").withColumn(
        "_characters", F.when(few, F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE)), "")))
    starts = F.sequence(F.lit(0), F.size("_characters") - STRETCH_CHARACTERS)
    stretches = F.transform(starts, lambda i: F.xxhash64(*(F.get("_characters", i + k) for k in range(STRETCH_CHARACTERS))))
    taken = F.filter(stretches, lambda h: F.pmod(h, F.lit(MANY_WORDS)) < MANY_WORDS - F.size("_words"))
    hashes = F.when(few & (F.size("_characters") >= STRETCH_CHARACTERS), F.concat("_anchors.hash", taken)).otherwise(
        F.col("_anchors.hash"))
    return split.withColumn(out, F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)).drop(
        "_anchors", "_words", "_characters")


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by dashes."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), "-")


def likeness(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of anchors, and of characters' stretches in short texts, that two texts have in common, from their sketches, between 0 and 1.

    Texts without anchors are alike to each other and to no other text.
    """
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    shared = F.array_intersect(F.array_intersect(a, b), smallest)
    return F.when(F.size(smallest) == 0, 1.0).otherwise(F.size(shared) / F.size(smallest))
