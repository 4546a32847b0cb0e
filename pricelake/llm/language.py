"""Language identification: known words first, then ever shorter character n-grams.

A word that the model knows scores its log frequency in each language. An unknown
word is scored by its four-letter stretches, if any is known, else by its
three-letter ones, and so on down to single letters.

The likeliest of the known languages may still be wrong for a text that is in none
of them. How familiar its words are tells: a known word counts 1, an unknown one the
share of its stretches that are known, halved for four letters and again for each
letter fewer.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.pieces import blocks
from pricelake.llm.storage import stored
from pricelake.llm.worker_memory import memory_of

UNDETERMINED = "und"
LONGEST_GRAM = 4
#: Texts of each language to learn from; a language with fewer is used whole. This alone bounds the model.
TEXTS_PER_LANGUAGE = 1_000
#: Remembered words take some 40 MB for each 100,000, in every worker of an executor.
REMEMBERED_WORDS = 100_000
#: So many new words are scored at once; their stretches exist together as long.
WORDS_AT_ONCE = 10_000

_WORD = regex.compile(r"\p{L}+")


def grams(word: str, n: int) -> list[str]:
    """Stretches of ``n`` letters of a word, whose ends are marked by an underscore each."""
    marked = f"_{word}_"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _key(level: int, item: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{level}{item}".encode(), digest_size=8).digest(), "little")


@dataclass
class ScoreTable:
    """A model as the workers hold it: log frequencies by the hashes of words and n-grams, in two flat arrays."""

    name: str
    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def look_up(self, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the keys, a row each, and whether they are known."""
        wanted = np.array(keys, np.uint64)
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.scores[place], self.keys[place] == wanted

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word: its score in each language, then how familiar it is."""
        out = np.zeros((len(words), len(self.languages) + 1))
        if not len(self.keys) or not words:
            return out
        scores, known = self.look_up([_key(0, word) for word in words])
        out[known, :-1], out[known, -1] = scores[known], 1.0
        rest = np.flatnonzero(~known)
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(rest):
                break
            stretches = [grams(words[i], n) for i in rest]
            sizes = np.fromiter(map(len, stretches), np.int64, len(rest))
            if sizes.sum():
                owner = np.repeat(np.arange(len(rest)), sizes)
                scores, known = self.look_up([_key(n, g) for own in stretches for g in own])
                total = np.zeros((len(rest), len(self.languages)))
                np.add.at(total, owner[known], scores[known])
                found = np.bincount(owner[known], minlength=len(rest))
                some = found > 0
                out[rest[some], :-1] = total[some] / found[some, None]
                out[rest[some], -1] = found[some] / sizes[some] / 2 ** (LONGEST_GRAM + 1 - n)
                rest = rest[~some]
        return out


@dataclass
class LanguageModel:
    """Log frequencies by language of words (level 0) and of n-grams (levels 1 to ``LONGEST_GRAM``)."""

    name: str
    languages: list[str]
    levels: list[dict[str, tuple[float, ...]]]
    sent: Broadcast | None = field(default=None, compare=False)

    def table(self) -> ScoreTable:
        keys = np.array([_key(n, item) for n, level in enumerate(self.levels) for item in level], np.uint64)
        scores = np.array([s for level in self.levels for s in level.values()], float).reshape(len(keys), len(self.languages))
        order = np.argsort(keys)
        return ScoreTable(self.name, self.languages, keys[order], scores[order])

    def shared(self, spark: SparkSession) -> Broadcast:
        """The model as sent to the workers, once for all uses, so that they hold one copy."""
        if self.sent is None:
            self.sent = spark.sparkContext.broadcast(self.table())
        return self.sent


def _memory_of(model: ScoreTable) -> _Memory:
    """This worker's memory for ``model``; that of an earlier model is dropped."""
    kept = memory_of("language")
    if model.name not in kept:
        kept.clear()
        kept[model.name] = _Memory(model)
    return kept[model.name]


class _Memory:
    """Scores of the white-space separated stretches met so far by a worker; emptied when it has grown too large."""

    def __init__(self, model: ScoreTable):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.code: dict[str, int] = {}
        # One column per language, then how familiar the words are, and their number.
        self.scores = np.zeros((0, len(self.model.languages) + 2))

    def learn(self, stretches: list[str]) -> None:
        words: list[str] = []
        counts = np.zeros(len(stretches), np.int64)
        for k, stretch in enumerate(stretches):
            found = [stretch.lower()] if stretch.isalpha() else _WORD.findall(stretch.lower())
            words += found
            counts[k] = len(found)
        rows = np.zeros((len(stretches), self.scores.shape[1]))
        np.add.at(rows[:, :-1], np.repeat(np.arange(len(stretches)), counts), self.model.word_scores(words))
        rows[:, -1] = counts
        self.code.update(zip(stretches, range(len(self.code), len(self.code) + len(stretches))))
        self.scores = np.concatenate([self.scores, rows])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Likeliest language, score and familiarity of each text."""
        if len(self.code) > REMEMBERED_WORDS:
            self.clear()
        stretches: list[str] = []
        ends = [0]
        for text in texts:
            stretches += (text or "").split()
            ends.append(len(stretches))
        new = list(set(stretches).difference(self.code))
        for start in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[start:start + WORDS_AT_ONCE])
        codes = np.fromiter(map(self.code.__getitem__, stretches), np.int64, len(stretches))
        total = np.concatenate([np.zeros((1, self.scores.shape[1])), np.cumsum(self.scores[codes], axis=0)])
        total = total[ends[1:]] - total[ends[:-1]]
        words = np.round(total[:, -1])
        # Words of a text are not independent: their evidence grows with the root of their number.
        logit = total[:, :-2] / np.sqrt(np.maximum(words, 1))[:, None]
        if not logit.shape[1]:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        share = np.exp(logit - logit.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        named = [self.model.languages[b] if n else UNDETERMINED for b, n in zip(best, words)]
        return named, np.where(words > 0, share.max(axis=1), 0.0), total[:, -2] / np.maximum(words, 1)


def _stretches(word: Column, n: int) -> Column:
    """As ``grams``, with the level; a word that is too short gives one stretch that is shorter."""
    marked = F.concat(F.lit("_"), word, F.lit("_"))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(word) + 3 - n, F.lit(1)))
    return F.transform(starts, lambda i: F.struct(F.lit(n).alias("level"), F.substring(marked, i, F.lit(n)).alias("item")))


def sample_by_language(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """Rows of about so many distinct texts of each ``lang``, picked by their hash; all rows of a language with fewer rows."""
    wanted = F.lit(float(texts_per_language))
    shares = labelled.groupBy("lang").agg(
        F.when(F.count(F.lit(1)) <= wanted, 1.0).otherwise(wanted / F.approx_count_distinct("text")).alias("_share"))
    place = F.pmod(F.xxhash64(F.lit(11), "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return labelled.join(F.broadcast(shares), "lang").filter(place < F.col("_share")).drop("_share")


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Frequencies of each language's words, and of the n-grams in them.

    Rows without a language or text are left out. The model is fitted on about
    ``texts_per_language`` texts of each language, so rare ones are learned too, and it is as small for any corpus.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    picked = sample_by_language(labelled, texts_per_language)
    words = (picked.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("item"))
             .filter("item <> ''").groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")))
    stretches = F.flatten(F.array(*(_stretches(F.col("item"), n) for n in range(1, LONGEST_GRAM + 1))))
    words = stored(words, "language-words")
    parts = (words.select("lang", "n", F.explode(stretches).alias("g")).select("lang", "g.*", "n")
             .filter(F.char_length("item") == F.col("level"))
             .groupBy("lang", "level", "item").agg(F.sum("n").alias("n")))
    kept = (words.withColumn("level", F.lit(0)).unionByName(parts)
            .select("lang", "level", "item", "n").toArrow().to_pydict())

    languages = sorted(set(kept["lang"]))
    column = {name: i for i, name in enumerate(languages)}
    counts: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
    for name, level, item, n in zip(*(kept[c] for c in ("lang", "level", "item", "n"))):
        counts[level].setdefault(item, np.full(len(languages), 0.5))[column[name]] += n
    levels = []
    for level in counts:
        total = np.sum(list(level.values()), axis=0) if level else 1.0
        levels.append({item: tuple(np.log(n / total).tolist()) for item, n in level.items()})
    digest = f"{len(levels[0])}-{math.fsum(sum(v) for v in levels[0].values()):.6f}"
    return LanguageModel(digest, languages, levels)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, the likeliest language of the whole text, its ``score`` and ``familiarity``.

    Both lie between 0 and 1. The score compares the known languages with each other; the familiarity
    of the words is low if the text is in none of them.
    NULL texts and texts without letters are ``und`` with score 0. Languages on a
    par go by name. Repeated rows are predicted alike. Existing columns of the
    new names are replaced.
    """
    shared = model.shared(df.sparkSession)

    @F.arrow_udf("struct<lang_pred string, score double, familiarity double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _memory_of(shared.value)
        for texts in batches:
            yield pa.StructArray.from_arrays([pa.array(column) for column in _predicted(texts, memory)],
                                             ["lang_pred", "score", "familiarity"])

    rest = [c for c in df.columns if c not in ("lang_pred", "score", "familiarity")]
    return df.withColumn("_language", predict(F.col(text))).select(*rest, "_language.*")


def _predicted(texts: pa.Array, memory: _Memory) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Likeliest language, score and familiarity of each text of a batch."""
    names, scores, familiar = [], [np.zeros(0)], [np.zeros(0)]
    for a, b in blocks(texts):
        named, score, known = memory.predict(texts[a:b].to_pylist())
        names += named
        scores.append(score)
        familiar.append(known)
    return pa.array(names, pa.string()), np.concatenate(scores), np.concatenate(familiar)


def familiarity_by_language(labelled: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each ``lang`` with ``usual``, the median familiarity of all texts labelled with it; NULL if none has letters.

    Texts without letters are left out within the aggregate. Spark would predict every text a second time for a filter,
    in a second Python worker that then stays and holds another copy of the model.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    lettered = F.when(F.col("lang_pred") != UNDETERMINED, F.col("familiarity"))
    return with_language(labelled, model).groupBy("lang").agg(F.percentile_approx(lettered, 0.5).alias("usual"))


def usual_familiarity(labelled: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """For each language, the median familiarity of all texts labelled with it."""
    usual = familiarity_by_language(labelled, model, text, lang).collect()
    return {r["lang"]: r["usual"] for r in usual if r["usual"] is not None}


def in_known_language(text: Column, model: LanguageModel, usual: dict[str, float], spark: SparkSession,
                      min_score: float, min_familiarity: float) -> Column:
    """Whether a text is in one of the model's languages; NULL texts and texts without letters are not.

    Its language must score ``min_score`` or more, and its words be at least ``min_familiarity`` times as familiar as
    is ``usual`` in that language.
    """
    shared = model.shared(spark)

    @F.arrow_udf("boolean")
    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _memory_of(shared.value)
        for texts in batches:
            names, scores, familiar = _predicted(texts, memory)
            needed = min_familiarity * np.array([usual.get(name, 0.0) for name in names.to_pylist()], float)
            lettered = np.array([name != UNDETERMINED for name in names.to_pylist()], bool)
            yield pa.array(lettered & (scores >= min_score) & (familiar >= needed))

    return known(text)
