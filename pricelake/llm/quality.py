"""Text quality without hand-made labels.

Simple labellers each look at one trait of a text and say good, bad or nothing.
They overlap and err. Expectation-maximisation over how often each combination of
votes occurs in the whole corpus estimates how reliable every labeller is, and
so how likely each combination means a good text. These posteriors are the
training labels of a linear scorer over hashed features, which also judges texts
on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.flat import find_words, mix, sums
from pricelake.llm.pieces import blocks
from pricelake.llm.worker_memory import memory_of

#: Trait: (good up to, bad from). In between, or without words, the labeller is silent.
LABELLERS = {
    "symbol share": (0.06, 0.12),
    "capitals share": (0.15, 0.40),
    "words ending in symbol runs": (0.02, 0.10),
    "words without letters": (0.05, 0.20),
    "words repeated at once": (0.04, 0.20),
    "phrases repeated": (0.10, 0.35),
}
BUCKETS = 2048
TRAINING_ROWS = 5_000
PHRASE_WORDS = 4


def traits(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per labeller; texts without words have none (nan)."""
    w = find_words(texts)
    data, ends = w.data, w.text_ends
    letter = (data | 32 >= 97) & (data | 32 <= 122) | (data >= 128)
    symbol = (data > 32) & ~letter & ~((data >= 48) & (data <= 57))
    capital = (data >= 65) & (data <= 90)
    visible = sums(data > 32, ends)
    word_ends = np.concatenate([[0], np.cumsum(w.counts)])
    run = (w.end - w.start >= 2) & symbol[w.end - 1] & symbol[np.maximum(w.end - 2, 0)]
    letters_before = np.concatenate([[0], np.cumsum(letter)])
    bare = letters_before[w.end] == letters_before[w.start]
    again = np.zeros(len(w.hashes), bool)
    again[1:] = w.hashes[1:] == w.hashes[:-1]
    phrases = w.hashes.copy()
    for k in range(1, PHRASE_WORDS):
        phrases[:-k or None] = mix(phrases[:-k or None] + w.hashes[k:])
    repeated = np.array([1 - len(np.unique(phrases[a:b - PHRASE_WORDS + 1])) / (b - a - PHRASE_WORDS + 1)
                         if b - a >= PHRASE_WORDS else 0.0 for a, b in zip(word_ends[:-1], word_ends[1:])])
    # A little is added to every whole, so that a few characters don't decide on a short text.
    columns = [sums(symbol, ends) / (visible + 20), sums(capital, ends) / (sums(letter, ends) + 10),
               sums(run, word_ends) / (w.counts + 2), sums(bare, word_ends) / (w.counts + 2),
               sums(again, word_ends) / (w.counts + 2), repeated]
    found = np.stack(columns, axis=1) if len(texts) else np.zeros((0, len(LABELLERS)))
    found[w.counts == 0] = np.nan
    return found


def votes(found: np.ndarray) -> np.ndarray:
    """1 good, 0 bad, -1 silent, for every text and labeller."""
    good, bad = np.array(list(LABELLERS.values())).T
    return np.where(found <= good, 1, np.where(found >= bad, 0, -1)).astype(np.int8)


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each distinct row of votes, given how often each occurs.

    Labellers are taken as independent given the truth. They start out as mostly
    right, which settles which of the two classes is the good one.
    """
    says = np.stack([patterns == 0, patterns == 1], axis=2).astype(float)
    belief = np.clip((says[:, :, 1].sum(1) + 1) / (says.sum((1, 2)) + 2), 0.1, 0.9)
    belief[(patterns == 0).any(1)] = 0.2
    for _ in range(rounds):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        rate = np.einsum("cp,pls->cls", weight, says) + np.array([[[2.0, 1.0]], [[1.0, 2.0]]])
        rate /= rate.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(prior) + np.einsum("pls,cls->pc", says, np.log(rate))
        belief = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return belief


def hashed_features(texts: pa.Array, found: np.ndarray) -> np.ndarray:
    """Shares of hashed byte trigrams, letters and digits aside by case only, and one feature per level of a trait."""
    w = find_words(texts)
    data = w.data
    kind = np.where((data >= 65) & (data <= 90), 65, np.where((data | 32 >= 97) & (data | 32 <= 122) | (data >= 128), 97,
                    np.where((data >= 48) & (data <= 57), 48, data))).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(w.text_ends))
    if len(kind) > 2:
        shape = kind[:-2] << np.uint64(16) | kind[1:-1] << np.uint64(8) | kind[2:]
        bucket = (mix(shape) % np.uint64(BUCKETS)).astype(np.int64)
        inner = text[:-2] == text[2:]
        counted = np.bincount(text[:-2][inner] * BUCKETS + bucket[inner], minlength=len(texts) * BUCKETS)
    else:
        counted = np.zeros(len(texts) * BUCKETS)
    out = counted.reshape(len(texts), BUCKETS) / (np.diff(w.text_ends) + 50)[:, None]
    out = np.sqrt(out)
    level = np.nan_to_num(np.floor(found * 20), nan=99).astype(np.uint64)
    named = mix(level + np.uint64(1000) * np.arange(1, found.shape[1] + 1, dtype=np.uint64)) % np.uint64(BUCKETS)
    np.add.at(out, (np.arange(len(texts))[:, None], named.astype(np.int64)), 1.0)
    return out


def train_scorer(features: np.ndarray, target: np.ndarray, copies: np.ndarray, rounds: int = 300, rate: float = 1.0,
                 penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for soft targets of rows that occur so many times, by gradient descent."""
    weights, bias = np.zeros(features.shape[1], features.dtype), 0.0
    part = copies / copies.sum()
    scale = rate / max(1.0, float(part @ (features ** 2).sum(1)) / 4) if len(features) else 0.0
    for _ in range(rounds if len(features) else 0):
        error = part * (1 / (1 + np.exp(-(features @ weights + bias))) - target)
        weights -= scale * (features.T @ error + penalty * weights)
        bias -= scale * float(error.sum())
    return weights, bias


@dataclass
class QualityScorer:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        found = traits(texts)
        scores = 1 / (1 + np.exp(-(hashed_features(texts, found) @ self.weights + self.bias)))
        return np.where(np.isnan(found[:, 0]), 0.0, scores)


def train_quality_scorer(df: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> QualityScorer:
    """A scorer learned from ``df`` itself.

    Votes are counted over all texts; at most 3^6 combinations reach the driver.
    The linear scorer is fitted on about ``training_rows`` different texts, picked by hash and weighted by their number
    of copies: their hashed features, of fixed width, are all that is gathered.
    """
    spark = df.sparkSession

    @F.arrow_udf("array<tinyint>")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory_of("traits")
        for texts in batches:
            rows = [votes(traits(texts[a:b])) for a, b in blocks(texts)]
            yield pa.array([r for block in rows for r in block.tolist()], pa.list_(pa.int8()))

    counted = df.groupBy(vote(F.col(text)).alias("votes")).count().collect()
    if not counted:
        return QualityScorer(np.zeros(BUCKETS), 0.0)
    patterns = np.array([r["votes"] for r in counted], np.int8)
    counts = np.array([r["count"] for r in counted], float)
    label = {bytes(p): b for p, b in zip(patterns, estimate_labels(patterns, counts))}
    shared = spark.sparkContext.broadcast(label)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                texts = batch.column(0)[a:b]
                found = traits(texts)
                rows = hashed_features(texts, found).astype(np.float32)
                target = [shared.value.get(bytes(v), 0.5) for v in votes(found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(target, pa.float64()), batch.column(1)[a:b]],
                    ["features", "target", "copies"])

    different = df.agg(F.approx_count_distinct(F.xxhash64(text))).first()[0]
    picked = training_texts(df.select(F.col(text).alias("text")), training_rows / max(different, 1))
    rows = picked.mapInArrow(examples, "features binary, target double, copies bigint").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return QualityScorer(*train_scorer(features, rows["target"].to_numpy().astype(np.float32),
                                       rows["copies"].to_numpy().astype(np.float32)))


def training_texts(df: DataFrame, share: float) -> DataFrame:
    """About this share of the different values of ``text``, however small it is, picked by hash, with their ``copies``."""
    place = F.xxhash64(F.lit(7), "text") / F.lit(2.0 ** 64) + 0.5
    return df.filter(place < F.lit(float(share))).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))


def quality_of(text: Column, scorer: QualityScorer, spark: SparkSession) -> Column:
    """Probability that a text is good; 0 for NULL texts and texts without words."""
    shared = spark.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory_of("traits")
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.score(texts[a:b]) for a, b in blocks(texts))]))

    return score(text)


def with_quality(df: DataFrame, scorer: QualityScorer, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``df`` with ``quality`` (probability that the text is good) and ``accepted`` (at least ``threshold``).

    NULL texts and texts without words score 0. Repeated rows score alike.
    Existing columns of the new names are replaced.
    """
    scored = df.withColumn("quality", quality_of(F.col(text), scorer, df.sparkSession))
    return scored.withColumn("accepted", F.col("quality") >= threshold)
