"""Exact duplicates by composable polynomial fingerprints.

The fingerprint of a text is a polynomial in its bytes modulo primes. The hash of
a chunk, shifted by the number of bytes after it, is that chunk's share, and the
shares of all chunks add up to the fingerprint in any order. Long texts are so
hashed in chunks of bounded size. Texts with equal fingerprints are then compared
chunk by chunk: all are equal exactly if, at each position, the smallest and the
largest chunk are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.flat import text_bytes
from pricelake.llm.storage import stored
from pricelake.llm.text import lower_ascii

#: Primes below 2^31, so that products fit in 64 bits, each with a base.
MODULI = ((2_147_483_647, 48_271), (2_147_483_629, 69_621))
CHUNK_BYTES = 1 << 16
CHUNK_CHARS = 1 << 16


def powers(base: int, modulus: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo ``modulus``, by doubling."""
    out = np.ones(max(n, 1), np.int64)
    done = 1
    while done < n:
        step = pow(base, done, modulus)
        more = min(done, n - done)
        out[done:done + more] = out[:more] * step % modulus
        done += more
    return out[:n]


def combine(left: int, right: int, right_size: int, modulus: int, base: int) -> int:
    """Fingerprint of two adjoining stretches from their own: the left one shifted by the right one's length."""
    return (left * pow(base, right_size, modulus) + right) % modulus


def fingerprints(data: np.ndarray, sizes: np.ndarray, modulus: int, base: int) -> np.ndarray:
    """Fingerprints of consecutive texts of the given byte sizes, hashed in chunks and combined."""
    power = powers(base, modulus, CHUNK_BYTES)
    out = np.zeros(len(sizes), np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    short = sizes <= CHUNK_BYTES
    first = 0
    while first < len(sizes):  # short texts are hashed together, up to a chunk's size or so at a time
        if not short[first]:
            value = 0
            for at in range(int(starts[first]), int(ends[first]), CHUNK_BYTES):
                chunk = data[at:min(at + CHUNK_BYTES, int(ends[first]))]
                own = int((chunk * power[len(chunk) - 1::-1][:len(chunk)] % modulus).sum() % modulus)
                value = combine(value, own, len(chunk), modulus, base)
            out[first] = value
            first += 1
            continue
        last = int(np.searchsorted(ends, starts[first] + 4 * CHUNK_BYTES, side="right"))
        last = max(first + 1, last)
        if not short[first:last].all():
            last = first + int(np.argmin(short[first:last]))
        size = sizes[first:last]
        after = np.repeat(ends[first:last], size) - np.arange(starts[first], ends[last - 1]) - 1
        share = data[starts[first]:ends[last - 1]] * power[after] % modulus
        total = np.concatenate([[0], np.cumsum(share)])
        cut = ends[first:last] - starts[first]
        out[first:last] = (total[cut] - total[cut - size]) % modulus
        first = last
    return out


def digests(text: Column, moduli: tuple[tuple[int, int], ...] = MODULI) -> Column:
    """Fingerprint (a polynomial for each modulus, and the bytes) and SHA-256 of a text with A-Z lower-cased."""

    @F.arrow_udf("struct<fingerprint array<bigint>, text_sha256 string>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, ends = text_bytes(texts)
            raw = data.tobytes().lower()  # of bytes, only A-Z have a lower case
            sizes = np.diff(ends)
            parts = [fingerprints(np.frombuffer(raw, np.uint8), sizes, *m) for m in moduli]
            named = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * (len(parts) + 1), pa.int32()),
                                             pa.array(np.stack([*parts, sizes], axis=1).reshape(-1)))
            view = memoryview(raw)
            sha = [hashlib.sha256(view[x:y]).hexdigest() for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.StructArray.from_arrays([named, pa.array(sha, pa.string())], ["fingerprint", "text_sha256"])

    return of(text)


def colliding(texts: DataFrame, by: str = "fingerprint", text: str = "text") -> DataFrame:
    """Fingerprints that different texts share, found by comparing chunk by chunk.

    Every group of equal fingerprints is reduced to the smallest and largest
    chunk at each position, in partial aggregates before the shuffle, so a group
    may hold any share of the rows.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.char_length(text), F.lit(1)) - 1) / CHUNK_CHARS)),
                         lambda i: F.substring(F.col(text), (i * CHUNK_CHARS + 1).cast("int"), F.lit(CHUNK_CHARS)))
    return (texts.select(by, F.posexplode(chunks).alias("_at", "_chunk"))
            .groupBy(by, "_at").agg(F.min("_chunk").alias("_low"), F.max("_chunk").alias("_high"))
            .filter(F.col("_low") != F.col("_high")).select(by).distinct())


def mark_exact_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id",
                          moduli: tuple[tuple[int, int], ...] = MODULI) -> DataFrame:
    """For each row: ``keep_id`` (largest ``key`` among equal texts), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts
    as empty. Returned with the other columns of ``df``, text excepted. Of
    repeated rows with the same key all are kept or none. A NULL key is never
    the one to stay unless its whole group has none.

    Only digests are grouped, by partial aggregates, and texts whose fingerprint
    occurs once are never compared.
    """
    made = ["keep_id", "group_size", "kept", "text_sha256"]
    rest = [c for c in df.columns if c not in (text, *made)]
    marked = stored(df.select(*rest, digests(F.col(text), moduli).alias("_d")).select(*rest, "_d.*"), "duplicates")
    repeated = marked.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    compared = (df.select(F.col(text).alias("text"), digests(F.col(text), moduli)["fingerprint"].alias("fingerprint"))
                .join(repeated, "fingerprint", "left_semi")
                .select("fingerprint", lower_ascii(F.coalesce("text", F.lit(""))).alias("text")))
    # Different texts under one fingerprint, if there ever are any, are told apart by their SHA-256.
    collisions = stored(colliding(compared), "collisions").withColumn("_collides", F.lit(True))
    classes = (marked.join(collisions, "fingerprint", "left")
               .withColumn("_variant", F.when(F.col("_collides"), F.col("text_sha256")).otherwise(F.lit(""))).drop("_collides"))
    groups = classes.groupBy("fingerprint", "_variant").agg(F.max(key).alias("keep_id"),
                                                            F.count(F.lit(1)).alias("group_size"))
    return (classes.join(groups, ["fingerprint", "_variant"])
            .select(*rest, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
