"""Packing documents into training sequences of a fixed number of tokens.

Sequences are planned over the histogram of piece lengths, which has at most one
entry per length however many documents there are. The plan is a linear program
over configurations, that is, sets of lengths that share one sequence: use few
configurations, but cover every length as often as it occurs. It is solved by
multiplicative weights: each round prices lengths by how far they lag behind in
coverage and finds the best configurations for these prices by knapsack dynamic
programming. The fractional solution is rounded down, and what is left over is
packed best-fit, longest first. Pieces then take their places in parallel: each
is numbered among the pieces of its length, and the number names its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.bpe import BytePairCodec
from pricelake.llm.pieces import blocks, gather
from pricelake.llm.storage import stored
from pricelake.llm.vocabulary import share_vocabulary

Config = tuple[int, ...]

#: Of equally full configurations, those with fewer and longer pieces are preferred: short pieces fill gaps later.
LONG_FIRST = 0.01


def best_fill(value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack with repetition: best value for every capacity, and the length that its filling takes first.

    ``value[l]`` is the price of length ``l``; -inf where no piece has it. A
    first length of 0 means that one unit of capacity stays empty.
    """
    best = np.zeros(capacity + 1)
    first = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = value[1:room + 1] + best[room - 1::-1][:room]
        length = int(total.argmax())
        best[room] = best[room - 1]
        if total[length] > best[room]:
            best[room], first[room] = total[length], length + 1
    return best, first


def fractional_plan(counts: np.ndarray, rounds: int = 60, learning_rate: float = 0.02) -> dict[Config, float]:
    """Configurations and how often to use each, as fractions, so that all lengths are about covered.

    ``counts[l]`` pieces have length ``l``; the capacity is the last index.
    After round t of T, each length should be covered by t/T. Lengths that lag
    gain weight multiplicatively and so get into the next configurations.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    plan: Counter[Config] = Counter()
    for t in range(1, rounds + 1):
        due = t / rounds
        value = np.full(capacity + 1, -np.inf)
        weight = np.exp(learning_rate * np.clip(due - covered[lengths] / counts[lengths], -2, 2))
        value[lengths] = lengths * weight * (1 + LONG_FIRST * lengths / capacity)
        _, first = best_fill(value, capacity)
        for length in lengths[::-1].tolist():
            lag = due * counts[length] - covered[length]
            if lag <= 0:
                continue
            config, room = [length], capacity - length
            while room > 0:
                config.append(int(first[room]))
                room -= max(1, config[-1])
            chosen = tuple(sorted((x for x in config if x), reverse=True))
            used = Counter(chosen)
            times = min(lag / used[length], *(max(1.0, counts[x] / rounds) / n for x, n in used.items()))
            plan[chosen] += times
            for x, n in used.items():
                covered[x] += n * times
    return plan


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Config]:
    """Best-fit decreasing over a histogram: each piece goes to the fullest sequence that still has room."""
    rooms: list[int] = []
    bins: dict[int, Counter[Config]] = {}

    def put(config: Config, room: int, n: int) -> None:
        if room not in bins:
            bins[room] = Counter()
            insort(rooms, room)
        bins[room][config] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                per_sequence = capacity // length
                if left >= per_sequence:
                    put((length,) * per_sequence, capacity - per_sequence * length, left // per_sequence)
                if left % per_sequence:
                    put((length,) * (left % per_sequence), capacity - left % per_sequence * length, 1)
                break
            room = rooms[at]
            config, n = bins[room].popitem()
            moved = min(n, left)
            if n > moved:
                bins[room][config] = n - moved
            if not bins[room]:
                del bins[room], rooms[at]
            put((*config, length), room - length, moved)
            left -= moved
    total: Counter[Config] = Counter()
    for group in bins.values():
        total.update(group)
    return total


def sequence_plan(counts: np.ndarray) -> Counter[Config]:
    """Configurations and how many sequences use each; together they hold exactly the counted pieces."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan: Counter[Config] = Counter()
    plan[(capacity,)] += int(left[capacity])
    left[capacity] = 0
    fractions = fractional_plan(left) if left.any() else {}
    for config in sorted(fractions, key=lambda c: (-sum(c), c)):
        if sum(config) < capacity:
            break  # configurations with empty room only pay off once nothing fuller can be made
        used = Counter(config)
        times = min(int(fractions[config]), *(int(left[x]) // n for x, n in used.items()))
        if times:
            plan[config] += times
            for x, n in used.items():
                left[x] -= n * times
    plan.update(best_fit({int(x): int(left[x]) for x in np.flatnonzero(left)}, capacity))
    return +plan


class Places:
    """Where the pieces of each length go: runs of consecutive piece numbers that fill one configuration."""

    def __init__(self, plan: Counter[Config]):
        runs, given, sequence = [], Counter(), 0
        for config, times in sorted(plan.items()):
            offset = 0
            for length, per_sequence in sorted(Counter(config).items()):
                runs.append((length, given[length], sequence, per_sequence, offset))
                given[length] += per_sequence * times
                offset += per_sequence * length
            sequence += times
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self.sequences = sequence

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``number``-th piece (from 0) of each ``length``."""
        stride = int(self.runs[:, 1].max(initial=0)) + int(number.max(initial=0)) + 1
        at = np.searchsorted(self.runs[:, 0] * stride + self.runs[:, 1], length * stride + number, side="right") - 1
        _, start, sequence, per_sequence, offset = self.runs[at].T
        return sequence + (number - start) // per_sequence, offset + (number - start) % per_sequence * length


def token_pieces(df: DataFrame, vocabulary: str, capacity: int, end_id: int, text: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Only longer documents are cut, into full pieces; the first piece takes the
    remainder. Returns the other columns of ``df``, ``piece`` (from 0), ``start``
    (tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers) and, if asked for, the ``ids``. NULL texts count as empty
    and give one piece that holds the end token.
    """
    spec = share_vocabulary(df.sparkSession, vocabulary)
    made = [("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"), ("ids", "array<int>")]
    made = made if keep_ids else made[:-1]
    rest = [c for c in df.columns if c not in (text, *(name for name, _ in made))]
    schema = T.StructType([*(df.schema[c] for c in rest),
                           *(T.StructField(name, T._parse_datatype_string(kind)) for name, kind in made)])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = spec.load(BytePairCodec)
        for batch in batches:
            texts = batch.column(text)
            for a, b in blocks(texts):
                ids, count = codec.memory.token_ids(texts[a:b].to_pylist())
                ids = np.insert(ids, np.cumsum(count), end_id).astype("<u4")
                count = count + 1
                pieces = -(-count // capacity)
                row = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = count - (pieces - 1) * capacity
                start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[row])
                begin = (np.cumsum(count) - count)[row] + start
                raw = ids.tobytes()
                crc = [zlib.crc32(raw[4 * x:4 * y]) for x, y in zip(begin.tolist(), (begin + length).tolist())]
                columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                if keep_ids:
                    ends = np.concatenate([[0], np.cumsum(length)])
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(gather(ids, begin, length).astype(np.int32))))
                kept = [batch.column(c)[a:b].take(pa.array(row)) for c in rest]
                yield pa.RecordBatch.from_arrays([*kept, *columns], schema.names)

    return df.select(*rest, text).mapInArrow(split, schema)


def pack(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as can be planned.

    ``length`` must lie between 1 and ``capacity``. Places in a sequence follow
    each other without gaps from 0. ``key`` and ``length`` should tell pieces
    apart; rows equal in them are interchangeable. An empty table stays empty.

    Pieces of one length are numbered in buckets, so a length that holds a third
    of all pieces is spread over many tasks. Only the histogram, at most one row
    per length, reaches the driver.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "packing")
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    places = spark.sparkContext.broadcast(Places(sequence_plan(counts)))

    buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_bucket").orderBy(*key)
    numbered = (dealt.withColumn("_number", F.row_number().over(within) - F.lit(1))
                .join(sizes, ["length", "_bucket"]))

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    return (numbered.withColumn("_place", place("length", (F.col("_before") + F.col("_number")).cast("bigint")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
