"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round finds, for every
word at once, its adjacent pair of lowest rank by binary search over the sorted
keys of all mergeable pairs, and merges it; words without a mergeable pair are
done. Decoding gathers the byte strings of the ids from one flat table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelake.llm.pieces import WORD, PieceMemory, blocks, gather
from pricelake.llm.vocabulary import share_vocabulary

_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others, in order, for the
    code points from 256 on.
    """
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the public tokenizer JSON format."""

    def __init__(self, spec: str):
        spec_json = json.loads(spec)
        model, split = spec_json["model"], spec_json.get("pre_tokenizer") or {}
        if (model["type"], split.get("type"), split.get("add_prefix_space")) != ("BPE", "ByteLevel", False) \
                or spec_json.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normaliser are supported")
        vocab: dict[str, int] = model["vocab"]
        added = spec_json.get("added_tokens") or []
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in added)])
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

        spelled = [b""] * self.size
        for token, i in vocab.items():
            spelled[i] = bytes(byte_of[c] for c in token if c in byte_of)
        self.added = {t["content"]: t["id"] for t in added}
        for content, i in self.added.items():
            spelled[i] = content.encode()
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.fromiter(map(len, spelled), np.int64, self.size)
        self.spelled_start = np.cumsum(self.spelled_size) - self.spelled_size
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self.memory = PieceMemory(self.encode_pieces, self.special)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``_NO_RANK`` where the pair never merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and tokens per word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
            active = best != _NO_RANK
            if not active.all():
                done.append((word[~active], symbols[~active]))
                word, symbols, ranks, best = word[active], symbols[active], ranks[active], best[active]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            # In a run of overlapping equal pairs (aaaa), every other one merges, from the left.
            new_run = np.diff(at, prepend=-2) != 1
            run_start = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            word, symbols, ranks = word[keep], symbols[keep], ranks[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = _NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int64), sizes
        word = np.concatenate([w for w, _ in done])
        symbols = np.concatenate([s for _, s in done])
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and tokens per piece; special strings take their own id."""
        words: list[bytes] = []
        owner: list[int] = []
        special: list[tuple[int, int]] = []
        for i, piece in enumerate(pieces):
            if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):  # one word, as most pieces are
                words.append(piece.encode())
                owner.append(i)
                continue
            for k, part in enumerate(self.special.split(piece) if self.special else [piece]):
                if k % 2:
                    special.append((len(words), self.added[part]))
                    found = [b"\0"]
                else:
                    found = [w.encode() for w in WORD.findall(part)]
                words += found
                owner += [i] * len(found)
        ids, count = self.merge_words(words)
        if special:
            starts = np.cumsum(count) - count
            for at, token in special:
                ids[starts[at]] = token
        return ids, np.bincount(np.array(owner, np.int64), weights=count, minlength=len(pieces)).astype(np.int64)

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[str]:
        """Texts of consecutive id sequences of the given lengths."""
        sizes = self.spelled_size[ids]
        raw = gather(self.spelled, self.spelled_start[ids], sizes).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(count)]
        starts = np.concatenate([[0], ends[:-1]])
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]


def _list_array(ids: np.ndarray, count: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()),
                                    pa.array(ids, pa.int32()))


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``df`` with the token ids of its ``text`` column in ``out`` (array of int), in place of the text.

    ``vocabulary`` is the path of a byte-level BPE vocabulary on the driver. NULL
    and empty texts have no tokens. Texts are encoded whole, row by row, so
    repeated rows stay. An existing column ``out`` is replaced.
    """
    spec = share_vocabulary(df.sparkSession, vocabulary)
    rest = [c for c in df.columns if c not in (text, out)]
    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField(out, T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = spec.load(BytePairCodec)
        for batch in batches:
            texts = batch.column(text)
            for start, end in blocks(texts):
                ids, count = codec.memory.token_ids(texts[start:end].to_pylist())
                kept = [batch.column(c)[start:end] for c in rest]
                yield pa.RecordBatch.from_arrays([*kept, _list_array(ids, count)], [*rest, out])

    return df.select(*rest, text).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """``df`` with the text of its token ids in ``out``, in place of the ids; special tokens stay.

    NULL ids give an empty text. Bytes that are no valid UTF-8 become U+FFFD.
    """
    spec = share_vocabulary(df.sparkSession, vocabulary)
    rest = [c for c in df.columns if c not in (ids, out)]
    schema = T.StructType([*(df.schema[c] for c in rest), T.StructField(out, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = spec.load(BytePairCodec)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column(ids)
                count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                texts = pa.array(codec.decode(flat, count.astype(np.int64)), pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts], [*rest, out])

    return df.select(*rest, ids).mapInArrow(decode, schema)
