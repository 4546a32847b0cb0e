"""Token counts of whole texts without keeping the tokens.

An Arrow function encodes in batches balanced by bytes and returns lengths
only. Every text is split where the tokenizer starts a new word anyway, so long
texts cost no more memory than short ones and a repeated piece is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.pieces import PieceMemory, blocks
from pricelake.llm.vocabulary import share_vocabulary


def _counted(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths as the result of an encoder whose ids are not kept."""
    return np.zeros(0, np.int32), np.array(lengths, np.int64)


def word_piece_counter(spec: str) -> PieceMemory:
    """Counter for a vocabulary of the ``tokenizers`` library, special strings handled as it does by default."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _counted([len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])

    return PieceMemory(encode, regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None)


class SentenceCounter:
    """Counter for a ``sentencepiece`` model, which takes whole texts: its words may depend on their surroundings."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def token_counts(self, texts: list[str | None]) -> np.ndarray:
        return np.array([len(self.processor.encode(t)) if t else 0 for t in texts], np.int64)


def with_token_counts(df: DataFrame, vocabulary: str, limit: int, text: str = "text") -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of its texts.

    ``vocabulary`` is a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece. No begin, end or other special tokens are added, and
    nothing is cut off or padded. NULL and empty texts count 0; repeated rows
    are counted each. Existing columns of the new names are replaced.
    """
    spec = share_vocabulary(df.sparkSession, vocabulary)
    is_model = vocabulary.endswith(".model")

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = spec.load(SentenceCounter, as_text=False) if is_model else spec.load(word_piece_counter)
        for texts in batches:
            yield pa.array(np.concatenate(
                [np.zeros(0, np.int64),
                 *(counter.token_counts(texts[a:b].to_pylist()) for a, b in blocks(texts))]), pa.int64())

    return (df.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
            .withColumn("n_tokens", count(F.col(text)))
            .withColumn("over_limit", F.col("n_tokens") > limit))
