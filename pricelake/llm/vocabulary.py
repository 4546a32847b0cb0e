"""Shipping tokenizer vocabularies to the executors.

The driver reads the vocabulary file once and broadcasts its bytes (a few MB,
whatever the size of the data), so executors need no copy of the file. A Python
worker builds each codec once and keeps it for all of its tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from pricelake.llm.worker_memory import memory_of


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedVocabulary:
    """A broadcast vocabulary file, and the codec that a worker has made of it."""

    def __init__(self, content: Broadcast, digest: str):
        self.content, self.digest = content, digest

    def load(self, build: Callable, as_text: bool = True):
        """``build(content)``, made once per Python worker."""
        key = (self.digest, build.__qualname__)
        loaded = memory_of("vocabulary")
        if key not in loaded:
            raw = self.content.value
            loaded[key] = build(raw.decode() if as_text else raw)
        return loaded[key]


def share_vocabulary(spark: SparkSession, path: str) -> SharedVocabulary:
    raw = Path(path).read_bytes()
    return SharedVocabulary(spark.sparkContext.broadcast(raw), hashlib.sha256(raw).hexdigest())
