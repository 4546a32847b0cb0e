"""What a Python worker remembers between tasks.

Spark reuses its workers, also for other operators. What one of them remembered, such as
the tokens of a million words, must not stay when the next one starts to fill the same memory.
"""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa

_kept: dict[str, dict] = {}


def memory_of(owner: str) -> dict:
    """This worker's memory for ``owner``. When the owner changes, that of the one before is dropped and given back."""
    if owner not in _kept:
        _kept.clear()
        _kept[owner] = {}
        _give_back()
    return _kept[owner]


def _give_back() -> None:
    """Return freed memory to the system; C libraries otherwise keep most of it for themselves."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
