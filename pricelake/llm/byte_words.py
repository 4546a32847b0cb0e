"""Words of a text of any length, as bytes, without holding all of them at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_slices(text: bytes, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text``, which end at ASCII white space, in lists of about ``slice_bytes`` of text each."""
    start = 0
    while start < len(text):
        stop = _SPACE.search(text, start + slice_bytes) if len(text) - start > slice_bytes else None
        end = stop.start() if stop else len(text)
        yield text[start:end].split()
        start = end


class Codes(dict):
    """Numbers of words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code
