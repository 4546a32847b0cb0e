"""Text expressions shared by the operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay, so the result doesn't depend on a locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def hash128(text: Column) -> Column:
    """Two differently seeded 64-bit hashes, enough to tell trillions of texts apart."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
