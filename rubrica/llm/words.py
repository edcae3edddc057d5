"""Words of a text, for Python tasks (UTF-8 bytes) and for Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
WHITE_SPACE = "[ \\x09-\\x0D]+"
NOT_IN_WORDS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; every character beyond ASCII counts as a letter."""
    return text.translate(PLAIN).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return text.lower().split()


def count_spaced_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.lit(0)).otherwise(
        F.size(F.split(trimmed, WHITE_SPACE))).cast("long")
