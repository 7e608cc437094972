"""Column expressions over document texts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of words of ASCII letters, digits and any other characters beyond ASCII, A-Z lower-cased; all others are spaces.
_PLAIN = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
#: Whole texts handed to a Python function at a time.
TEXTS_PER_BATCH = 500


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` changes nothing else in pure ASCII texts and is much faster
    than the character map the others need.
    """
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mapped)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and characters beyond ASCII, as UTF-8 with A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8").translate(_PLAIN).split()
