"""Word columns built from Spark's own functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def alnum_words(text: str | Column) -> Column:
    """Lower-case A to Z and return the runs of characters that are no ASCII
    punctuation, space or control; an empty array for NULL."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(_ALNUM_WORD), F.lit(0))
