"""Text expressions for review messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, start to end.
BLANK_PATTERN = r"(?U)^\s*$"
# A token is a maximal run of Unicode letters; digits, marks, punctuation and emoji
# separate tokens.
WORD_PATTERN = r"\p{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Null or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def word_tokens(c: str | Column) -> Column:
    """Array of lower-case letter runs, in text order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
