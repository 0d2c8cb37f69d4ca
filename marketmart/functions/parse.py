"""Parsing of export text into typed values; anything invalid becomes null.

Each ``is_*`` predicate tells whether a non-null value passes its rule, so the same rule
drives both the typed column and the quarantine report of rejected values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export time text: yyyy-MM-dd HH:mm:ss, nothing else.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Zip prefix text: digits, optionally followed by a point and zeros ('01037.0').
ZIP_PATTERN = r"^[0-9]+(\.0+)?\z"
# Plain decimal money text: digits, optionally a point and up to two decimals.
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_timestamp(c: str | Column) -> Column:
    """True when the text is a real calendar time in yyyy-MM-dd HH:mm:ss form."""
    c = _col(c)
    return c.rlike(TIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def parse_timestamp(c: str | Column) -> Column:
    """Zone-less timestamp, or null for empty, 'n/a', '0000-00-00 ...', February 30."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def _bad_time_text(c: Column) -> Column:
    return c.isNotNull() & (c != "") & (~c.rlike(TIME_PATTERN)
                                        | c.try_cast("timestamp_ntz").isNull())


def require_timestamp_text(c: str | Column, what: str) -> Column:
    """A row predicate: true for null, empty or valid time text; raises otherwise."""
    c = _col(c)
    return F.when(_bad_time_text(c), F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c))
                  ).otherwise(F.lit(True))


def is_zip_prefix(c: str | Column) -> Column:
    return _col(c).rlike(ZIP_PATTERN)


def zip_prefix(c: str | Column) -> Column:
    """Integer zip prefix: '01037' and '01037.0' give 1037; anything else null."""
    c = _col(c)
    return F.when(c.rlike(ZIP_PATTERN),
                  F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("bigint"))


def is_whole_number(c: str | Column) -> Column:
    c = _col(c)
    return ~F.isnan(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(9.2e18))


def whole_number(c: str | Column) -> Column:
    """Double to bigint when it is a whole number; a fraction, NaN or null gives null."""
    c = _col(c)
    return F.when(is_whole_number(c), c.try_cast("bigint"))


def is_plain_decimal(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def plain_decimal(c: str | Column) -> Column:
    """Money text '123.45' to decimal(18,2); '', '1.234,56', 'R$ 10,00' give null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY))


def money(c: str | Column) -> Column:
    """A double amount to exact cents."""
    return _col(c).try_cast(MONEY)
