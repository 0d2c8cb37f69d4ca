"""Ids and times as bytes, for rows on their way between tasks.

Export ids are texts of 32 hexadecimal digits, which compression can't shorten.  As bytes they
take half the space in shuffles, and times such as ``2021-01-31 08:15:00`` a third.  Any other
text is kept whole, so packing never joins two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 32
REST = 1 << 30  # more characters than a text has
TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_PARTS = "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
# The first byte tells how the others are to be read.
WHOLE, HEX, CLOCK = b"\x00", b"\x01", b"\x02"

# Endings of the columns that hold ids, and of those that hold times as text.
IDS, TIMES = ("_id",), ("_at", "_date", "_timestamp")


def pack_text(c: Column) -> Column:
    """A text as bytes: 32 leading hexadecimal digits, or those of a time, at half their length."""
    head = F.substring(c, 1, DIGITS)
    return (F.when(head.rlike(f"^[0-9a-f]{{{DIGITS}}}$"),
                   F.concat(F.lit(HEX), F.unhex(head), F.substring(c, DIGITS + 1, REST).cast("binary")))
            .when(c.rlike(TIME), F.concat(F.lit(CLOCK), F.unhex(F.translate(c, "-: ", ""))))
            .when(c.isNotNull(), F.concat(F.lit(WHOLE), c.cast("binary"))))


def unpack_text(c: Column) -> Column:
    """The text that ``pack_text`` was given."""
    kind, half = F.substring(c, 1, 1), DIGITS // 2
    return (F.when(kind == F.lit(HEX),
                   F.concat(F.lower(F.hex(F.substring(c, 2, half))), F.substring(c, half + 2, REST).cast("string")))
            .when(kind == F.lit(CLOCK), F.regexp_replace(F.hex(F.substring(c, 2, REST)), *TIME_PARTS))
            .otherwise(F.substring(c, 2, REST).cast("string")))


def pack_columns(df: DataFrame, endings: tuple[str, ...] = IDS) -> DataFrame:
    """``df`` with its text columns of these endings as bytes."""
    return df.select(*[pack_text(F.col(n)).alias(n) if n.endswith(endings) and kind == "string" else F.col(n)
                       for n, kind in df.dtypes])


def unpack_columns(df: DataFrame, endings: tuple[str, ...] = IDS) -> DataFrame:
    """``df`` with the columns that ``pack_columns`` changed as texts again."""
    return df.select(*[unpack_text(F.col(n)).alias(n) if n.endswith(endings) and kind == "binary" else F.col(n)
                       for n, kind in df.dtypes])


def id_text(df: DataFrame, name: str) -> Column:
    """An id column of ``df`` as text, packed or not."""
    return unpack_text(F.col(name)) if dict(df.dtypes)[name] == "binary" else F.col(name)
