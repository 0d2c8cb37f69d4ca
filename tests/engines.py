"""Helpers to run a query on Spark and its reference SQL on DuckDB and compare rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from marketmart.schemas import SOURCE_COLUMNS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_COLUMNS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """Rows only in Spark and only in DuckDB (after normalising numbers)."""
    a = normalized(spark_rows(spark_df))
    b = normalized(duck_rows(con, sql))
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return sum(a.values()), sum(b.values()), only_a[:limit], only_b[:limit]
