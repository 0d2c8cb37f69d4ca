"""Row-position and whole-result steps: keep-first, edge trimming, shares, top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookups whose estimated size is at most this many bytes may be broadcast to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def _ordered(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    # row_number() == 1 plans as a WindowGroupLimit, which also runs before the
    # shuffle, so each map task sends at most one row per key.
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "src_line") -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (the first exported)."""
    return _ordered(df, keys, [F.col(order_col).asc()])


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str = "src_line") -> DataFrame:
    """One row per key: the one with the largest ``order_col`` (the latest version)."""
    return _ordered(df, keys, [F.col(order_col).desc()])


def trim_edge_months(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Drop the earliest and the latest month present; two or fewer months leave none.

    Runs on an already grouped monthly series, whose size is bounded by the time span,
    so the single-partition window is cheap.
    """
    w = Window.partitionBy()
    m = F.col(month_col)
    return (df.withColumn("_lo", F.min(m).over(w)).withColumn("_hi", F.max(m).over(w))
            .filter((m > F.col("_lo")) & (m < F.col("_hi"))).drop("_lo", "_hi"))


def share_of_total(value: str | Column, partition: Sequence[str] = ()) -> Column:
    """100 * value / total of value over the partition (whole result by default).

    The division is done in double; a zero or null total gives null.
    """
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v).over(Window.partitionBy(*partition))
    return F.try_divide(F.lit(100.0) * v.cast("double"), total.cast("double"))


def rank_desc(value: str, partition: Sequence[str]) -> Column:
    """1 + number of rows of the partition with a strictly larger value."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc()))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first n rows in the given order (plans as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan; for scans, filters and projections of
    files it is an upper bound of the data read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_lookup(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a lookup for broadcast only when its estimated size is at most ``max_bytes``.

    A larger lookup is returned unmarked: the planner then uses a shuffle join, which
    adaptive execution may still turn into a broadcast from the sizes seen at run time.
    Checking costs no Spark job.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df



def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint folder and
    return the table read back.

    Later queries over the result read columnar files with column pruning and filter
    pushdown, instead of recomputing ``df``; nothing is left in the session cache.
    """
    from marketmart.session import job_folder

    path = job_folder(df.sparkSession, f"tables/{label}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
