"""Exact global rank without sorting the whole table in one task.

``count_smaller`` adds to each row the number of rows whose value is strictly smaller.
A plain ``rank()`` over an unpartitioned window would pull every row into a single
task; here the distinct values are counted (partial aggregation), cut into value ranges
at approximate quantiles, ranked inside each range by a partitioned window, and offset
by the counts of all earlier ranges (a table of at most ``ranges`` rows).  The result
is exact; the quantiles only balance the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_of_values(df: DataFrame, value_col: str, ranges: int = 64) -> DataFrame:
    """One row per distinct non-null value: ``smaller`` rows have a strictly smaller value,
    ``total`` rows have a value at all."""
    v = F.col(value_col)
    counts = df.where(v.isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(counts.withColumn("_d", v.cast("double"))
                        .approxQuantile("_d", probs, 0.001)))
    edges = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast(
        "array<double>")
    bucketed = counts.withColumn(
        "_b", F.size(F.filter(edges, lambda e: e < v.cast("double"))))
    before = Window.partitionBy("_b").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_in", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    totals = bucketed.groupBy("_b").agg(F.sum("_c").alias("_bt"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``ranges`` rows: one per value range.
    offsets = totals.select(
        "_b", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_bt").over(Window.partitionBy()).alias("total"))
    return (within.join(F.broadcast(offsets), "_b")
            .select(value_col, (F.col("_off") + F.col("_in")).cast("bigint").alias("smaller"),
                    F.col("total").cast("bigint")))


def count_smaller(df: DataFrame, value_col: str, out_col: str = "smaller",
                  ranges: int = 64) -> tuple[DataFrame, F.Column]:
    """Return ``df`` with ``out_col`` added, and a column holding the non-null row total.

    Rows with a null value get a null count and are not counted for others.
    """
    ranked = rank_of_values(df, value_col, ranges).select(
        value_col, F.col("smaller").alias(out_col), F.col("total").alias(f"{out_col}_total"))
    return df.join(ranked, value_col, "left"), F.col(f"{out_col}_total")
