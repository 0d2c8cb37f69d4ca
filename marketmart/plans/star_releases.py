"""Releasing builds of the star schema, comparing them, and going back to an earlier one.

All ten tables of a build are released in one step, so a reader who opens them finds one build.
The build before stays stored: reports that began on it end on it, and ``roll_back`` makes it
current again without rebuilding anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.schemas import STAR_TABLES, star_schema
from marketmart.sources.releases import TableSet


def release(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Store a build and make it current; returns its release number.

    Files of builds older than the one before are removed if this process wrote them.
    """
    store = TableSet(spark, root)
    number = store.publish({t: [store.write(tables[t].select(*star_schema(t).fieldNames()))] for t in STAR_TABLES})
    store.discard_unused(keep=2)
    return number


def read_release(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """The ten tables of one build, the current one if no number is given."""
    store = TableSet(spark, root)
    folders = store.folders(number)  # looked up once, so that a switch in between can't mix builds
    return {t: store.read_folders(folders[t], star_schema(t)) for t in STAR_TABLES}


def roll_back(spark: SparkSession, root: str, number: int | None = None) -> int:
    """Make an earlier build current again, by default the one before; returns the new release."""
    store = TableSet(spark, root)
    if number is None:
        if len(store.releases()) < 2:
            raise ValueError(f"no earlier build in {root}")
        number = store.releases()[-2]
    return store.publish(store.folders(number))


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return {t: tables[t].agg(F.count(F.lit(1))).first()[0] for t in STAR_TABLES}


def diff_builds(older: Mapping[str, DataFrame], newer: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Rows of two builds that have no equal in the other, written to ``folder/<table>``.

    Equal rows are paired one to one, nulls being equal, so a row that one build holds more often
    counts as often as it is left over.  Column ``change`` of the files says 'added' or 'removed'.
    Each table is counted by whole rows, partly before its only shuffle.
    """
    spark = older[STAR_TABLES[0]].sparkSession
    before, after, out = row_counts(older), row_counts(newer), []
    for t in STAR_TABLES:
        columns = star_schema(t).fieldNames()
        both = older[t].select(*columns, F.lit(-1).alias("_n")).union(newer[t].select(*columns, F.lit(1).alias("_n")))
        left = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
        change = F.when(F.col("_n") > 0, "added").otherwise("removed")
        path = f"{folder.rstrip('/')}/{t}"
        (left.withColumn("change", F.explode(F.array_repeat(change, F.abs("_n").cast("int")))).drop("_n")
         .write.parquet(path))
        found = {r["change"]: r["count"] for r in spark.read.parquet(path).groupBy("change").count().collect()}
        removed, added = found.get("removed", 0), found.get("added", 0)
        out.append((t, before[t], after[t], before[t] - removed, removed, added))
    return spark.createDataFrame(out, "table_name string, older_rows bigint, newer_rows bigint, unchanged_rows bigint, "
                                      "removed_rows bigint, added_rows bigint")
