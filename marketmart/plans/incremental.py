"""The star schema kept current as new export lines arrive, and erasure of people from it.

Lines arrive in named batches.  Everything is kept in one set of tables under the state folder:

* the lines of all batches, by source table, and the newest version of the two lookups;
* ``batch/<name>`` for every batch recorded, so that one offered again is not applied twice;
* ``new/<table>``, the lines recorded but not merged yet;
* the ten star tables, as rows with the number of the run that computed them.

A run records its batch, then recomputes the rows of the keys that new lines touch (customers,
sellers, products, zip prefixes, orders) from all lines seen so far and adds them to the star
tables, where the latest run of a key counts.  Lines, star tables and record change in one step,
so a run stopped anywhere is completed by the next one without loss or double counting, and the
tables always equal a full build over the lines of all batches seen so far.  A new version of a
lookup rebuilds the table that depends on it.  A table of many runs is compacted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketmart import functions as mf
from marketmart.functions.packing import pack_columns, unpack_columns
from marketmart.plans import star
from marketmart.schemas import LINE_TABLES, STAR_TABLES, source_schema, star_schema
from marketmart.sources.raw import _union
from marketmart.sources.releases import TableSet

# The lookups and the star table that depends on each.
LOOKUPS = {"category_translation": "dim_product", "review_lexicon": "dim_review"}
# The key by which each star table is recomputed, and the sources read for it.
KEYS = {
    "dim_customer": ("customer_id", ["buyers"]),
    "dim_seller": ("seller_id", ["sellers"]),
    "dim_product": ("product_id", ["products"]),
    "dim_date": ("date_key", ["shop_orders"]),
    "dim_time": ("time_key", ["shop_orders"]),
    "dim_geolocation": ("zip_code_prefix", ["geolocation"]),
    "dim_order": ("order_id", ["shop_orders"]),
    "dim_review": ("order_id", ["order_reviews", "order_lines"]),
    "fact_order_item": ("order_id", ["order_lines", "shop_orders", "order_payments"]),
    "fact_payment": ("order_id", ["order_payments"]),
}
# Runs that a star table holds before they are merged into one.
MAX_RUNS = 16


def _with_key(lines: DataFrame, key: str) -> DataFrame:
    """Source lines with the star table's key as a column."""
    if key == "zip_code_prefix":
        return lines.withColumn(key, mf.zip_prefix("geolocation_zip_code_prefix"))
    return lines


class StarRefresh:
    """Keeps the star tables under ``state_dir`` current with arriving source lines."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.store = TableSet(spark, state_dir)

    def lines(self, table: str) -> DataFrame:
        """Every line of a source table recorded so far, or the newest version of a lookup."""
        return self.store.read(table, source_schema(table))

    def table(self, name: str) -> DataFrame:
        """A star table as of the last run."""
        columns = star_schema(name)
        folders = self.store.folders().get(name, [])
        rows = self.store.read_folders(folders, star_schema(name).add("run", LongType()))
        if len(folders) > 1:
            newest = F.max("run").over(Window.partitionBy(KEYS[name][0]))
            rows = unpack_columns(pack_columns(rows).withColumn("newest", newest).where("run = newest"))
        return rows.select(*columns.fieldNames())

    def ingest(self, batch: Mapping[str, DataFrame], name: str) -> bool:
        """Record the lines of a batch, unless one of that name is recorded already."""
        known = self.store.folders()
        if f"batch/{name}" in known:
            return False
        changes = {f"batch/{name}": []}
        for table, rows in batch.items():
            added = self.store.write(rows.select(*source_schema(table).fieldNames()))
            changes[table] = [added] if table in LOOKUPS else [*known.get(table, []), added]
            changes[f"new/{table}"] = [*known.get(f"new/{table}", []), added]
        self.store.publish(changes)
        return True

    def _new_keys(self, name: str, new: Mapping[str, DataFrame]) -> DataFrame | None:
        """Keys of a star table that new lines touch."""
        key, tables = KEYS[name]
        parts = [_with_key(new[t], key).select(key) for t in tables if t in new]
        return _union(parts).where(F.col(key).isNotNull()).distinct() if parts else None

    def _recomputed(self, name: str, keys: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
        """The rows that a full build over ``sources`` gives for the keys."""
        key, tables = KEYS[name]
        limited = {t: _with_key(sources[t], key).join(keys, key, "left_semi") for t in tables}
        return unpack_columns(star.Star({**sources, **limited}).table(name))

    def apply(self) -> DataFrame:
        """Merge all recorded but unmerged lines into the star tables; rows per table."""
        known = self.store.folders()
        new = {t: pack_columns(self.store.read_folders(known[f"new/{t}"], source_schema(t)))
               for t in [*LINE_TABLES, *LOOKUPS] if known.get(f"new/{t}")}
        if new:
            sources = {t: pack_columns(self.lines(t)) for t in [*LINE_TABLES, *LOOKUPS]}
            run = F.lit(max(self.store.releases())).cast("bigint").alias("run")
            changes: dict[str, Sequence[str]] = {f"new/{t}": [] for t in new}
            for name in STAR_TABLES:
                if any(t in new and dependent == name for t, dependent in LOOKUPS.items()):
                    changes[name] = [self.store.write(unpack_columns(star.Star(sources).table(name)).select("*", run))]
                elif name in ("dim_date", "dim_time"):
                    if "shop_orders" in new:
                        rows = star.Star({"shop_orders": new["shop_orders"]}).table(name)
                        changes[name] = [*known.get(name, []), self.store.write(rows.select("*", run))]
                elif (keys := self._new_keys(name, new)) is not None:
                    rows = self._recomputed(name, keys, sources)
                    changes[name] = [*known.get(name, []), self.store.write(rows.select("*", run))]
            self.store.publish(changes)
            self.compact(MAX_RUNS)
        return self.counts()

    def run(self, batch: Mapping[str, DataFrame], name: str) -> DataFrame:
        """Record a batch and bring the star tables up to date; rows per table."""
        self.ingest(batch, name)
        return self.apply()

    def compact(self, max_runs: int = 1) -> None:
        """Merge the runs of every star table that holds more than ``max_runs``.

        Files of the release before stay until the next time, for readers that began with it.
        """
        full = [t for t in STAR_TABLES if len(self.store.folders().get(t, [])) > max_runs]
        if full:
            self.store.publish({t: [self.store.write(self.table(t).withColumn("run", F.lit(0).cast("bigint")))]
                                for t in full})
            self.store.discard_unused(keep=2)

    def counts(self) -> DataFrame:
        """Rows of each star table, as plain values that later runs don't change."""
        rows = _union([self.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(t).alias("table_name"), "row_count") for t in STAR_TABLES])
        return self.spark.createDataFrame(rows.collect(), rows.schema)

    def _stored(self, keys: DataFrame) -> DataFrame:
        return self.store.read_folders([self.store.write(keys.distinct())], keys.schema)

    def erase_customers(self, people: DataFrame) -> DataFrame:
        """Erase the people named in column ``customer_unique_id`` and everything about their orders.

        Their customer rows go, with the orders of these customers and the lines, payments and
        reviews of these orders, from the recorded lines and from the star tables.  All tables
        change in one step.  Then the folders that held the erased rows are removed.  If an
        earlier process wrote some of them, they are still there and an error names them: the
        erasure is complete once they are removed.

        Returns the rows of each star table before and after.
        """
        before = {r.table_name: r.row_count for r in self.apply().collect()}
        people = people.select("customer_unique_id").distinct()
        lines = {t: self.lines(t) for t in [*LINE_TABLES, *LOOKUPS]}
        # stored beside the tables, so that these ids are removed with the erased rows
        customers = self._stored(lines["buyers"].join(people, "customer_unique_id", "left_semi").select("customer_id"))
        orders = self._stored(lines["shop_orders"].join(customers, "customer_id", "left_semi").select("order_id"))
        gone = {"buyers": people, "shop_orders": customers, "order_lines": orders, "order_payments": orders,
                "order_reviews": orders}
        changes = {t: [self.store.write(lines[t].join(keys, keys.columns, "left_anti"))] for t, keys in gone.items()}
        left = {**lines, **{t: self.store.read_folders(f, source_schema(t)) for t, f in changes.items()}}
        for name, (key, tables) in KEYS.items():
            if not set(tables) & set(gone):
                continue
            if name in ("dim_date", "dim_time"):
                rows = star.Star(left).table(name)
            else:
                keys = customers if key == "customer_id" else orders
                rows = self.table(name).join(keys, key, "left_anti").unionByName(self._recomputed(name, keys, left))
            changes[name] = [self.store.write(rows.withColumn("run", F.lit(0).cast("bigint")))]
        self.store.publish(changes)
        if still_there := self.store.discard_unused():
            raise RuntimeError(f"remove these folders to complete the erasure: {still_there}")
        after = {r.table_name: r.row_count for r in self.counts().collect()}
        return self.spark.createDataFrame([(t, before[t], after[t]) for t in STAR_TABLES],
                                          "table_name string, rows_before bigint, rows_after bigint")
