"""Upserting export lines into current-state tables.

A later export line of a key replaces an earlier one: the current row of a key is the one with
the largest ``src_line`` among everything applied so far.  Because the rule depends only on line
numbers, applying the same lines again, in other batches or in another arrival order leaves the
current state unchanged, and a late old line never overwrites a newer one.

A merge only adds the new versions to the table; readers choose the current one.  ``compact``
drops the versions that others replace, which readers don't notice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmart import functions as mf
from marketmart.operators.frames import keep_first, keep_last
from marketmart.schemas import ORDER_TIMES, struct
from marketmart.sources.releases import TableSet

ORDER_STATE = struct(
    "order_id string, customer_id string, order_status string, "
    + ", ".join(f"{c} timestamp_ntz" for c in ORDER_TIMES) + ", src_line bigint")
CUSTOMER_STATE = struct(
    "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
    "customer_city string, customer_state string, src_line bigint")
VERSIONS = "versions"


def order_versions(shop_orders: DataFrame) -> DataFrame:
    """Order export lines in current-state form: ids, status, parsed times, src_line."""
    return shop_orders.select("order_id", "customer_id", "order_status",
                              *[mf.parse_timestamp(c).alias(c) for c in ORDER_TIMES],
                              "src_line")


def customer_versions(buyers: DataFrame) -> DataFrame:
    """Customer export lines in current-state form, with the integer zip prefix."""
    return buyers.select("customer_id", "customer_unique_id",
                         mf.zip_prefix("customer_zip_code_prefix")
                         .alias("customer_zip_code_prefix"),
                         "customer_city", "customer_state", "src_line")


def _chosen(versions: DataFrame, keys: Sequence[str], order: str, keep: str) -> DataFrame:
    return (keep_last if keep == "last" else keep_first)(versions, list(keys), order)


def current(spark: SparkSession, target: str, keys: Sequence[str], schema: StructType,
            order: str = "src_line", keep: str = "last") -> DataFrame:
    """The current row of every key of the table at ``target``."""
    return _chosen(TableSet(spark, target).read(VERSIONS, schema), keys, order, keep)


def upsert(spark: SparkSession, updates: DataFrame, target: str, keys: Sequence[str],
           schema: StructType, order: str = "src_line", keep: str = "last") -> DataFrame:
    """Add ``updates`` to the versions at ``target`` and return the new current state.

    ``keep='last'`` lets the largest ``order`` value of a key count, ``'first'`` the smallest.
    Repeated lines are stored once.
    """
    store = TableSet(spark, target)
    added = store.write(updates.select(*schema.fieldNames()).distinct())
    store.publish({VERSIONS: [*store.folders().get(VERSIONS, []), added]})
    return current(spark, target, keys, schema, order, keep)


def compact(spark: SparkSession, target: str, keys: Sequence[str], schema: StructType,
            order: str = "src_line", keep: str = "last") -> tuple[int, int]:
    """Drop replaced versions and their files; return the number of versions before and after.

    The versions left are written beside the old ones and take their place in one step, so a
    stop at any point loses nothing.  Versions that arrive meanwhile stay.
    """
    store = TableSet(spark, target)
    old = store.folders().get(VERSIONS, [])
    versions = store.read_folders(old, schema)
    stored = versions.select(*keys, order).distinct().count()
    merged = store.write(_chosen(versions, keys, order, keep))
    now = store.folders().get(VERSIONS, [])
    store.publish({VERSIONS: [merged, *[f for f in now if f not in old]]})
    store.discard_unused()
    return stored, store.read_folders([merged], schema).agg(F.count(F.lit(1))).first()[0]


def merge_order_updates(spark: SparkSession, shop_orders: DataFrame, target: str) -> DataFrame:
    """Apply order export lines to the current-state order table at ``target``."""
    return upsert(spark, order_versions(shop_orders), target, ["order_id"], ORDER_STATE)


def merge_customer_updates(spark: SparkSession, buyers: DataFrame, target: str) -> DataFrame:
    """Apply customer export lines to the current-state customer table at ``target``."""
    return upsert(spark, customer_versions(buyers), target, ["customer_id"], CUSTOMER_STATE)


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    return current(spark, target, ["order_id"], ORDER_STATE)


def compact_current_tables(spark: SparkSession, orders: str, customers: str) -> DataFrame:
    """Compact the order and customer tables at the given folders; versions before and after."""
    rows = [("orders", *compact(spark, orders, ["order_id"], ORDER_STATE)),
            ("customers", *compact(spark, customers, ["customer_id"], CUSTOMER_STATE))]
    return spark.createDataFrame(rows, "table_name string, stored_rows bigint, kept_rows bigint")
