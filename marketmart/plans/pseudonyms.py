"""A copy of the star schema for others, with pseudonyms instead of ids and without free text."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.schemas import STAR_TABLES, star_schema
from marketmart.sources.raw import _union

# What each id column identifies; equal ids of one kind get equal pseudonyms in every table.
KINDS = {"order_id": "order", "customer_id": "customer", "customer_unique_id": "person", "product_id": "product",
         "seller_id": "seller", "review_id": "review"}
# Ids made of an order's id and a number within the order.
COMPOSED = ["order_item_id", "payment_id"]
FREE_TEXT = ["review_comment_title", "review_comment_message"]


def pseudonym(value: Column, kind: str, secret: str) -> Column:
    """HMAC-SHA256 of an id, keyed with the secret and the kind of id; null stays null.

    Without the key, trying all known ids leads nowhere.  The key stands in the query plan, so plans
    and event logs of this job need the same care as the secret.
    """
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def _copied(name: str, secret: str) -> Column:
    c = F.col(name)
    if name in KINDS:
        return pseudonym(c, KINDS[name], secret).alias(name)
    if name in COMPOSED:
        return F.concat(pseudonym(F.col("order_id"), "order", secret), F.lit("_"), F.substring_index(c, "_", -1)).alias(name)
    return (F.lit(None).cast("string") if name in FREE_TEXT else c).alias(name)


def pseudonymise_star(tables: Mapping[str, DataFrame], secret: str, folder: str) -> DataFrame:
    """Write the copy of the ten tables to ``folder/<table>``; rows and distinct ids per id column."""
    if not secret:
        raise ValueError("the secret is empty")
    spark, report = tables[STAR_TABLES[0]].sparkSession, []
    for t in STAR_TABLES:
        names = star_schema(t).fieldNames()
        path = f"{folder.rstrip('/')}/{t}"
        tables[t].select(*[_copied(c, secret) for c in names]).write.parquet(path)
        copy = spark.read.parquet(path)
        report += [copy.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(c).alias("distinct_ids"))
                   .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "row_count", "distinct_ids")
                   for c in names if c.endswith("_id")]
    return _union(report)
