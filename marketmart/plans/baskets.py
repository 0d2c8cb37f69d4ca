"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.operators.frames import write_and_read

# Products of one order that meet within one task; a larger order is cut into blocks.
BLOCK = 256


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(order_id, a, b) with a < b for every two products of an order.

    ``baskets`` holds each (order_id, product_id) once.  The products of an order are dealt to
    blocks, and every two blocks meet under a key of their own, so that an order with thousands of
    products is paired by many tasks.
    """
    sizes = write_and_read(baskets.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1")
                           .select("order_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "basket_sizes")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = (baskets.join(sizes, "order_id").withColumn("own", own)
             .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("order_id", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
                     "own", "product_id"))
    key = ["order_id", "low", "high"]
    left = dealt.select(*key, F.col("own").alias("own_a"), F.col("product_id").alias("a"))
    right = dealt.select(*key, F.col("own").alias("own_b"), F.col("product_id").alias("b"))
    # where two different blocks meet, the products within each have met elsewhere
    return left.join(right, key).where("a < b and (low = high or own_a != own_b)").select("order_id", "a", "b")


def product_association_rules(order_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Support, confidence and lift of products bought together in ``min_orders`` orders or more.

    A basket is the set of products of one order.  Products in fewer baskets are dropped before
    pairs are made, as no pair of theirs can be frequent enough.
    """
    baskets = write_and_read(order_lines.select("order_id", "product_id").distinct(), "baskets")
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    counts = write_and_read(baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
                            .where(F.col("orders") >= min_orders), "product_orders")
    pairs = write_and_read(
        basket_pairs(baskets.join(counts, "product_id").select("order_id", "product_id"))
        .groupBy("a", "b").agg(F.count("*").alias("pair_orders")).where(F.col("pair_orders") >= min_orders), "pairs")
    side = lambda c: counts.select(F.col("product_id").alias(c), F.col("orders").alias(f"orders_{c}"))
    known = pairs.join(side("a"), "a").join(side("b"), "b")
    rule = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"),
                                 F.col(f"orders_{a}").alias("own"), F.col(f"orders_{b}").alias("other"))
    both = known.select("pair_orders", F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("rule"))
    n = F.col("pair_orders")
    return both.select("rule.product_id", "rule.other_product_id", "pair_orders", (n / total).alias("support"),
                       (n / F.col("rule.own")).alias("confidence"),
                       (n * F.lit(total) / (F.col("rule.own") * F.col("rule.other"))).alias("lift"))
