"""Connected components of items that share a group (e.g. products bought in one order).

Min-label propagation over the item-group membership graph with pointer jumping:

1. every item starts with its own id as label;
2. a group takes the smallest label of its items, an item the smallest label of its
   groups (two joins and two aggregations, all partial-aggregated, so a hot item or a
   hot label never gathers in one task before its map-side combine);
3. each item then jumps to its label's label, which halves path lengths;
4. repeat until no label changes.

Labels only decrease, so the result is the smallest item id of each component.  Every
step's result is stored as a table in the session's shared checkpoint folder.  That cuts the
lineage, so a lost executor recomputes at most one step, and lets adaptive execution split the
joins where one item, group or label holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.operators.frames import write_and_read


def connected_components(memberships: DataFrame, item_col: str, group_col: str) -> DataFrame:
    """Return (item, component_id, component_size) for every item of ``memberships``."""
    pairs = write_and_read(
        memberships.select(F.col(item_col).alias("item"), F.col(group_col).alias("grp"))
        .where(F.col("item").isNotNull() & F.col("grp").isNotNull()).distinct(), "memberships")
    labels = write_and_read(pairs.select("item").distinct().withColumn("label", F.col("item")), "labels")

    while True:
        group_label = write_and_read(pairs.join(labels, "item")
                                     .groupBy("grp").agg(F.min("label").alias("glabel")), "group_labels")
        item_label = write_and_read(pairs.join(group_label, "grp")
                                    .groupBy("item").agg(F.min("glabel").alias("label")), "item_labels")
        parent = item_label.select(F.col("item").alias("label"),
                                   F.col("label").alias("parent_label"))
        jumped = write_and_read(item_label.join(parent, "label", "left")
                                .select("item", F.least("label", F.coalesce("parent_label", "label"))
                                        .alias("label")), "labels")
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "item")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break

    sizes = write_and_read(labels.groupBy("label").agg(F.count("*").alias("component_size")), "component_sizes")
    return (labels.join(sizes, "label")
            .select(F.col("item").alias(item_col), F.col("label").alias("component_id"),
                    "component_size"))
