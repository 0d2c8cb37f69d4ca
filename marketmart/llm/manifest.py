"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf, the SHA-256 of its columns.  The leaves of a group (say, a language) are
ordered by a key, and every two consecutive nodes become one until one is left, the root of the
group; a last node without a partner is hashed alone.  The roots of the groups form the root of
the dataset in the same way.  The proof of a row lists, level by level, the digests to the left
and to the right of its own node: with them its leaf folds to the root, and any change to the row
gives another root.

1. Leaves are numbered within their group: they are dealt out by ranges of group and key, counted
   by range, and numbered from the count of all ranges before.
2. The number of a leaf splits into digits of ``DIGIT`` tree levels each.  Digit after digit is
   grouped away, and the children nest as structs in their parent, each with its path to it.  The
   digits of a block of ``BLOCK`` leaves need one shuffle, and a row holds at most one block.
3. The roots of the blocks are leaves of a smaller tree, until a group has one block.  Its paths
   join the blocks, one row each.
4. Each block explodes into its leaves with their whole proofs, without joins.

Null groups and keys come first.  Rows with equal group and key are ordered by their leaf, so equal
rows are leaves of their own whose order makes no difference.  An empty table has no rows and no
root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.frames import write_and_read

DIGIT = 5  # tree levels that one digit of the row number stands for
BLOCK = 1 << (2 * DIGIT)
PATH = "array<struct<before:string,after:string>>"


def leaf(*columns: str | Column) -> Column:
    """Digest of a row: each column as its length in bytes, a colon and its text, nulls as ``-``."""
    def part(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def fold(start: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of the digests in a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """Stored rows (grp, key, hash, n, item) with their ``number`` within the group, from 0, and the
    ``total`` of the group."""
    order = [F.col(c).asc_nulls_first() for c in ("grp", "key", "hash", "n")]
    dealt = write_and_read(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy("grp", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = write_and_read(sizes.select(
        "grp", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
        F.sum("size").over(Window.partitionBy("grp")).alias("total")), "offsets")
    place = F.row_number().over(Window.partitionBy("grp", "part").orderBy(*order[1:]))
    return (dealt.withColumn("place", place).join(offsets, ["grp", "part"])
            .select("grp", "total", "hash", "item", (F.col("offset") + F.col("place") - 1).alias("number")))


def _grouped_away(nodes: DataFrame, keys: Sequence[str], digit: str, levels: Column) -> DataFrame:
    """Nodes that differ only in ``digit`` become the ``children`` of one node.

    ``levels`` tells how many tree levels stand above the children; at most ``DIGIT`` are built
    here.  Each child gets its path through them.
    """
    out = (nodes.groupBy(*keys, "total").agg(F.array_sort(F.collect_list(F.struct(digit, "hash", "item"))).alias("found"))
           .withColumn("level_0", F.col("found.hash")))
    for k in range(DIGIT):
        below = F.col(f"level_{k}")
        pairs = F.transform(F.sequence(F.lit(0), F.expr(f"(size(level_{k}) - 1) div 2").cast("int")), lambda i: F.sha2(
            F.concat(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))), 256))
        out = out.withColumn(f"level_{k + 1}", F.when(levels > k, pairs).otherwise(below))

    def path(i: Column) -> Column:
        steps = []
        for k in range(DIGIT):
            at, nodes = F.shiftright(i, k), F.col(f"level_{k}")
            odd = at.bitwiseAND(F.lit(1)) == 1
            steps.append(F.struct(F.when(odd, F.get(nodes, at - 1)).otherwise("").alias("before"),
                                  F.when(odd, "").otherwise(F.coalesce(F.get(nodes, at + 1), F.lit(""))).alias("after")))
        return F.slice(F.array(*steps), F.lit(1), F.greatest(F.lit(0), F.least(F.lit(DIGIT), levels)))

    children = F.transform("found", lambda child, i: F.struct(path(i).alias("path"), child["item"].alias("item")))
    return out.select(*keys, "total", F.get(f"level_{DIGIT}", F.lit(0)).alias("hash"), children.alias("item"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(grp, block, top, above, item): nested blocks of numbered nodes, the root of their group and
    the path from the block to it."""
    levels = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0).cast("int")
    cut = (nodes.withColumn("block", F.shiftright("number", 2 * DIGIT))
           .withColumn("high", F.shiftright("number", DIGIT)).withColumn("low", F.col("number"))
           .repartition("grp", "block"))
    nested = _grouped_away(cut, ["grp", "block", "high"], "low", levels)
    stored = write_and_read(_grouped_away(nested, ["grp", "block"], "high", levels - DIGIT), "blocks")
    most = stored.agg(F.max("total")).first()[0] or 0
    if most <= BLOCK:
        return stored.select("grp", "block", F.col("hash").alias("top"), F.array().cast(PATH).alias("above"), "item")
    upper = _leaves(_blocks(stored.select(
        "grp", F.col("block").alias("number"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"), "hash",
        F.col("block").alias("item"))))
    return stored.drop("hash").join(upper.withColumnRenamed("item", "block"), ["grp", "block"]).select(
        "grp", "block", "top", F.col("path").alias("above"), "item")


def _leaves(blocks: DataFrame) -> DataFrame:
    """(grp, top, path, item) for every leaf of nested blocks."""
    return (blocks.withColumn("high", F.explode("item")).withColumn("low", F.explode("high.item"))
            .select("grp", "top", F.concat("low.path", "high.path", "above").alias("path"), "low.item"))


def prove(rows: DataFrame, columns: Sequence[str], group: str, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` (by default the key) of every row with its leaf, subroot, root and proof.

    The leaf covers ``columns``.  ``group`` and ``key`` place the row in the tree.
    """
    # a null group comes first, before the empty text
    place = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp")
    leaves = write_and_read(rows.select(
        place, F.col(key).alias("key"), leaf(*columns).alias("hash"), F.monotonically_increasing_id().alias("n"),
        F.struct(*[F.col(c) for c in keep or [key]]).alias("kept")), "leaves")
    blocks = write_and_read(_blocks(_numbered(leaves.select(
        "grp", "key", "hash", "n", F.struct("hash", "kept").alias("item")))), "proved_blocks")
    # each group is a leaf of the tree above
    groups = blocks.where("block = 0").select(
        F.lit("").alias("grp"), F.col("grp").alias("key"), F.col("top").alias("hash"), F.lit(0).alias("n"),
        F.col("grp").alias("item"))
    tops = write_and_read(_leaves(_blocks(_numbered(groups))).select(
        F.col("item").alias("grp"), F.col("top").alias("root"), F.col("path").alias("last")), "groups")
    whole = (blocks.join(tops, "grp").withColumn("above", F.concat("above", "last"))
             .withColumn("high", F.explode("item")).withColumn("low", F.explode("high.item")))
    return whole.select("low.item.kept.*", F.col("low.item.hash").alias("leaf"), F.col("top").alias("subroot"), "root",
                        F.concat("low.path", "high.path", "above").alias("proof"))


def verify(proved: DataFrame, claimed: str) -> DataFrame:
    """``proved`` with the root that the leaf in column ``claimed`` folds to, and whether it is the
    true one."""
    return (proved.withColumn("folded_root", fold(F.col(claimed), F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
