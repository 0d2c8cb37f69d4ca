"""Conversations from messages that quote each other.

Lines that start with ``>`` are quotes, one ``>`` for each level.  Neighbouring lines of one
level form a passage.  Passages of the first level and each of their lines are normalised (case
and white space) and joined to the messages of the thread that say the same.  A message replies
to the earlier one that holds most of the lines it quotes, the latest of equals.  Texts come out
without quotes.

Replies form conversations: each begins with a message that answers none, its root.

Messages have ``thread``, ``position`` (the order in which they came) and ``text``; a reply
follows what it quotes, so that the order by position is also the reply order.  Null texts
have no lines, null threads or positions are never linked, and rows that repeat a position
are each kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.frames import write_and_read

QUOTED = r"^\s*((?:>\s?)+)"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _lines(text: Column) -> Column:
    """array<struct<level, line>>: quote level and content of every line."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, QUOTED, 1), r"\s", "")).alias("level"),
        F.regexp_replace(x, QUOTED, "").alias("line")))


def _passages(lines: Column) -> Column:
    """array<struct<level, text>>: neighbouring lines of one level joined."""
    start = F.array().cast("array<struct<level:int,text:string>>")

    def add(done: Column, x: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(x["level"].alias("level"), F.concat_ws("\n", last["text"], x["line"]).alias("text"))
        fresh = F.struct(x["level"].alias("level"), x["line"].alias("text"))
        return F.when(last["level"] == x["level"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(fresh)))

    return F.aggregate(lines, start, add)


def parse(messages: DataFrame) -> DataFrame:
    """thread, position, own text without quotes, and the passages quoted with their levels."""
    passages = messages.select("thread", "position", _passages(_lines(F.col("text"))).alias("passages"))
    part = lambda own: F.filter("passages", lambda p: (p["level"] == 0) == F.lit(own))
    return passages.select("thread", "position",
                           F.trim(F.array_join(part(True)["text"], "\n")).alias("own"),
                           part(False).alias("quotes"))


def link(messages: DataFrame) -> DataFrame:
    """thread, position, reply_to (position of the message quoted, or null), quote_levels and
    text without quotes."""
    parsed = parse(messages)
    # messages that say the same are joined once; the latest one before each reply is found below
    spoken = parsed.where("own != '' and position is not null").select(
        "thread", "position", F.sha2("own", 256).alias("saying"), "own")
    said = (spoken.dropDuplicates(["thread", "saying"])
            .select("thread", "saying", F.explode(F.array_distinct(F.transform(
                F.concat(F.array("own"), F.split("own", "\n")), _normal))).alias("text"))
            .where("text != ''").withColumn("hash", F.xxhash64("text")))
    lines = F.filter(F.transform(F.split("quote.text", "\n"), _normal), lambda x: x != "")
    unit = lambda text, size, whole: F.struct(text.alias("text"), size.alias("size"), F.lit(whole).alias("whole"))
    quoted = (parsed.select("thread", "position", F.posexplode("quotes").alias("passage", "quote"))
              .where("quote.level = 1")
              .select("thread", "position", "passage", F.explode(F.concat(
                  F.transform(lines, lambda x: unit(x, F.lit(1), False)),
                  F.array(unit(_normal(F.col("quote.text")), F.size(lines), True)))).alias("unit"))
              .select("thread", "position", "passage", "unit.*").where("text != ''")
              .withColumn("hash", F.xxhash64("text")))
    # the text decides, the hash only deals out the rows; a passage found whole may be wrapped anew
    held = (quoted.join(said, ["thread", "hash", "text"]).groupBy("thread", "position", "saying", "passage")
            .agg(F.greatest(F.sum(F.when(~F.col("whole"), F.col("size"))),
                            F.max(F.when(F.col("whole"), F.col("size")))).alias("held"))
            .groupBy("thread", "position", "saying").agg(F.sum("held").alias("held")))
    # at one position the reply comes first, so that it never finds itself
    so_far = Window.partitionBy("thread", "saying").orderBy("position", F.col("held").isNull())
    replies = (held.withColumn("source", F.lit(None))
               .unionByName(spoken.select("thread", "position", "saying", F.lit(None).alias("held"),
                                          F.col("position").alias("source")))
               .withColumn("source", F.last("source", ignorenulls=True).over(so_far))
               .where("held is not null and source is not null")
               .groupBy("thread", "position").agg(F.max(F.struct("held", "source"))["source"].alias("reply_to")))
    return (parsed.join(replies, ["thread", "position"], "left")
            .select("thread", "position", "reply_to",
                    F.coalesce(F.array_max(F.col("quotes.level")), F.lit(0)).alias("quote_levels"),
                    F.col("own").alias("text")))


def conversations(messages: DataFrame) -> DataFrame:
    """The linked messages with ``root``, the position of their conversation's first message,
    and ``place``, their place in its reply order from 1 on."""
    linked = write_and_read(link(messages), "linked_messages")
    # every step doubles the number of replies that a root lies back; roots found are settled
    pending = write_and_read(linked.where("reply_to is not null")
                             .select("thread", "position", F.col("reply_to").alias("root")).distinct(), "roots")
    settled = []
    while True:
        above = reduce(DataFrame.union, settled, pending).select(
            "thread", F.col("position").alias("root"), F.col("root").alias("higher"))
        step = write_and_read(pending.join(above, ["thread", "root"], "left"), "roots")
        settled.append(step.where("higher is null").select("thread", "position", "root"))
        pending = step.where("higher is not null").select("thread", "position", F.col("higher").alias("root"))
        if pending.isEmpty():
            break
    roots = reduce(DataFrame.union, settled)
    order = Window.partitionBy("thread", "root").orderBy("position")
    return (linked.join(roots, ["thread", "position"], "left")
            .withColumn("root", F.coalesce("root", "position"))
            .withColumn("place", F.when(F.col("thread").isNull() | F.col("position").isNull(), 1)
                        .otherwise(F.rank().over(order))))
