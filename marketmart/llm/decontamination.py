"""Benchmark decontamination: find test passages inside training documents.

Words are runs of digits, lower-cased ASCII letters and all non-ASCII characters.  Every
``n`` consecutive words of a benchmark item form a window; an item with fewer words is one
window.  A document word inside any occurrence of a window counts as hit.

The scan reads each document once and shuffles no text.  A window of ``n`` words always
holds one whole block of ``(n + 1) // 2`` words that starts at a multiple of that size in
the document, so only these aligned blocks are hashed and looked up in a hash set of all
such short runs of the benchmark.  Around the few blocks found, the full windows are
compared as text, so hash collisions can't cause a hit.

The benchmark's hash set travels inside the query plan, at most ``MAX_WINDOWS`` windows at a time.
A larger benchmark is cut into parts of that size.  The documents are scanned once for each part,
and the hits of all parts are put together by text.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.operators.frames import write_and_read

NGRAM = 13
MAX_WINDOWS = 200_000
# Everything that is not a digit, an ASCII letter or a non-ASCII character.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is referred to."""
    return F.transform(F.array(value), use)[0]


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, BREAKS), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, n: int = NGRAM) -> DataFrame:
    """(item_id, size, window): each item's windows as words joined by one space."""
    words = benchmark.select("item_id", _split(_ascii_lower(F.coalesce("text", F.lit("")))).alias("words"))
    size = F.least(F.size("words"), F.lit(n))
    return (words.where(F.size("words") > 0)
            .select("item_id", size.alias("size"), F.explode(F.transform(
                F.sequence(F.lit(1), F.size("words") - size + 1),
                lambda i: F.array_join(F.slice("words", i, size), " "))).alias("window"))
            .distinct())


class Windows:
    """The benchmark's distinct windows, in parts that the planner can hold."""

    def __init__(self, benchmark: DataFrame, n: int = NGRAM, max_windows: int = MAX_WINDOWS):
        self.table = benchmark_windows(benchmark, n)
        # capitals serve to find blocks: unlike small letters, none depends on its neighbours
        self.distinct = self.table.select("size", "window", F.upper("window").alias("capitals")).distinct()
        self.parts = max(1, math.ceil(self.distinct.count() / max_windows))

    def find(self, docs: DataFrame, text: Column) -> DataFrame:
        """``docs`` with a column ``_found``: struct<n_words, hits: array<struct<start, size,
        window>>>, the text's words and every occurrence of a window; null hits mean none."""
        if self.parts == 1:
            return docs.withColumn("_found", self._hits(text, 0))
        key = F.struct(F.xxhash64(text), F.xxhash64(text, F.lit(1)), F.octet_length(text))
        found = [write_and_read(docs.select(key.alias("_key"), self._hits(text, part)["hits"].alias("hits"))
                                .where(F.size("hits") > 0).distinct(), "benchmark_hits") for part in range(self.parts)]
        hits = (reduce(DataFrame.union, found).groupBy("_key")
                .agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("_hits")))
        return (docs.withColumn("_key", key).join(hits, "_key", "left")
                .withColumn("_found", F.struct(F.size(_split(text)).cast("long").alias("n_words"),
                                               F.col("_hits").alias("hits"))).drop("_key", "_hits"))

    def _hits(self, text: Column, part: int) -> Column:
        rows = self.distinct.where(F.pmod(F.xxhash64("window"), F.lit(self.parts)) == part).collect()
        known = [r.window for r in rows]
        by_size: dict[int, list[str]] = defaultdict(list)
        for r in rows:
            by_size[r.size].append(r.capitals)

        def found(words: Column) -> Column:
            starts = [self._candidates(words, size, windows) for size, windows in by_size.items()]
            every = F.concat(*starts) if starts else F.array().cast("array<struct<start:int,size:int>>")
            return F.struct(F.size(words).cast("long").alias("n_words"), _let(
                every, lambda s: F.when(F.size(s) > 0, verified(s))).alias("hits"))

        def verified(starts: Column) -> Column:
            return _let(_split(_ascii_lower(text)), lambda words: F.filter(
                F.transform(starts, lambda s: F.struct(
                    s["start"].alias("start"), s["size"].alias("size"),
                    F.array_join(F.slice(words, s["start"], s["size"]), " ").alias("window"))),
                lambda h: h["window"].isin(known)))

        return _let(_split(F.upper(text)), found)

    def _candidates(self, words: Column, size: int, windows: list[str]) -> Column:
        """Starts of windows that hold an aligned block known from the benchmark."""
        block = (size + 1) // 2
        runs = {" ".join(w[i:i + block]) for w in (x.split(" ") for x in windows)
                for i in range(size - block + 1)}
        known = F.filter(
            F.sequence(F.lit(0), F.floor(F.size(words) / block).cast("int")),
            lambda i: F.array_join(F.slice(words, i * block + 1, block), " ").isin(sorted(runs)))
        starts = F.flatten(F.transform(known, lambda i: F.sequence(
            i * block + 1 - (size - block), i * block + 1)))
        return F.transform(
            F.filter(F.array_distinct(starts), lambda s: (s >= 1) & (s + size - 1 <= F.size(words))),
            lambda s: F.struct(s.alias("start"), F.lit(size).alias("size")))


def scan(docs: DataFrame, windows: Windows, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``contamination``: struct<n_words, n_hit, windows>.

    ``windows`` holds the distinct benchmark windows found.  A null text has no words; a
    column of that name in ``docs`` is replaced.
    """
    covered = lambda hits: F.size(F.array_distinct(F.flatten(F.transform(
        hits, lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1)))))
    found = windows.find(docs, F.coalesce(F.col(text), F.lit("")))
    return found.withColumn("contamination", _let(F.col("_found"), lambda f: F.struct(
        f["n_words"].alias("n_words"),
        F.when(f["hits"].isNull(), 0).otherwise(covered(f["hits"])).cast("long").alias("n_hit"),
        F.when(f["hits"].isNull(), F.array().cast("array<string>"))
        .otherwise(F.array_distinct(f["hits"]["window"])).alias("windows")))).drop("_found")


def is_contaminated(share: int = 20) -> Column:
    """True where at least one word in ``share`` is hit."""
    c = F.col("contamination")
    return (c["n_hit"] > 0) & (share * c["n_hit"] >= c["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return scan(docs, Windows(benchmark), text).where(~is_contaminated()).select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the hit words taken out of contaminated texts; the words kept there are
    joined by one space, texts without a hit stay as they are."""
    value = F.coalesce(F.col(text), F.lit(""))

    def kept(hits: Column) -> Column:
        inside = F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1)))
        return _let(F.array_distinct(inside), lambda gone: F.array_join(F.filter(
            _split(value), lambda w, i: ~F.array_contains(gone, i + 1)), " "))

    return Windows(benchmark).find(docs, value).withColumn(text, _let(F.col("_found"), lambda f: F.when(
        F.size(f["hits"]) > 0, kept(f["hits"])).otherwise(F.col(text)))).drop("_found")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit words and the benchmark items found, for every document."""
    windows = Windows(tables.read(spark, source_dir, "benchmark"))
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    rows = (scan(docs, windows)
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "contamination.*",
                    is_contaminated().alias("contaminated")))
    items = windows.table.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    found = (rows.withColumn("window", F.explode_outer("windows")).drop("windows")
             .join(items, "window", "left")
             .groupBy("row").agg(*[F.first(c).alias(c) for c in ("doc_id", "n_words", "n_hit", "contaminated")],
                                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256)
                        .alias("items_sha256"), "contaminated")
