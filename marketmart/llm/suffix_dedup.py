"""Repeated passages by a sparse suffix array.

1. A word is selected when the eight words from it on have the smallest hash among those of 23
   neighbouring places.  The choice depends on content alone, so copies of a passage select
   the same words.  From each selected word, and from every fifth word before it for which it is
   still the smallest, one suffix stays.  A common passage of 50 words thus holds a common
   suffix of ``PREFIX`` = 46 words, wherever it begins.
2. Suffixes are sorted by their first 46 words, then by document and place, in ranges that also
   split a very common beginning.  Each is compared with its sorted neighbour, the nearest earlier
   copy.  Matches at the same distance from their sources chain into spans.
3. The spans are extended word by word to the left and right, as far as both copies agree.
   The words around a span are fetched once per distinct span end, however many copies there are.

Spans of at least ``MIN_WORDS`` = 50 words are reported.  Where the nearest earlier copy agrees in
46 to 49 words only and an older one in 50 or more, that suffix finds no span; longer passages
hold further suffixes.  Null and empty texts have none.  A null id can't be a source or hold a
span.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.llm.words import run_hashes, runs_inside, smallest_in_window, split_words
from marketmart.operators.frames import write_and_read

MIN_WORDS, SEED, REACH, STEP = 50, 8, 30, 5
PREFIX = MIN_WORDS - STEP + 1
MATCHES = "doc_id long, place int, source_id long, source_place int, prefix long, border int"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(prefix, doc_id, place) of the suffixes that stay and have at least ``PREFIX`` words."""
    for batch in batches:
        for part in tables.text_slices(batch):
            words = split_words(part.column("text"))
            prefixes = run_hashes(words.hashes, PREFIX)
            if not len(prefixes):
                continue
            seeds = run_hashes(words.hashes, SEED)
            # seeds that run into the next text are never the smallest
            seeds[~runs_inside(words, SEED)] = np.iinfo(np.uint64).max
            chosen, since = np.unique(smallest_in_window(seeds, REACH - SEED + 1), return_index=True)
            steps = np.arange(0, REACH - SEED + 1, STEP)
            at = (chosen[:, None] - steps)[steps <= (chosen - since)[:, None]]
            at = np.unique(at[at < len(prefixes)])
            at = at[runs_inside(words, PREFIX)[at]]
            text = words.text_of[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefixes[at].view(np.int64)), part.column("doc_id").take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))], ["prefix", "doc_id", "place"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that begin like the one sorted before them, with that one as their source.

    The first and last suffix of a range come out too, numbered in ``border``, as the neighbour of
    the first is in the range before.
    """
    def rows(own: np.ndarray, source: np.ndarray | None, border: int | None) -> pa.RecordBatch:
        blank = lambda kind: pa.nulls(own.shape[1], kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(own[1]), pa.array(own[2].astype(np.int32)),
             *((blank(pa.int64()), blank(pa.int32())) if source is None else
               (pa.array(source[1]), pa.array(source[2].astype(np.int32)))),
             pa.array(own[0]), blank(pa.int32()) if border is None else pa.array([border], pa.int32())],
            [c.split(" ")[0] for c in MATCHES.split(", ")])

    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        found = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("prefix", "doc_id", "place")])
        if last is None:
            yield rows(found[:, :1], None, 2 * part)
        else:
            found = np.concatenate([last, found], axis=1)
        # rows that repeat an id give a suffix twice
        found = found[:, np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))]
        same = np.flatnonzero(found[0, 1:] == found[0, :-1])
        yield rows(found[:, same + 1], found[:, same], None)
        last = found[:, -1:]
    if last is not None:
        yield rows(last, None, 2 * part + 1)


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before and after each wanted span, nearest first."""
    for batch in batches:
        out = []
        words = split_words(batch.column("text"))
        for row, (doc, spans) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist())):
            own = words.hashes[words.first[row]:words.first[row + 1]]
            for span in spans:
                a, b = span["begin"], span["end"]
                out.append((doc, a, b, own[max(0, a - REACH):a][::-1].tobytes(), own[b:b + REACH].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, (
                pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["doc_id", "begin", "end", "before", "after"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move both ends of each span outwards while the words agree."""
    def agreeing(a: bytes, b: bytes) -> int:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        same = x[:len(y)] == y[:len(x)]
        return int(same.argmin()) if not same.all() else len(same)

    for batch in batches:
        rows = batch.to_pylist()
        left = [agreeing(r["before"], r["source_before"]) for r in rows]
        right = [agreeing(r["after"], r["source_after"]) for r in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([r["begin"] - k for r, k in zip(rows, left)], pa.int32()),
             pa.array([r["end"] + k for r, k in zip(rows, right)], pa.int32()), batch.column("source_id"),
             pa.array([r["source_begin"] - k for r, k in zip(rows, left)], pa.int32())],
            ["doc_id", "begin", "end", "source_id", "source_begin"])


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, begin, end, source_id, source_begin): words [begin, end) of a document that also
    stand at ``source_begin`` of an earlier one."""
    rows = (tables.keyed_text(docs).where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    suffixes = rows.mapInArrow(_suffixes, "prefix long, doc_id long, place int")
    order = ["prefix", "doc_id", "place"]
    compared = write_and_read(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                              .mapInArrow(_neighbours, MATCHES), "neighbours")
    # two rows for each range
    before = F.lag(F.struct(*order)).over(Window.orderBy("border"))
    borders = (compared.where("border is not null").withColumn("source", before)
               .where("border % 2 = 0 and source.prefix = prefix and (source.doc_id < doc_id or source.place < place)")
               .select("doc_id", "place", F.col("source.doc_id").alias("source_id"),
                       F.col("source.place").alias("source_place")))
    matches = (compared.where("border is null").select("doc_id", "place", "source_id", "source_place").union(borders)
               .withColumn("distance", F.col("place") - F.col("source_place")))
    # a gap of more than one prefix between matches at one distance starts a new span
    along = Window.partitionBy("doc_id", "source_id", "distance").orderBy("place")
    spans = (matches.withColumn("fresh", (F.col("place") - F.lag("place", 1, -PREFIX - 1).over(along) > PREFIX)
                                .cast("int"))
             .withColumn("span", F.sum("fresh").over(along))
             .groupBy("doc_id", "source_id", "distance", "span")
             .agg(F.min("place").alias("begin"), (F.max("place") + PREFIX).alias("end")))
    spans = write_and_read(spans.select(
        "doc_id", "begin", "end", "source_id", (F.col("begin") - F.col("distance")).alias("source_begin"),
        (F.col("end") - F.col("distance")).alias("source_end")), "spans")
    source = [F.col(f"source_{c}").alias(a) for c, a in (("id", "doc_id"), ("begin", "begin"), ("end", "end"))]
    wanted = (spans.select("doc_id", "begin", "end").union(spans.select(*source)).distinct()
              .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    around = write_and_read(rows.dropDuplicates(["doc_id"]).join(wanted, "doc_id").mapInArrow(
        _around, "doc_id long, begin int, end int, before binary, after binary"), "around")
    there = around.select(*[F.col(c).alias(f"source_{c}") for c in ("begin", "end", "before", "after")],
                          F.col("doc_id").alias("source_id"))
    return (spans.join(around, ["doc_id", "begin", "end"])
            .join(there, ["source_id", "source_begin", "source_end"])
            .mapInArrow(_extend, "doc_id long, begin int, end int, source_id long, source_begin int")
            .where(F.col("end") - F.col("begin") >= min_words).distinct())


def document_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the repeated spans and the words they cover."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    spans = (repeated_spans(docs).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("begin", "end", "source_id", "source_begin"))).alias("spans")))
    # sorted spans: each adds the words behind the furthest end so far
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("reached")),
        lambda s, x: F.struct((s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["begin"], s["reached"])))
                              .alias("total"), F.greatest(s["reached"], x["end"]).alias("reached")),
        lambda s: s["total"])
    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeated"), "spans")
