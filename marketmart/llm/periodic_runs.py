"""Runs of repeated words: stretches of a text in which a sequence of words follows itself.

A run is a stretch of consecutive words with a smallest period q (words q apart are equal) that
is at least 2 q and ``min_length`` words long and that no neighbouring word extends.

Two suffixes of a text at distance d that share at least d words lie in a run of period d.  The
suffixes are sorted, and each is joined to its neighbour in that order by an edge as long as the
words they share.  Taking edges by decreasing length, a union-find over ordered position sets
unites the suffixes to ever larger classes.  Whenever two positions become neighbours within a
set, and their distance is at most the length of the edge, they seed a run: it ends where their
common words end, and begins at the smallest seed with that end and period.

Words are told apart exactly, by their place in a dictionary.  Texts in which no words recur in
the same order are left out before the sort.  A text is handled in one piece, in memory that
grows with its length; null and empty texts have no words and no runs.  Rows are independent of
each other, so repeated rows and ids and null ids give a result each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.llm.words import code_words, list_words, run_hashes

MIN_LENGTH = 12
RUN = "struct<start:long,length:long,period:long>"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by sorting prefixes of doubling length.

    Only suffixes that still share their prefix with another one are sorted again.
    """
    count = len(symbols)
    rank = np.full(2 * count + 1, -1, dtype=np.int64)  # -1 behind the end
    key, held, old, step = symbols.astype(np.int64), np.arange(count), np.zeros(count, dtype=np.int64), 0
    while len(held):
        order = np.argsort(key, kind="stable")
        held, old, key = held[order], old[order], key[order]
        places = np.arange(len(held))
        parts, groups = np.ones(len(held), dtype=bool), np.ones(len(held), dtype=bool)
        parts[1:], groups[1:] = key[1:] != key[:-1], old[1:] != old[:-1]
        begin = lambda new: np.maximum.accumulate(np.where(new, places, 0))
        rank[held] = old + begin(parts) - begin(groups)
        shared = ~(parts & np.append(parts[1:], True))
        held = held[shared]
        old = rank[held]
        step = 2 * step or 1
        key = old * (count + 1) + rank[held + step] + 1
    out = np.empty(count, dtype=np.int64)
    out[rank[:count]] = np.arange(count)
    return out


def _edges(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share at least ``least`` words, and how many they share."""
    order = suffix_order(symbols)
    left, right = order[:-1], order[1:]
    ended = np.append(symbols, np.arange(-1, -least - 1, -1))  # symbols that equal no other
    for at in range(least):
        same = ended[left + at] == ended[right + at]
        left, right = left[same], right[same]
    by_place = np.argsort(right, kind="stable")
    left, right = left[by_place], right[by_place]
    # The next suffix of the text shares at most one word less with its own neighbour.
    text, shared, before, length = ended.tolist(), [], -1, 0
    for a, b in zip(left.tolist(), right.tolist()):
        length = max(length - (b - before), least)
        while text[a + length] == text[b + length]:
            length += 1
        shared.append(length)
        before = b
    return left, right, np.array(shared, dtype=np.int64)


def find_runs(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows of start, length and period of all runs in a sequence, by start and period."""
    left, right, shared = _edges(symbols, max(1, (min_length + 1) // 2))
    order = np.argsort(-shared, kind="stable")
    places, ends = np.unique(np.concatenate([left[order], right[order]]), return_inverse=True)
    classes: list[list[int]] = [[p] for p in places.tolist()]
    parent = list(range(len(classes)))
    begins: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def seed(start: int, period: int, length: int) -> None:
        if period <= length:
            key = (start + period + length, period)
            begins[key] = min(start, begins.get(key, start))

    half = len(order)
    for a, b, length in zip(ends[:half].tolist(), ends[half:].tolist(), shared[order].tolist()):
        a, b = root(a), root(b)
        if len(classes[a]) < len(classes[b]):
            a, b = b, a
        into, added, parent[b], classes[b] = classes[a], classes[b], a, []
        before = -1
        for place, after in zip(added, [*added[1:], len(symbols)]):
            # neighbours from the other set only: those of one set have met before
            at = bisect_left(into, place)
            if at and into[at - 1] != before:
                seed(into[at - 1], place - into[at - 1], length)
            if at < len(into) and into[at] < after:
                seed(place, into[at] - place, length)
            into.insert(at, place)
            before = place
    found = sorted((start, end - start, period) for (end, period), start in begins.items()
                   if end - start >= min_length)
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def _recurring(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Texts that may hold the same ``size`` words in a row twice."""
    hashes = run_hashes(codes.astype(np.uint64) + np.uint64(1), size) ^ text[:len(codes) - size + 1].astype(np.uint64)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    return np.unique(text[order[1:][same]])


def _runs(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tables.text_slices(batch):
                words, first = list_words(part.column("text"))
                codes = code_words(words)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                found = np.zeros((0, 3), dtype=np.int64)
                if len(codes) >= min_length:
                    some = np.isin(text, _recurring(codes, text, max(1, min_length // 2)))
                    # a word of one text never equals a word of another
                    symbols = text[some] * (int(codes.max()) + 1) + codes[some]
                    found = find_runs(np.unique(symbols, return_inverse=True)[1], min_length)
                    found[:, 0] = np.flatnonzero(some)[found[:, 0]]
                start, length, period = found.T
                cover = np.zeros(len(codes) + 1, dtype=np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + length, -1)
                keep = np.cumsum(cover[:-1]) == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[first]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()),
                                                                    words.filter(pa.array(keep))), " ")
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(start, first), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(start - first[text[start]]), pa.array(length), pa.array(period)],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), runs, collapsed],
                    ["doc_id", "n_words", "runs", "collapsed"])
    return run


def detect_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` is ordered by start and period, with starts counted in words from 0.  ``collapsed``
    holds the words, joined by one space, without those that a run repeats: of every run, the
    first ``period`` words stay, unless another run repeats them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return tables.keyed_text(docs).mapInArrow(
        _runs(min_length), f"doc_id {kind}, n_words long, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; documents
    without runs have nulls.
    """
    found = detect_runs(docs, min_length)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
