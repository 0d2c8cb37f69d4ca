"""Removal of passages that an earlier document already holds.

Every 13 consecutive words of a document are an edge of a de Bruijn graph: the token k-mer
joins its first and its last twelve words.  An edge met in a document with a smaller id is a
repeat, and consecutive repeats form one path; all words on such paths are removed.

1. Tasks hash the edges of their documents and deal them out by hash, packed into arrays (one
   row per slice of text and share of the hash range).  A slice keeps an edge only for its
   smallest document and settles its other copies at once, so even an edge that stands in a
   third of all documents is sent once per slice.
2. Each share of the hash range finds the smallest document of every edge and returns the
   coordinates of the later copies, packed by the slice they came from; slices gather them.
3. The coordinates join their documents.  Neighbouring edges compact there into paths, and the
   words on the paths go.

Null and empty texts have no words.  Documents with equal ids never take words from each
other; a null id counts as larger than all others.  Rows that repeat an id are kept apart by
their text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.llm.words import digest_words, list_words, mix, run_hashes

WINDOW = 13
SLICE_BYTES = 2 << 20  # bounds the memory of a task, which is about 20 times as much
PART_EDGES = 1 << 18  # edges put in order at once
LAST_ID = (1 << 63) - 1
EDGES = "share int, slice long, hashes binary, places binary, ids binary, versions binary, firsts binary"
COPIES = "slice long, places binary, ids binary, versions binary, firsts binary"
REPEATS = "doc_id long, version long, starts binary"


def _pack(values: np.ndarray) -> bytes:
    """Integers as byte planes of their steps: the upper planes are nearly constant, and
    shuffle compression removes them."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _later_copies(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash, and which entries in that order have a larger id than another copy."""
    order = np.argsort(hashes, kind="stable")
    h, d = hashes[order], ids[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    begins = np.flatnonzero(new)
    smallest = np.minimum.reduceat(d, begins) if len(d) else d
    return order, d > np.repeat(smallest, np.diff(np.append(begins, len(h))))


def _table(rows: list[tuple], columns: str) -> pa.Table:
    """Arrow columns from tuples, by a schema of Spark's types."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split(" ") for c in columns.split(", ")))
    values = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(v, kinds[t]) for v, t in zip(values, types)], names)


def _edges(window: int, shares: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tables.text_slices(batch, limit=SLICE_BYTES):
                words, first = list_words(part.column("text"))
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                at = np.flatnonzero(text[:1 - window] == text[window - 1:])  # edges within one text
                if not len(at):
                    continue
                hashes = run_hashes(digest_words(words), window)
                hashes = hashes[at]
                ids, versions = (part.column(c).to_numpy() for c in ("doc_id", "version"))
                name = int((mix(ids.view(np.uint64)) ^ mix(versions.view(np.uint64) + np.uint64(1)))
                           .sum(dtype=np.uint64).view(np.int64))
                shared = [_pack(x) for x in (ids, versions, first[:-1])]
                order, later = _later_copies(hashes, ids[text[at]])
                known, open_ = np.sort(at[order[later]]), np.ones(len(at), dtype=bool)
                open_[order[later]] = False
                rows = [(name % shares, name, None, _pack(known), *shared)]
                hashes, at = hashes[open_], at[open_]
                share = (hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
                order = np.argsort(share, kind="stable")
                bounds = np.searchsorted(share[order], np.arange(shares + 1))
                found_by = (shared[0], None, shared[2])  # versions are needed once a slice only
                rows += [(s, name, hashes[order[a:b]].tobytes(), _pack(at[order[a:b]]), *found_by)
                         for s, (a, b) in enumerate(itertools.pairwise(bounds.tolist())) if b > a]
                yield from _table(rows, EDGES).to_batches(max_chunksize=256)
        pa.default_memory_pool().release_unused()  # the process goes on to other tasks
    return run


def _mark_copies(hashes: list[np.ndarray], ids: list[np.ndarray]) -> list[np.ndarray]:
    """Which entries have a larger id than another copy in any of the arrays.

    Ordering entries takes many times their memory, so it is done for one part of the hashes
    after the other.
    """
    parts = np.uint64(sum(map(len, hashes)) // PART_EDGES + 1)
    copies = [np.zeros(len(h), dtype=bool) for h in hashes]
    for part in range(int(parts)):
        at = [np.flatnonzero(h % parts == part) for h in hashes]
        order, later = _later_copies(np.concatenate([h[a] for h, a in zip(hashes, at)]),
                                     np.concatenate([d[a] for d, a in zip(ids, at)]))
        found = np.zeros(len(order), dtype=bool)
        found[order[later]] = True
        for mine, a, f in zip(copies, at, np.split(found, np.cumsum([*map(len, at)])[:-1])):
            mine[a] = f
    return copies


def _compare(table: pa.Table) -> pa.Table:
    """Later copies among all edges of one share of the hash range, by slice."""
    hashes, ids, places, rows = [], [], [], []
    for batch in table.to_batches(max_chunksize=1):
        if batch.column("hashes").null_count:  # what the slice has settled, and its documents
            row = batch.to_pylist()[0]
            rows.append(tuple(row[c] for c in ("slice", "places", "ids", "versions", "firsts")))
            continue
        data = {c: batch.column(c)[0].as_buffer() for c in ("hashes", "places", "ids", "firsts")}
        at = _unpack(data["places"])
        # a text without words begins where the next one does: take the last that begins there
        doc = np.searchsorted(_unpack(data["firsts"]), at, side="right") - 1
        hashes.append(np.frombuffer(data["hashes"], np.uint64))
        ids.append(_unpack(data["ids"])[doc])
        places.append((batch.column("slice")[0].as_py(), data["places"]))
    if hashes:
        for (name, packed), mine in zip(places, _mark_copies(hashes, ids)):
            if mine.any():
                rows.append((name, _pack(_unpack(packed)[mine]), None, None, None))
    return _table(rows, COPIES)


def _gather(table: pa.Table) -> pa.Table:
    """All coordinates of one slice, by document."""
    rows = table.to_pylist()
    ids, versions, firsts = next([_unpack(r[c]) for c in ("ids", "versions", "firsts")] for r in rows if r["ids"])
    at = np.sort(np.concatenate([_unpack(r["places"]) for r in rows]))
    docs = np.searchsorted(firsts, at, side="right") - 1
    cuts = np.flatnonzero(np.diff(docs, prepend=-1)).tolist()
    return _table([(int(ids[docs[a]]), int(versions[docs[a]]), (at[a:b] - firsts[docs[a]]).astype("<u4").tobytes())
                   for a, b in zip(cuts, [*cuts[1:], len(at)])], REPEATS)


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, starts): words where windows begin that an earlier document holds.

    ``docs`` has doc_id, version and text.  A document can have several rows.  The hash range
    is cut into as many shares as the session has shuffle partitions, which follow the data.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.mapInArrow(_edges(window, shares), EDGES)
    copies = edges.groupBy("share").applyInArrow(_compare, COPIES)
    return copies.groupBy("slice").applyInArrow(_gather, REPEATS)


def _cut(texts: pa.Array, starts: pa.Array, window: int) -> tuple[list[bytes], list[int], list[int]]:
    """Words left of each text joined by one space, number of words, number removed."""
    kept, n_words, n_removed = [], [], []
    for text, parts in zip(texts.fill_null(""), starts.to_pylist()):
        words = text.as_buffer().to_pybytes().split()  # splits at ASCII white space
        n_words.append(len(words))
        if parts:
            # paths: edges that follow each other cover one stretch of words
            at = np.frombuffer(b"".join(parts), "<u4")
            cover = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window, -1)
            words = [*itertools.compress(words, (np.cumsum(cover[:-1]) == 0).tolist())]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    return kept, n_words, n_removed


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` holds the words left, joined by one space; ``version`` is a hash of the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = _cut(batch.column("text"), batch.column("starts"), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "version", "n_words", "n_removed", "kept"])

    rows = (tables.keyed_text(docs)
            .select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                    F.xxhash64("text").alias("version"), "text"))
    starts = (repeated_starts(rows, window)
              .groupBy("doc_id", "version").agg(F.collect_list("starts").alias("starts")))
    return (rows.join(starts, ["doc_id", "version"], "left")
            .mapInArrow(run, "doc_id long, version long, n_words long, n_removed long, kept string")
            .withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id"))))


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, its other columns unchanged.

    A text that loses nothing keeps its white space; one that loses all its words goes.  A
    column ``n_chars`` is brought up to date.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, _, n_removed = _cut(batch.column("text"), batch.column("_starts"), window)
            changed = pc.greater(pa.array(n_removed, pa.int64()), 0)
            text = pc.if_else(changed, pa.array(kept, pa.binary()).cast(pa.string()), batch.column("text"))
            keep = pc.or_(pc.invert(changed), pc.greater(pc.binary_length(text).fill_null(1), 0))
            columns = [text if n == "text" else batch.column(n) for n in names]
            if "n_chars" in names:
                at = names.index("n_chars")
                columns[at] = pc.if_else(changed, pc.utf8_length(text).cast(columns[at].type), columns[at])
            yield pa.RecordBatch.from_arrays(columns, names).filter(keep)

    own = [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("_id"),
           F.xxhash64(F.coalesce("text", F.lit(""))).alias("_version")]
    starts = (repeated_starts(docs.select(own[0].alias("doc_id"), own[1].alias("version"),
                                          F.coalesce("text", F.lit("")).alias("text")), window)
              .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
              .agg(F.collect_list("starts").alias("_starts")))
    return docs.select("*", *own).join(starts, ["_id", "_version"], "left").mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed, and a digest of the words kept, for every document."""
    return (remove_repeats(tables.read(spark, source_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))
