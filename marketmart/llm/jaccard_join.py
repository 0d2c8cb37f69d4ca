"""Near copies: a Jaccard similarity join over word shingles with Bayesian candidate pruning.

Texts are sets of five-word shingles; two are linked when their Jaccard similarity is at
least 0.8.

1. Every text gets ``HASHES`` MinHash values.  Texts with the same shingles form one class,
   and only one representative of a class goes on, so copies are never paired.
2. Representatives that agree in all values of a band share a bucket and are candidates.  They
   are compared a few MinHash values at a time: as soon as the posterior probability (uniform
   prior) that the similarity reaches 0.8 falls below ``TOLERANCE``, a pair is dropped.  A small
   bucket is dealt out as pairs; a larger one is searched as a whole, and only which of its
   members hang together is returned.
3. Texts that hang together by such likely links form a neighbourhood.  There all texts are
   compared with each other exactly, many at a time as the product of a matrix, so that a group
   of near copies gives one row for each text, not for each pair.
4. Linked representatives form groups (connected components).

A text of fewer than five words is one shingle; texts without words are never linked.  A
null id is kept, in a class of its own.  Repeated rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.llm.words import Words, mix, run_hashes, split_words
from marketmart.operators.components import connected_components
from marketmart.operators.frames import write_and_read

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
TOLERANCE = 1e-5
STEP = 16  # MinHash values compared at a time
SMALL = 8  # buckets up to SMALL members are dealt out as pairs
# Larger buckets and neighbourhoods are cut into blocks of about so many texts; every two blocks meet.
BUCKET_BLOCK, TEXT_BLOCK = 2048, 256
COLUMNS = 8192  # shingles compared at a time
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
SIGNATURES = "doc_id long, version long, same long, other long, signature binary, bands array<long>"


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes by text, and where each text's begin (one more at the end)."""
    counts = words.counts
    runs = run_hashes(words.hashes, size)
    width = np.maximum(counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(width)])
    out = np.empty(begin[-1], dtype=np.uint64)
    text = np.repeat(np.arange(len(counts)), width)
    place = np.arange(len(out)) - begin[text] + words.first[text]
    full = counts[text] >= size
    out[full] = runs[place[full]]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.first[t], words.first[t + 1]
        out[begin[t]] = run_hashes(words.hashes[a:b], b - a)[0] + np.uint64(b - a)
    order = np.lexsort((out, text))
    out, text = out[order], text[order]
    new = np.ones(len(out), dtype=bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    out, text = out[new], text[new]
    return out, np.searchsorted(text, np.arange(len(counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tables.text_slices(batch):
            found, begin = shingles(split_words(part.column("text")))
            some = np.flatnonzero(np.diff(begin))
            if not len(some):
                continue
            cuts = begin[some]
            values = np.stack([np.minimum.reduceat(found * m, cuts) for m in _MULTIPLIERS], axis=1)
            values = (values >> np.uint64(32)).astype(np.uint32)
            bands = np.zeros((len(some), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands + values[:, row::ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            same, other = (np.add.reduceat(x, cuts).view(np.int64) for x in (mix(found), mix(~found)))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(some)) for c in ("doc_id", "version")), pa.array(same), pa.array(other),
                 pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS, bands.ravel())],
                ["doc_id", "version", "same", "other", "signature", "bands"])


@cache
def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the matches below which a pair is dropped.

    After m matches in n values, similarity has a Beta(m + 1, n - m + 1) posterior; it exceeds
    t with the probability that at most m of n + 1 trials of chance t succeed.
    """
    out = {}
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out[n] = m
    return out


def _likely(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``left[a]`` and ``right[b]`` stay; later values are compared for the
    pairs that are left."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=int)
    for n, least in least_matches().items():
        matches = matches + (left[a[alive], n - STEP:n] == right[b[alive], n - STEP:n]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _values(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, HASHES)


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs, as two members of one root."""
    for batch in batches:
        every = np.arange(batch.num_rows)
        pairs = batch.take(pa.array(_likely(*(_values(batch.column(c)) for c in ("signature_a", "signature_b")),
                                            every, every)))
        for side in ("a", "b"):
            yield pa.RecordBatch.from_arrays([pairs.column(side), pairs.column("a")], ["node", "root"])


def _roots(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each text the first one that it hangs together with, by breadth-first search.

    ``near(i, others)`` tells which of the others are linked to text i.
    """
    roots, left = np.arange(count), np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            hit = near(queue.pop(), left)
            found, left = left[hit], left[~hit]
            roots[found] = first
            queue += found.tolist()
    return roots


def _search(table: pa.Table) -> pa.Table:
    """Members of a large bucket that hang together by likely links."""
    values = _values(table.column("signature"))

    def near(i: int, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), dtype=bool)
        hit[_likely(values, values, others, np.full(len(others), i))] = True
        return hit

    roots = _roots(len(values), near)
    some = np.flatnonzero(np.bincount(roots, minlength=len(roots))[roots] > 1)
    nodes = table.column("node").combine_chunks()
    return pa.table([nodes.take(pa.array(some)), nodes.take(pa.array(roots[some]))], ["node", "root"])


def _common(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of shingles that each two texts share."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(found, return_inverse=True, return_counts=True)
    shared = times > 1
    column, text = (np.cumsum(shared) - 1)[column[shared[column]]], text[shared[column]]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    out = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    for begin in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        held = np.zeros((len(sizes), column[b - 1] - begin + 1), dtype=np.float32)
        held[text[a:b], column[a:b] - begin] = 1
        out += (held @ held.T).astype(np.int64)  # exact: at most COLUMNS ones are added up
    return out


def _verify(table: pa.Table) -> pa.Table:
    """Compare all texts of a neighbourhood, or those of one block with those of another.

    Returns every linked text with a root that it hangs together with and the number of
    documents behind its links.
    """
    parts = [shingles(split_words(part.column("text"))) for batch in table.to_batches()
             for part in tables.text_slices(batch)]
    sizes = np.concatenate([np.diff(begin) for _, begin in parts])
    common = _common(np.concatenate([found for found, _ in parts]), sizes)
    alike = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(alike, False)
    block = table.column("block").to_numpy()
    if table.column("low")[0] != table.column("high")[0]:
        alike &= block[:, None] != block
    others = alike @ table.column("copies").to_numpy()
    some = pa.array(np.flatnonzero(others))
    nodes = table.column("node").combine_chunks()
    return pa.table([nodes.take(some), nodes.take(pa.array(_roots(len(sizes), lambda i, rest: alike[i, rest]))).take(some),
                     pa.array(others).take(some)], ["node", "root", "others"])


def _in_blocks(rows: DataFrame, size: str, limit: int) -> DataFrame:
    """Each row once for every block that its own block meets: columns block, low and high."""
    blocks = F.ceil(F.col(size) / limit).cast("int")
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "met")).withColumn("high", F.greatest("block", "met")).drop("met"))


def _neighbourhoods(texts: DataFrame) -> DataFrame:
    """(node, component_id, component_size) of the representatives with likely links.

    Bucket sizes are stored before they join the members, so that adaptive execution can
    broadcast them if they are small and split a hot bucket if they are not.
    """
    members = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = write_and_read(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket_sizes")
    shared = write_and_read(members.join(sizes, "bucket"), "shared_buckets")
    signatures = texts.select("node", "signature")
    small = shared.where(F.col("n") <= SMALL).select("bucket", F.col("node").alias("a"))
    pairs = small.join(small.withColumnRenamed("a", "b"), "bucket").where("a < b").select("a", "b").distinct()
    side = lambda c: signatures.select(F.col("node").alias(c), F.col("signature").alias(f"signature_{c}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_prune, "node long, root long")
    large = _in_blocks(shared.where(F.col("n") > SMALL).join(signatures, "node"), "n", BUCKET_BLOCK)
    found = (large.select("bucket", "low", "high", "node", "signature").groupBy("bucket", "low", "high")
             .applyInArrow(_search, "node long, root long"))
    return connected_components(likely.union(found), "node", "root")


def near_links(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, classes): doc_id, version (a hash of the text), same and other of every text with
    words; and for each same and other the ``keeper`` of its group, the smallest doc_id and
    version, and ``n_links``."""
    rows = (tables.keyed_text(docs).where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text"))
    signed = write_and_read(rows.mapInArrow(_signatures, SIGNATURES), "signatures")
    firsts = write_and_read(signed.groupBy("same", "other").agg(
        F.min(F.struct("doc_id", "version")).alias("first"), F.count("*").alias("copies"))
        .select("same", "other", "first.*", "copies"), "classes")
    # numbers are given once, as the table is stored
    texts = write_and_read(signed.join(firsts, ["same", "other", "doc_id", "version"]).dropDuplicates(["same", "other"])
                           .withColumn("node", F.monotonically_increasing_id()), "representatives")
    near = write_and_read(_neighbourhoods(texts).join(texts.select("node", "doc_id", "version", "copies"), "node"),
                          "neighbourhoods")
    # stored first: while these ids are few, the texts are filtered where they are read
    needed = write_and_read(near.select("doc_id").distinct(), "paired_ids")
    whole = write_and_read(rows.join(needed, "doc_id", "left_semi"), "paired_texts")
    whole = whole.dropDuplicates(["doc_id", "version"]).join(near, ["doc_id", "version"])
    links = write_and_read(
        _in_blocks(whole, "component_size", TEXT_BLOCK)
        .select("component_id", "low", "high", "block", "node", "copies", "text")
        .groupBy("component_id", "low", "high").applyInArrow(_verify, "node long, root long, others long"), "links")
    groups = connected_components(links, "node", "root").select("node", "component_id")
    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    known = write_and_read(
        texts.select("node", "same", "other", "copies", F.struct("doc_id", "version").alias("first"))
        .join(linked, "node", "left").join(groups, "node", "left")
        .withColumn("group", F.coalesce("component_id", "node")), "linked_classes")
    keepers = write_and_read(known.groupBy("group").agg(F.min("first").alias("keeper")), "keepers")
    classes = write_and_read(known.join(keepers, "group").select(
        "same", "other", "keeper", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "groups")
    return signed.select("doc_id", "version", "same", "other"), classes


def group_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest id of the group.  ``n_links`` counts the other documents that
    are similar enough, those with the same shingles included.
    """
    rows, classes = near_links(docs)
    known = (rows.distinct().join(classes, ["same", "other"])
             .select("doc_id", "version", F.col("keeper.doc_id").alias("class_id"), "n_links"))
    return (docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
            .join(known, ["doc_id", "version"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies (the smallest id), with its own columns.

    Rows count as the same document if both id and text are equal; one of them is kept.
    Documents without words or id all stay.
    """
    rows, classes = near_links(docs)
    counted = rows.groupBy("doc_id", "version", "same", "other").agg(F.count("*").alias("times"))
    marked = write_and_read(
        counted.join(classes.where("n_links > 0"), ["same", "other"])
        .select("doc_id", F.col("version").alias("_version"),
                (F.struct("doc_id", "version") == F.col("keeper")).alias("keeps"), "times")
        .where("not keeps or times > 1"), "copies")
    keyed = docs.withColumn("_version", F.xxhash64(F.coalesce("text", F.lit(""))))
    key = ["doc_id", "_version"]
    single = keyed.join(marked.select(*key), key, "left_anti")
    repeated = keyed.join(marked.where("keeps").select(*key), key, "left_semi").dropDuplicates(key)
    return single.select(*docs.columns).union(repeated.select(*docs.columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group and number of links of every document."""
    return group_near_copies(tables.read(spark, source_dir, "documents"))
