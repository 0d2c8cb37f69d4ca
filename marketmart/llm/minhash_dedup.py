"""Near copies by MinHash: bands of minima find candidates, signatures and full sets confirm them.

A text is the set of its distinct two-word shingles; ASCII capitals count as small letters.  Two
texts are linked when their sets share at least 80% of the union.  Linked texts form components.

1. Every set gets ``HASHES`` minima of universal hash functions, its signature.  Equal sets form
   one class, and only one node for each class goes on.
2. Nodes that agree in all minima of a band share a bucket; buckets with the same members count
   once.  Within a bucket, nodes hang together if their signatures agree in so many minima that a
   similarity of 0.8 is possible (``TOLERANCE`` is the chance to miss one).
3. Nodes that hang together over all buckets form a neighbourhood.  There the full sets are
   compared.  Only the links that are needed to hold a component together are returned, never all
   pairs.
4. The components come from alternating large-star and small-star steps.

A bucket or neighbourhood of any size is dealt out in blocks of bounded size, each together with a
few hubs.  In a group of near copies nearly all nodes are linked to a hub and thereby to each other.
Those that aren't are then compared with all other blocks, so that no link between components is
lost.

A text of one word is one shingle.  Texts without words are linked with nothing.  Rows with equal
texts are copies of each other, also if their ids are equal.  Rows with a null id are kept and have
no component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.llm.words import digest_words, list_words, mix
from marketmart.operators.frames import write_and_read

SIMILARITY = 0.8
BANDS, ROWS = 28, 4
HASHES = BANDS * ROWS
TOLERANCE = 1e-6
HUBS = 4
# A block holds about so many bytes of signatures or of texts.
SIGNATURE_BLOCK, TEXT_BLOCK = 1 << 20, 4 << 20
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(32))
SIGNED = "doc_id long, version long, same long, other long, n_shingles long, signature binary"
Linked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes text by text, and where each text's begin (one more at the end)."""
    words, first = list_words(pc.ascii_lower(texts))
    hashes, counts = digest_words(words), np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    found = mix(hashes)
    found[:-1] = mix(found[:-1] + hashes[1:])
    single = first[:-1][counts == 1]
    found[single] = mix(hashes[single])
    last = (first[1:] - 1)[counts > 1]
    keep = np.ones(len(found), dtype=bool)
    keep[last] = False
    found, text = found[keep], text[keep]
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tables.text_slices(batch):
            found, begin = shingle_sets(part.column("text"))
            sizes = np.diff(begin)
            some = np.flatnonzero(sizes)
            values = np.zeros((len(sizes), HASHES), dtype=np.uint32)
            content = np.zeros((len(sizes), 2), dtype=np.uint64)
            if len(some):
                cuts = begin[some]
                for k in range(HASHES):
                    values[some, k] = np.minimum.reduceat(found * _FACTORS[k] + _SHIFTS[k], cuts) >> np.uint64(32)
                for k, x in enumerate((mix(found), mix(~found))):
                    content[some, k] = np.add.reduceat(x, cuts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), *(pa.array(c.view(np.int64)) for c in content.T.copy()),
                 pa.array(sizes, pa.int64()), pa.array([v.tobytes() for v in values], pa.binary())],
                ["doc_id", "version", "same", "other", "n_shingles", "signature"])


def _minima(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, HASHES)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node and band."""
    for batch in batches:
        values = _minima(batch.column("signature")).astype(np.uint64)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
        for row in range(ROWS):
            bands = mix(bands + values[:, row::ROWS])
        nodes = np.repeat(batch.column("node").to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(bands.view(np.int64).ravel()), pa.array(nodes)], ["grp", "node"])


@cache
def least_agreement() -> int:
    """Minima in which two signatures agree at least, if their similarity is high enough."""
    total, agree = 0.0, -1
    while total < TOLERANCE:
        agree += 1
        total += math.comb(HASHES, agree) * SIMILARITY ** agree * (1 - SIMILARITY) ** (HASHES - agree)
    return agree


def hanging_together(group: np.ndarray, known: np.ndarray, linked: Linked) -> np.ndarray:
    """For each member of the groups the index of one that it hangs together with.

    ``group`` is in order.  Members with equal ``known`` hang together from the start.
    ``linked(a, b)`` tells which members ``b`` are linked to the members ``a``.  In step k the
    k-th member of every group meets those behind it that it doesn't hang together with yet.
    """
    order = np.lexsort((known, group))
    new = np.append(True, (np.diff(group[order]) != 0) | (np.diff(known[order]) != 0))
    label = np.empty(len(group), dtype=np.int64)
    label[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    begins = np.flatnonzero(np.append(True, np.diff(group) != 0))
    active = np.arange(len(group))
    hub = np.repeat(begins, np.diff(np.append(begins, len(group))))
    while len(active):
        other = label[active] != label[hub[active]]
        open_ = np.zeros(len(group), dtype=bool)
        open_[hub[active[other]]] = True
        keep = open_[hub[active]]
        active, other = active[keep], other[keep]
        met = active[other]
        met = met[linked(hub[met], met)]
        joined = np.full(len(group), -1)
        joined[label[met]] = label[hub[met]]
        # all members of a group, also those before the hub, follow
        follow = joined[label]
        label = np.where(follow >= 0, follow, label)
        hub[active] += 1
        active = active[active > hub[active]]
    return label


def _whole_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with about ``size`` bytes of payload from rows in order, and the
    number of each row's group."""
    held, weight, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("grp", "part", "block")])
        ends = np.cumsum(np.append(0, pc.binary_length(batch.column("payload")).to_numpy()))
        new = np.append(last is not None and (keys[:, 0] != last).any(), (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        group, begin, last = np.cumsum(new), 0, keys[:, -1]
        if held:
            group += held[-1][1][-1]
        for cut in np.flatnonzero(new).tolist():
            if weight + ends[cut] - ends[begin] >= size:
                held.append((batch.slice(begin, cut - begin), group[begin:cut]))
                yield pa.Table.from_batches([b for b, _ in held]), np.concatenate([g for _, g in held])
                held, weight, begin = [], 0, cut
        held.append((batch.slice(begin), group[begin:]))
        weight += ends[-1] - ends[begin]
    if held:
        yield pa.Table.from_batches([b for b, _ in held]), np.concatenate([g for _, g in held])


def _links(compare: Callable[[pa.Array, np.ndarray], Linked], size: int):
    """Members of every group and block, each with another one that it hangs together with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _whole_groups(batches, size):
            payload = table.column("payload").combine_chunks()
            root = hanging_together(group, table.column("known").to_numpy(), compare(payload, group))
            node = table.column("node").to_numpy()
            some = node != node[root]
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[root[some]])], ["node", "root"])
    return run


def _alike_signatures(signatures: pa.Array, group: np.ndarray) -> Linked:
    values = _minima(signatures)
    return lambda a, b: np.concatenate([np.zeros(0, dtype=bool), *(
        (values[a[i:i + 4096]] == values[b[i:i + 4096]]).sum(axis=1) >= least_agreement()
        for i in range(0, len(a), 4096))])


def _alike_sets(texts: pa.Array, group: np.ndarray) -> Linked:
    """Compares full sets; all pairs of one call have their groups' only member in ``a``."""
    found, begin = shingle_sets(texts)
    sizes = np.diff(begin)
    # shingles of one group never equal those of another
    codes = np.unique(mix(np.repeat(group, sizes).astype(np.uint64)) ^ found, return_inverse=True)[1]
    held = np.zeros(len(codes) + 1, dtype=bool)

    def places(texts: np.ndarray) -> np.ndarray:
        ends = np.cumsum(sizes[texts])
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[texts] - ends + sizes[texts], sizes[texts])

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(a):
            return np.zeros(0, dtype=bool)
        hubs = codes[places(np.unique(a))]
        held[hubs] = True
        common = np.add.reduceat(held[codes[places(b)]].astype(np.int64), np.cumsum(sizes[b]) - sizes[b])
        held[hubs] = False
        return 100 * common >= round(100 * SIMILARITY) * (sizes[a] + sizes[b] - common)
    return linked


def star_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    A large-star step links the larger neighbours of every node to the smallest of all its
    neighbours, a small-star step links the smaller ones and the node itself.  They alternate until
    every component is a star.  Each step is stored, which lets adaptive execution split the joins
    at a node with many links.
    """
    edges = write_and_read(links.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        smallest = write_and_read(both.groupBy("node").agg(F.min("root").alias("low")), "smallest_neighbours")
        edges = write_and_read(
            both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"),
                                                                    F.least("node", "low").alias("root"))
            .distinct(), "large_star")
        smallest = write_and_read(edges.groupBy("node").agg(F.min("root").alias("low")), "smallest_neighbours")
        edges = write_and_read(
            edges.join(smallest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(smallest).distinct(), "small_star")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges.union(edges.select("root", F.col("root").alias("own")).distinct()).toDF("node", "component")


def _compare(members: DataFrame, payload: DataFrame, links: Callable, limit: int) -> DataFrame:
    """(node, root) links that hold the members (grp, node, size) of every group together.

    ``payload`` has a text or signature for each node.  A group of more than ``limit`` bytes is
    dealt out in blocks.
    """
    hubs = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(HUBS)]
    sizes = write_and_read(members.groupBy("grp").agg(F.ceil(F.sum("size") / limit).alias("blocks"),
                                                      F.array_distinct(F.array(*hubs)).alias("hubs")), "group_sizes")
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = write_and_read(members.join(sizes, "grp").withColumn("block", block), "placed_members")
    everywhere = (sizes.where("blocks > 1").select("grp", F.explode("hubs").alias("node"), "blocks")
                  .withColumn("block", F.explode(blocks)).where(F.col("block") != F.pmod(F.xxhash64("node"), "blocks")))

    def compared(rows: DataFrame, label: str) -> DataFrame:
        return write_and_read(rows.join(payload, "node").repartition("grp", "part", "block")
                              .sortWithinPartitions("grp", "part", "block", "last")
                              .mapInArrow(links, "node long, root long"), label)

    columns = ["grp", F.lit(0).alias("part"), "block", "node", F.col("node").alias("known"), F.lit(0).alias("last")]
    first = compared(placed.select(*columns).union(everywhere.select(*columns)), "links")
    if sizes.where("blocks > 1").isEmpty():
        return first
    # nodes that hang together with the first hub are the main part of their group
    parts = star_components(first)
    labelled = write_and_read(placed.where("blocks > 1").join(parts, "node", "left").withColumn(
        "known", F.coalesce("component", "node")), "labelled_members")
    main = write_and_read(labelled.where("node = hubs[0]").select("grp", F.col("known").alias("main")), "main_parts")
    split = labelled.join(main, "grp").withColumn("last", (F.col("known") == F.col("main")).cast("int"))
    rest = split.where("last = 0")
    shares = write_and_read(rest.groupBy("grp").agg(F.ceil(F.sum("size") / limit).alias("parts")), "rest_sizes")
    part = F.pmod(F.xxhash64("node", F.lit(HUBS)), "parts")
    columns = ["grp", "part", "block", "node", "known", "last"]
    around = (rest.join(shares, "grp").withColumn("part", part).withColumn("home", F.col("block"))
              .withColumn("block", F.explode(blocks)).where("block != home"))
    across = split.join(shares, "grp").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return first.union(compared(around.select(*columns).union(across.select(*columns)), "more_links"))


def find_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id of the component; the document with that id is kept.
    """
    rows = (tables.keyed_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
            .withColumn("version", F.xxhash64("text")))
    signed = write_and_read(rows.select("doc_id", "version", "text").mapInArrow(_signatures, SIGNED), "signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    # numbers are given once, as the table is stored
    nodes = write_and_read(usable.groupBy("same", "other").agg(
        F.min(F.struct("doc_id", "version", "signature")).alias("first"))
        .select("same", "other", "first.*").withColumn("node", F.monotonically_increasing_id()), "nodes")

    bands = write_and_read(nodes.select("node", "signature").mapInArrow(_buckets, "grp long, node long"), "buckets")
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))) for k in (0, 1)]
    buckets = write_and_read(bands.groupBy("grp").agg(F.count("*").alias("n"), *members).where("n > 1")
                             .toDF("grp", "n", "a", "b").groupBy("n", "a", "b").agg(F.min("grp").alias("grp"))
                             .select("grp"), "shared_buckets")
    likely = _compare(bands.join(buckets, "grp").withColumn("size", F.lit(4 * HASHES)),
                      nodes.select("node", F.col("signature").alias("payload")),
                      _links(_alike_signatures, SIGNATURE_BLOCK), SIGNATURE_BLOCK)

    near = write_and_read(star_components(likely).join(nodes.select("node", "doc_id", "version"), "node"), "neighbours")
    # stored first: while these ids are few, the texts are filtered where they are read
    ids = write_and_read(near.select("doc_id").distinct(), "neighbour_ids")
    texts = write_and_read(rows.join(ids, "doc_id", "left_semi").join(near, ["doc_id", "version"])
                           .select("node", F.col("component").alias("grp"), F.col("text").alias("payload"))
                           .dropDuplicates(["node"]), "neighbour_texts")
    links = _compare(texts.select("grp", "node", F.octet_length("payload").alias("size")),
                     texts.select("node", "payload"), _links(_alike_sets, TEXT_BLOCK), TEXT_BLOCK)

    parts = write_and_read(star_components(links).join(nodes, "node").select("component", "same", "other", "doc_id"), "parts")
    least = write_and_read(parts.groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    found = write_and_read(nodes.join(parts.join(least, "component").select("same", "other", "component_id"),
                                      ["same", "other"], "left")
                           .select("same", "other", F.coalesce("component_id", "doc_id").alias("component_id")), "classes")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (usable.join(found, ["same", "other"]).select("doc_id", "n_shingles", "component_id")
            .union(signed.where(alone).select("doc_id", "n_shingles", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of every document."""
    return find_components(tables.read(spark, source_dir, "documents"))
