"""Document fingerprints: a Merkle tree over sections, paragraphs and short runs of words.

Leaves are runs of a few words.  A run ends at a line break or after a word picked by its
hash, so an edit moves no borders elsewhere.  A paragraph (line) hashes its leaves, a section
its paragraphs (it ends after a paragraph picked by its hash), the root the sections.  Equal
roots mean equal texts; where roots differ, comparing sections, paragraphs and leaves in turn
leads to the edits.

A fingerprint is text: the root, then a 32-bit code of every leaf, with ``.`` after each
paragraph and ``/`` after each section.  Likeness is the Dice coefficient of two
fingerprints' leaf codes, and 1 for equal roots.

Null and empty texts share the fingerprint of no leaves.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables
from marketmart.llm.words import hash_spans, split_words

LEAF_WORDS, SECTION_PARAGRAPHS = 4, 4
CODE = 8  # hexadecimal digits of a leaf's code
NO_ID = -(1 << 63)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text."""
    column = pa.array(texts, pa.string())
    words = split_words(column)
    sizes = np.array([len(t.encode()) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    # a leaf starts with the text, after a line break and after a picked word
    picked = words.starts[1:][words.hashes[:-1] % np.uint64(LEAF_WORDS) == 0]
    lines = np.flatnonzero(words.data == 0x0A) + 1
    starts = np.union1d(np.union1d(bounds[:-1], picked), lines)
    starts = starts[starts < bounds[-1]]
    ends = np.append(starts[1:], bounds[-1])[:len(starts)]
    leaves = hash_spans(words.data, starts, ends)
    codes = [f"{c:0{CODE}x}" for c in (leaves >> np.uint64(64 - 4 * CODE)).tolist()]
    closes = (words.data[ends - 1] == 0x0A) if len(ends) else np.zeros(0, bool)
    out, first = [], np.searchsorted(starts, bounds)
    for text in range(len(texts)):
        a, b = first[text], first[text + 1]
        cuts = [*(np.flatnonzero(closes[a:b]) + a + 1)]
        cuts += [b] if b > a and (not cuts or cuts[-1] < b) else []
        root, section, parts = hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16), []
        for begin, end in zip([a, *cuts], cuts):
            paragraph = hashlib.blake2b(leaves[begin:end].tobytes(), digest_size=16).digest()
            section.update(paragraph)
            ended = paragraph[0] % SECTION_PARAGRAPHS == 0 or end == b
            parts += ["".join(codes[begin:end]), "/" if ended else "."]
            if ended:
                root.update(section.digest())
                section = hashlib.blake2b(digest_size=16)
        out.append(f"{root.hexdigest()}:{''.join(parts)}")
    return out


def leaf_codes(fingerprint: str) -> Counter:
    """How often each leaf code stands in a fingerprint."""
    runs = fingerprint.partition(":")[2].replace("/", ".").split(".")
    return Counter(run[i:i + CODE] for run in runs for i in range(0, len(run), CODE))


def likeness(a: str, b: str, codes_a: Counter | None = None, codes_b: Counter | None = None) -> float:
    """0 (nothing in common) to 1 (equal)."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    x, y = codes_a or leaf_codes(a), codes_b or leaf_codes(b)
    return 2 * (x & y).total() / max(1, x.total() + y.total())


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Indexes of paragraphs of ``a`` that ``b`` doesn't hold, skipping sections found whole."""
    sections = [s.split(".") for s in a.partition(":")[2].split("/")[:-1]]
    known = {*b.partition(":")[2].split("/")[:-1]}
    paragraphs, out, at = {p for s in known for p in s.split(".")}, [], 0
    for section in sections:
        if ".".join(section) not in known:
            out += [at + i for i, p in enumerate(section) if p not in paragraphs]
        at += len(section)
    return out


def with_next(docs: DataFrame) -> DataFrame:
    """Rows sorted by id within ranges; each range ends with a copy of the next one's first row.

    Returns id, text, bucket and ``border`` (true for these copies).  The ranges' limits are
    one number per shuffle partition, all that reaches the driver.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    bucket = F.lit(0)
    for k, cut in enumerate(cuts, 1):
        bucket = F.when(F.col("id") >= int(cut), k).otherwise(bucket)
    placed = rows.withColumn("bucket", bucket)
    firsts = [(r.bucket, r.id) for r in placed.groupBy("bucket").agg(F.min("id").alias("id"))
              .orderBy("bucket").collect()]
    before = {i: firsts[k - 1][0] for k, (_, i) in enumerate(firsts)}
    target = F.lit(None).cast("int")
    for i, b in before.items():
        target = F.when(F.col("id") == i, b).otherwise(target)
    borders = rows.where(F.col("id").isin([*before])).select("id", "text", target.alias("bucket"))
    return (placed.withColumn("border", F.lit(False)).union(borders.withColumn("border", F.lit(True)))
            .repartition(n, "bucket").sortWithinPartitions("bucket", "border", "id", "text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited text and the next one; one row waits for its successor."""
    waiting: dict | None = None
    for batch in batches:
        for part in tables.text_slices(batch, limit=1 << 20):
            rows = ([waiting] if waiting else []) + part.to_pylist()
            waiting = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a["border"] and a["bucket"] == b["bucket"]]
            halves = [len(a["text"]) // 2 for a, _ in pairs]
            edited = [a["text"][:len(a["text"]) - k] + b["text"][:k] for (a, b), k in zip(pairs, halves)]
            own = fingerprints([r["text"] for r in rows])
            mark = {id(r): (f, leaf_codes(f)) for r, f in zip(rows, own)}
            out = []
            for (a, b), text, other in zip(pairs, edited, fingerprints(edited)):
                (f, codes), (g, next_codes) = mark[id(a)], mark[id(b)]
                out.append((None if a["id"] == NO_ID else a["id"], len(a["text"]),
                            hashlib.sha256(text.encode()).hexdigest(), f, other,
                            likeness(f, other, codes), likeness(f, g, codes, next_codes)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                     "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited text and with the next one.

    The edited text ends in the beginning of the next document, by ascending id; the first
    follows the last.
    """
    docs = tables.keyed_text(tables.read(spark, source_dir, "documents"))
    return with_next(docs).mapInArrow(_compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"))
