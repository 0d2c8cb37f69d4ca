"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the passages of toxic text
around telling words, those that a far larger share of toxic than of ordinary documents holds.  A
word stays telling when a few ordinary documents quote it or are labelled wrongly; the ordinary
dictionary leaves it out.  How common a telling word must be, how many neighbouring words a passage
takes in, and the size of the dictionary, are those that get most labels right on labelled documents
kept out of both.  A window of text is compressed twice, with the ordinary dictionary alone and with
the toxic one put before it; as both end in the same bytes, the lengths differ only where
the window repeats toxic text.  A document's distance is its largest saving over all
windows, and its score is a logistic curve around the saving that best separated the same kept-out
documents.

Training reads at most ``MAX_TRAINING`` labelled documents of each class, picked by a hash of
their id; scoring reads every whole text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.llm import tables

MAX_TRAINING = 5000
WINDOW, OVERLAP = 256, 16
ORDINARY_BYTES = 64 << 10
# Choices: the share of toxic documents that hold a telling word, neighbouring words on each side of it,
# and bytes of the toxic dictionary.
TOXIC_CHOICES = [(0.0, 0, 1 << 10), (0.02, 0, 1 << 10), (0.02, 1, 4 << 10)]
SAMPLE_BYTES = 400
# Telling words stand in this many toxic documents at least, and in this many times the share of ordinary ones.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the ids, never used for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; small enough to travel with every task."""

    ordinary: bytes
    toxic: bytes
    threshold: float

    def distances(self, texts: list[str]) -> list[int]:
        """The largest saving in bytes over the windows of each text."""
        plain, other = (self._compressor(d).compress for d in (self.ordinary, self.toxic + self.ordinary))
        out = []
        for text in texts:
            # the compressor looks for no match in the last 8 bytes, so the text must not end there
            data = text.lower().encode() + b" " * 8
            windows = (data[i:i + WINDOW] for i in range(0, len(data), WINDOW - OVERLAP))
            out.append(max((len(plain(w)) - len(other(w)) for w in windows), default=0))
        return out

    def scores(self, texts: list[str]) -> list[float]:
        """0 to 1; 0.5 and more means toxic."""
        return [1 / (1 + math.exp(min(50.0, self.threshold - d))) for d in self.distances(texts)]

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        """Short matches count, and headers that would only add equal bytes are left out."""
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_LAZY2, window_log=17, chain_log=16, hash_log=17,
                search_log=4, min_match=4, write_content_size=False, write_dict_id=False))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; samples that fit in whole, or are too few to train on, are used as they are."""
    if sum(map(len, samples)) <= size:
        return b"".join(samples)
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _best_cut(distances: list[int], labels: list[int]) -> tuple[float, float]:
    """The share of labels that the best cut between two savings gets right, and that cut."""
    if not distances:
        return 0.0, 2.5
    d, y = np.array(distances), np.array(labels)
    return max(((((d >= c) == y).mean(), c - 0.5) for c in range(1, max(2, d.max() + 2))), key=lambda found: found[0])


def telling_words(ordinary: list[str], toxic: list[str], share: float = 0.0) -> set[str]:
    """Words that mark toxic documents, by the documents of each kind that hold them."""
    plain, rude = (Counter(w for t in texts for w in set(t.split())) for texts in (ordinary, toxic))
    # half a document more, so that a word no ordinary document holds has a share too
    return {w for w, n in rude.items() if n >= max(LEAST_DOCUMENTS, share * len(toxic))
            and n * max(1, len(ordinary)) >= LEAST_RATIO * (plain[w] + 0.5) * len(toxic)}


def _passages(text: str, telling: set[str], context: int) -> str:
    """The telling words of a text with ``context`` words on each side."""
    words = text.split()
    near = {k for i, w in enumerate(words) if w in telling for k in range(i - context, i + context + 1)}
    return " ".join(["", *(words[k] for k in sorted(near) if 0 <= k < len(words)), ""])


def fit(ordinary: list[str], toxic: list[str], calibration: list[tuple[str, int]]) -> ToxicityModel:
    """Train both dictionaries; choose and calibrate on labelled texts that neither has seen."""
    ordinary, toxic = [t.lower() for t in ordinary], [t.lower() for t in toxic]
    everything = telling_words(ordinary, toxic)
    plain = [t if everything.isdisjoint(t.split()) else " ".join(w for w in t.split() if w not in everything)
             for t in ordinary]
    plain = _dictionary([t.encode()[i:i + SAMPLE_BYTES] for t in plain
                         for i in range(0, len(t.encode()), SAMPLE_BYTES)], ORDINARY_BYTES)
    texts, labels = [t for t, _ in calibration], [y for _, y in calibration]
    best = None
    for share, context, size in TOXIC_CHOICES:
        telling = telling_words(ordinary, toxic, share)
        passages = [p.encode() for p in (_passages(t, telling, context) for t in toxic) if p.strip()]
        model = ToxicityModel(plain, _dictionary(passages, size), 0.0)
        right, cut = _best_cut(model.distances(texts), labels)
        if best is None or right > best[0]:
            best = right, ToxicityModel(plain, model.toxic, cut)
    return best[1]


def train(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fifth.

    Another fifth calibrates, the other three train.  Rows without a label, a text or an id
    are not used.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("toxic") == y).select("doc_id", "toxic").orderBy(*order).limit(max_training)
              for y in (0, 1)]
    # the picked ids are at most 2 * max_training rows
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select("text", "toxic", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 4))
            .collect())
    parts = {(y, late): [t for t, label, c in rows if label == y and c == late]
             for y in (0, 1) for late in (False, True)}
    # calibrate on as many of each class as the labels hold
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    ordinary = parts[0, True]
    toxic = parts[1, True][:max(1, round(len(ordinary) * share / max(1e-9, 1 - share)))]
    return fit(parts[0, False], parts[1, False], [(t, 0) for t in ordinary] + [(t, 1) for t in toxic])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``toxicity`` (0 to 1), which replaces one of that name.

    Null and empty texts save nothing, so they score low.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.scores(texts), pa.float64())],
                [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and decision for every document; ``held_out`` marks ids never trained on."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, tables.read(spark, source_dir, "labels"))
    scored = score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
