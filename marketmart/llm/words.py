"""Word hashing over whole Arrow batches with numpy.

Words are runs of bytes other than the ASCII white space characters.  All words of a batch
are found and hashed with a handful of array operations instead of one Python step each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes hashed at once; bounds the memory that a very long text takes.
BLOCK = 1 << 20
BASE, RUN_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 ... base ** (count - 1), modulo 2 ** 64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_POWERS = _powers(BASE, BLOCK + 1)
_INVERSES = _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts: byte positions, 64-bit hashes, and where texts begin."""

    data: np.ndarray  # all bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of a string column; nulls have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]] if values else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    ink = ~WHITE[data]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins, stops = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    begins[inner] = ink[inner]
    stops[:-1] &= ~ink[1:]
    stops[inner - 1] = ink[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, bounds))


def list_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of a string column, and the index of each text's first word (one more at the end)."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    first = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[bounds]
    return words.filter(real), first


def code_words(words: pa.Array) -> np.ndarray:
    """A number for each word that only equal words share."""
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def digest_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task."""
    coded = words.dictionary_encode()
    known = [xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()]
    return np.array(known, dtype=np.uint64)[coded.indices.to_numpy()]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out, word = np.empty(len(starts), dtype=np.uint64), 0
    while word < len(starts):
        origin = starts[word]
        last = max(word + 1, int(np.searchsorted(ends, origin + BLOCK, side="right")))
        if ends[word] - origin > BLOCK:  # one word longer than a block
            value = np.uint64(0)
            for at in range(origin, ends[word], BLOCK):
                part = data[at:min(at + BLOCK, ends[word])].astype(np.uint64) + np.uint64(1)
                value = mix(np.array([value + (part * _POWERS[:len(part)]).sum(dtype=np.uint64)]))[0]
            out[word] = value
        else:
            part = data[origin:ends[last - 1]].astype(np.uint64) + np.uint64(1)
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * _POWERS[:len(part)], out=total[1:])
            a, b = starts[word:last] - origin, ends[word:last] - origin
            out[word:last] = (total[b] - total[a]) * _INVERSES[a]
        word = last
    return mix(out)


def run_hashes(hashes: np.ndarray, size: int, base: int = RUN_BASE) -> np.ndarray:
    """A hash of every ``size`` consecutive words (also across texts: mask with ``runs_inside``)."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    count, done, power = len(hashes) - size + 1, 0, hashes
    total, width = np.zeros(count, dtype=np.uint64), 1
    while True:  # add up runs of doubling width
        if size & width:
            scale = np.uint64(pow(base, done, 1 << 64))
            total += power[done:done + count] * scale
            done += width
        if done == size:
            return mix(total)
        power = power[:-width] + power[width:] * np.uint64(pow(base, width, 1 << 64))
        width *= 2


def runs_inside(words: Words, size: int) -> np.ndarray:
    """Which of the runs that ``run_hashes`` covers lie within one text."""
    count = max(0, int(words.first[-1]) - size + 1)
    inside = np.ones(count, dtype=bool)
    for end in words.first[1:-1]:
        inside[max(0, end - size + 1):end] = False
    return inside


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` consecutive values, the leftmost of equals."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    at, done = np.arange(len(values)), 1
    while done < width:  # windows of doubling width, the last step overlaps
        step = min(done, width - done)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        done += step
    return at
