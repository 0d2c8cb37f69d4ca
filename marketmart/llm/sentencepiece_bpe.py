"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut into pieces-to-be: runs of spaces with the non-space characters after them.
No vocabulary piece has a space behind another character, so merges never cross these cuts
and each distinct cut needs encoding only once per task.  Encoding starts from single
characters and always merges the adjacent pair with the best score next, the leftmost of
equals, until no adjacent pair forms a piece; characters outside the vocabulary become
their UTF-8 bytes.  Many short cuts are merged side by side in a numpy matrix; long ones
use a heap as agenda.

Every newly encoded cut is compared with the sentencepiece library, batch by batch, and a
difference raises an error.

Null and empty texts have no pieces (only begin and end ids where these are asked for).
Repeated rows give repeated results.
"""

from __future__ import annotations

import codecs
import heapq
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import tables

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CUT = re.compile(" +[^ ]*")
# Cuts of up to this many characters are merged side by side.
SHORT = 32
NONE = np.iinfo(np.int64).max
# Encoded cuts that a task remembers; about 250 bytes each.
REMEMBERED = 600_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class MergeEncoder:
    """Encoder and decoder built from the bytes of a sentencepiece model file."""

    def __init__(self, model: bytes, check: bool = True):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.check = check
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in plain):
            raise ValueError("the vocabulary has pieces that run across a space")
        self.ids = {pieces[i]: i for i in plain}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.bos, self.eos = lib.bos_id(), lib.eos_id()
        self.surface = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        for i in range(size):
            if lib.is_control(i):
                self.surface[i] = b""
            elif lib.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        # (left piece, right piece) -> merged piece, for every way to halve a piece
        scores = {i: lib.get_score(i) for i in plain}
        order = {s: k for k, s in enumerate(sorted({-x for x in scores.values()}))}
        merges = sorted((self.ids[p[:k]] * size + self.ids[p[k:]], order[-scores[i]], i)
                        for p, i in self.ids.items() for k in range(1, len(p))
                        if p[:k] in self.ids and p[k:] in self.ids)
        self.size = size
        self.pair_keys = np.array([k for k, _, _ in merges] or [-1], dtype=np.int64)
        # order and piece in one number, so that the smallest is the pair to merge next
        self.pair_ids = np.array([o * size + i for _, o, i in merges] or [0], dtype=np.int64)
        chars = sorted((ord(p), i) for p, i in self.ids.items() if len(p) == 1)
        self.char_codes = np.array([c for c, _ in chars], dtype=np.int64)
        self.char_ids = np.array([i for _, i in chars], dtype=np.int64)
        self.pairs = dict(zip(self.pair_keys.tolist(), self.pair_ids.tolist()))
        self.known: dict[str, bytes] = {}

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each adjacent pair merges to, as order * size + piece; NONE if no piece."""
        key = np.where((left >= 0) & (right >= 0), left * self.size + right, -2)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ids[at], NONE)

    def _symbols(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids of characters; a character outside the vocabulary is -2 - its code."""
        at = np.minimum(np.searchsorted(self.char_codes, codes), len(self.char_codes) - 1)
        return np.where(self.char_codes[at] == codes, self.char_ids[at], -2 - codes)

    def _out(self, symbols: np.ndarray) -> bytes:
        if (symbols >= 0).all():
            return symbols.astype("<u4").tobytes()
        out: list[int] = []
        for s in symbols.tolist():
            out += [s] if s >= 0 else [self.byte_ids[b] for b in chr(-2 - s).encode()]
        return np.array(out, "<u4").tobytes()

    def _side_by_side(self, cuts: list[str], width: int) -> list[bytes]:
        """Merge the best pair of every row at once, until no row has one left."""
        codes = np.frombuffer("".join(c.ljust(width, "\0") for c in cuts).encode("utf-32-le"), "<u4")
        sizes = np.array([len(c) for c in cuts])
        rows = self._symbols(codes.astype(np.int64).reshape(len(cuts), width))
        rows = np.where(np.arange(width) < sizes[:, None], rows, -1)
        pairs = self._merged(rows[:, :-1], rows[:, 1:])
        at, out = np.arange(len(cuts)), [b""] * len(cuts)
        columns = np.arange(width - 1)
        while len(at):
            best = pairs.argmin(axis=1)  # the leftmost of equals
            new = pairs[np.arange(len(at)), best]
            if (over := new == NONE).any():
                self._finish(rows[over], sizes[over], at[over], out)
                live = ~over
                rows, pairs, sizes, at, best, new = (x[live] for x in (rows, pairs, sizes, at, best, new))
            line, new = np.arange(len(at)), new % self.size
            # close the gap behind the merged pair, then look up its two new neighbours
            behind = columns >= best[:, None]
            rows[:, 1:-1] = np.where(behind[:, :-1], rows[:, 2:], rows[:, 1:-1])
            rows[:, -1] = -1
            rows[line, best] = new
            pairs[:, :-1] = np.where(behind[:, :-1], pairs[:, 1:], pairs[:, :-1])
            pairs[:, -1] = NONE
            pairs[line, best] = self._merged(new, rows[line, best + 1])
            inner = np.flatnonzero(best)
            pairs[inner, best[inner] - 1] = self._merged(rows[inner, best[inner] - 1], new[inner])
            sizes = sizes - 1
        return out

    def _finish(self, rows: np.ndarray, sizes: np.ndarray, at: np.ndarray, out: list[bytes]) -> None:
        """Put the ids of fully merged rows at their places of ``out``."""
        flat = rows[np.arange(rows.shape[1]) < sizes[:, None]]
        joined, end = flat.astype("<u4").tobytes(), 4 * np.cumsum(sizes)
        for i, a, b in zip(at.tolist(), (end - 4 * sizes).tolist(), end.tolist()):
            out[i] = joined[a:b]
        other = np.flatnonzero(((rows < 0) & (np.arange(rows.shape[1]) < sizes[:, None])).any(axis=1))
        for i in other:
            out[at[i]] = self._out(rows[i, :sizes[i]])

    def _by_agenda(self, cut: str) -> bytes:
        """Heap of adjacent pairs by score, then position; outdated entries are skipped."""
        symbols = self._symbols(np.array([ord(c) for c in cut], dtype=np.int64)).tolist()
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and symbols[left] >= 0 and symbols[right] >= 0:
                key = symbols[left] * self.size + symbols[right]
                if key in self.pairs:
                    order, new = divmod(self.pairs[key], self.size)
                    heapq.heappush(agenda, (order, left, right, new, key))

        for i in range(len(symbols) - 1):
            add(i, i + 1)
        while agenda:
            _, left, right, new, key = heapq.heappop(agenda)
            if (symbols[left] is None or symbols[right] is None or after[left] != right
                    or symbols[left] * self.size + symbols[right] != key):
                continue
            symbols[left], symbols[right] = new, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            add(before[left], left)
            add(left, after[left])
        return self._out(np.array([s for s in symbols if s is not None], dtype=np.int64))

    def _learn(self, cuts: list[str]) -> None:
        """Encode cuts not met before and compare them with the library."""
        cuts.sort(key=len)
        spaced = [c.replace(" ", SPACE) for c in cuts]
        done: list[bytes] = []
        while len(done) < len(cuts) and len(cuts[len(done)]) <= SHORT:
            width = next(w for w in (6, 10, 16, SHORT) if len(cuts[len(done)]) <= w)
            end = len(done)
            while end < len(cuts) and len(cuts[end]) <= width and end - len(done) < 8192:
                end += 1
            done += self._side_by_side(spaced[len(done):end], width)
        done += [self._by_agenda(c) for c in spaced[len(done):]]
        if self.check:
            # the library itself puts one space before a text
            for begin in range(0, len(cuts), 8192):
                part, own = cuts[begin:begin + 8192], done[begin:begin + 8192]
                right = self.library.encode([c[1:] for c in part], num_threads=1)
                if part[0] == " ":  # nothing to the library, a space in a text of spaces
                    part, own, right = part[1:], own[1:], right[1:]
                ids = np.fromiter(itertools.chain.from_iterable(right), "<u4")
                if b"".join(own) != ids.tobytes() or [len(o) // 4 for o in own] != [*map(len, right)]:
                    raise ValueError(f"encoding differs from the sentencepiece library, among {part[:5]!r} ...")
        self.known.update(zip(cuts, done))

    def encode(self, texts: list[str], bos: bool = True, eos: bool = True) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [CUT.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = set().union(*cut).difference(self.known) if cut else set()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*cut)
        if new:
            self._learn(list(new))
        first = np.array([self.bos], "<u4").tobytes() if bos else b""
        last = np.array([self.eos], "<u4").tobytes() if eos else b""
        return [b"".join([first, *map(self.known.__getitem__, c), last]) for c in cut]

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` gives them: joined pieces without the space put before the text; bytes
        that are not UTF-8 become U+FFFD each."""
        joined = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "each_byte")


def tokenize(docs: DataFrame, model: bytes, bos: bool = True, eos: bool = True,
             check: bool = True) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text; more columns are left out).

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers) and decoded, one
    row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeEncoder(shared.value, check)
        for batch in batches:
            for part in tables.text_slices(batch, limit=1 << 20):
                ids = encoder.encode(part.column("text").to_pylist(), bos, eos)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    rows = tables.keyed_text(docs)
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {key}, ids binary, decoded string")


def model_bytes(folder: str | None = None) -> bytes:
    """The model file of a tokenizer folder (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    coded = tokenize(tables.read(spark, source_dir, "documents"), model_bytes())
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
