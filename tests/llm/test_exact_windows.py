"""Benchmark windows and repeated windows against plain Python, and the pipeline as a whole.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketmart.llm import decontamination, substring_dedup, suffix_dedup

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
GREEK = "Ο.Σ. a1"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta Gamma delta-x ΟΣ ß İ ı 7 ﬁn".split()) for _ in range(n))


def _items() -> list[tuple[str, str | None]]:
    rng = random.Random(1)
    return [("a", "Ο Σ a1"), ("b", "x"), ("c", None), ("d", "..."), *((f"i{k}", _prose(rng, 30)) for k in range(6)),
            ("same", _prose(random.Random(1), 30))]


def _docs() -> list[tuple[int, str | None]]:
    rng, items = random.Random(2), _items()
    mixed = [_prose(rng, 20) + ", " + rng.choice(items[4:])[1].swapcase()[:120] + "\n" + _prose(rng, 9) for _ in range(30)]
    return [*enumerate([GREEK, "X", "xx", "", None, *mixed]), (5, mixed[0])]


def _hits(text: str | None) -> tuple[int, int, set[str]]:
    words, hit, found = WORD.findall((text or "").translate(SMALL)), set(), set()
    for name, item in _items():
        own = WORD.findall((item or "").translate(SMALL))
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), found


@pytest.mark.parametrize("max_windows", [200_000, 30])
def test_benchmark_hits_equal_brute_force(spark, max_windows):
    """Also with the benchmark cut into parts."""
    docs = spark.createDataFrame(_docs(), "doc_id int, text string")
    windows = decontamination.Windows(spark.createDataFrame(_items(), "item_id string, text string"), max_windows=max_windows)
    assert (windows.parts > 1) == (max_windows == 30)
    names = {}
    for r in windows.table.collect():
        names.setdefault(r.window, set()).add(r.item_id)
    got = sorted((r.doc_id, r.contamination.n_words, r.contamination.n_hit,
                  sorted(set().union(*[names[w] for w in r.contamination.windows])))
                 for r in decontamination.scan(docs, windows).collect())
    assert got == sorted((i, n, k, sorted(found)) for i, t in _docs() for n, k, found in [_hits(t)])
    assert got[0][2] == 3  # the Greek letters, whose small form depends on their neighbours


def test_long_words_are_told_apart(spark):
    """Two words of 1,024 letters for which simple polynomial hashes agree."""
    a = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    b = "".join("ba"[bin(i).count("1") % 2] for i in range(1024))
    shared = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{shared} {a}"), (2, f"{shared} {b}"), (3, f"{shared} {b}")], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == {1: 0, 2: 0, 3: 13}


def test_pipeline_keeps_clean_documents(spark, scratch, monkeypatch):
    """Each stage's decision takes effect, and clean documents reach the tokens."""
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    insults = ["zorkface", "blightwit", "grumbleskull"]
    rude = [f"{text(20)} {rng.choice(insults)} {text(5)} {rng.choice(insults)} {text(20)}" for _ in range(80)]
    plain = [text(60) for _ in range(300)]
    passage, question = text(40), text(30)
    special = [plain[0], plain[1] + " more", f"{text(30)} {passage}", f"{text(30)} {passage}", f"{text(20)} {question}"]
    texts = [*plain, *rude, *special]
    rows = [(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(300 <= i < 380)) for i in range(380)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sum(i in got for i in range(300)) > 290
    assert sum(i in got for i in range(300, 380)) < 8
    assert not {380, 381, 384} & set(got)
    assert passage in got[382] and passage not in got[383]


def test_passages_partly_held_by_an_earlier_document_are_found(spark):
    """Made-up triples: the second and third text share 60 words, and the first holds 45 of them."""
    rng, rows = random.Random(5), []
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    for k in range(200):
        passage, at = prose(60), rng.randrange(16)
        for i, shared in enumerate((passage[at:at + 45], passage, passage)):
            rows.append((3 * k + i, " ".join(prose(rng.randrange(40)) + shared + prose(rng.randrange(40)))))
    found = suffix_dedup.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id, r.end - r.begin) for r in found) == [(3 * k + 2, 3 * k + 1, 60) for k in range(200)]


def test_a_line_repeated_in_most_rows_is_split_and_whole(spark):
    """Made-up documents that repeat one line: all words but those of the first line are repeats."""
    line = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(i, "\n".join([line] * 40)) for i in range(60)], "doc_id long, text string")
    covered = {i: set() for i in range(60)}
    for r in suffix_dedup.repeated_spans(docs).collect():
        covered[r.doc_id].update(range(r.begin, r.end))
    assert covered[0] == set(range(12, 480)) and all(covered[i] == set(range(480)) for i in range(1, 60))


def test_comparing_edges_takes_little_more_memory_than_the_edges():
    rng, count, rows = np.random.default_rng(3), 1 << 18, []
    for name in range(8):  # made-up slices of one document each; half of their edges are shared
        hashes = np.concatenate([np.arange(count // 2), rng.integers(1 << 40, 1 << 62, count // 2)]).astype(np.uint64)
        places, one = (substring_dedup._pack(x) for x in (np.arange(count), np.array([name])))
        rows.append((0, name, hashes.tobytes(), places, one, None, substring_dedup._pack(np.array([0]))))
    table = substring_dedup._table(rows, substring_dedup.EDGES)
    tracemalloc.start()
    try:
        found = substring_dedup._compare(table).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [r["slice"] for r in found] == [*range(1, 8)]
    assert all((substring_dedup._unpack(r["places"]) == np.arange(count // 2)).all() for r in found)
    assert peak < 40 * 8 * count
