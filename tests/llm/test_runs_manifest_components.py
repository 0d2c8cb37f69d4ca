"""Runs, manifest and components against plain Python on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from marketmart.llm import manifest, minhash_dedup, periodic_runs

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, runs string, node long, hash string, grp long"


def _words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    base = [str(rng.randrange(999)) for _ in range(150)]
    changed = [*base[:70], "New", *base[71:]]
    texts = [" ".join(base), " ".join(base).replace(" ", "\t\n"), " ".join(changed), " ".join(base * 3), "", None, " \n ",
             "one", "ONE", "a b", "go " * 400, "ab cd " * 9 + "ab", "é É x " * 8, "\x0b\x1c x\x00 " * 13,
             "w" * 70_000 + " " + " ".join(str(i % 700) for i in range(9000))]
    texts += ["a b c " * 6 + "x " + "d " * 20 + "p q p q r " * 5 + "p q p q " * 4]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(40)]
    return [*enumerate(texts), (3, "another text under a used id"), (3, "another text under a used id"), (None, texts[0]),
            (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with more columns whose names the operators use themselves."""
    rows = [(i, t, None if (i or 0) % 5 == 0 else "xy"[(i or 0) % 2], "r", 1, "h", 2) for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _all_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """Every period on its own; the smallest one of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(len(words) // 2, 800) + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((a, n, p) for (a, n), p in found.items())


def test_runs_equal_brute_force(docs, nothing):
    want = []
    for i, text in _texts():
        words = _words(text)
        runs = _all_runs(words)
        again = {w for a, n, p in runs for w in range(a + p, a + n)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in again)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
           for r in periodic_runs.detect_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(len(r) > 1 for _, _, r, _ in want)
    assert periodic_runs.run_report(nothing).count() == 0


def test_run_report(docs):
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert got[10][1:6] == (1, 0, 400, 1, 400_000)
    assert got[10].runs_sha256 == hashlib.sha256(b"0,400,1\n").hexdigest()
    assert got[10].collapsed_sha256 == hashlib.sha256(b"go").hexdigest()
    assert got[5][1:6] == (0, None, None, None, None)
    assert got[5].runs_sha256 == got[5].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _roots(rows: list[tuple]) -> tuple[dict, str]:
    groups: dict = {}
    for i, text, lang in rows:
        groups.setdefault(lang, []).append((i is not None, i, _leaf(i, text, lang)))
    tops = {g: _root([leaf for *_, leaf in sorted(found, key=lambda x: (x[0], x[1] or 0, x[2]))]) for g, found in groups.items()}
    return tops, _root([tops[g] for g in sorted(tops, key=lambda g: (g is not None, g or ""))])


@pytest.mark.parametrize("copies", [1, 50])
def test_manifest_proves_every_row(docs, copies):
    """With 50 copies of each row, groups are larger than a block."""
    rows = (docs.select(F.expr(f"explode(sequence(1, {copies}))").alias("n"), "*")
            .withColumn("doc_id", F.col("doc_id") + 1000 * (F.col("n") - 1)).drop("n"))
    tops, root = _roots([tuple(r) for r in rows.select("doc_id", "text", "lang").collect()])
    proved = manifest.prove(rows, ["doc_id", "text", "lang"], "lang", "doc_id", keep=["doc_id", "lang", "text"])
    changed = F.when(F.col("doc_id") % 3 == 0, manifest.leaf("doc_id", F.concat("text", F.lit(".")), "lang")).otherwise(F.col("leaf"))
    got = manifest.verify(proved.withColumn("claimed", changed), "claimed").collect()
    assert len(got) == copies * len(_texts())
    for r in got:
        assert (r.leaf, r.subroot, r.root) == (_leaf(r.doc_id, r.text, r.lang), tops[r.lang], root)
        assert r.verified == (r.claimed == r.leaf) == (r.folded_root == root)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_one_row_and_of_none(docs, nothing):
    one = manifest.prove(docs.where("doc_id = 7"), ["text"], "lang", "doc_id").first()
    assert one.leaf == one.subroot == one.root == _leaf("one") and one.proof == []
    assert manifest.prove(nothing, ["text"], "lang", "doc_id").count() == 0


def _components(rows: list[tuple[int, str | None]]) -> list[tuple]:
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = _words((text or "").translate(small))
        sets.append(set(zip(words, words[1:])) or set(words))
    parent = list(range(len(rows)))

    def top(x: int) -> int:
        return x if parent[x] == x else top(parent[x])

    for a, first in enumerate(sets):
        for b in range(a):
            if rows[a][0] is not None and rows[b][0] is not None and first and sets[b]:
                if 100 * len(first & sets[b]) >= 80 * len(first | sets[b]):
                    parent[top(a)] = top(b)
    least: dict = {}
    for k, (i, _) in enumerate(rows):
        least[top(k)] = i if i is None else min(i, least.get(top(k), i))
    return sorted(((i, len(sets[k]), least[top(k)], i == least[top(k)]) for k, (i, _) in enumerate(rows)), key=str)


def test_components_equal_brute_force(docs, nothing):
    got = minhash_dedup.find_components(docs)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _components(_texts())
    assert minhash_dedup.find_components(nothing).count() == 0


def _drifting() -> list[tuple[int, str]]:
    """A group around one text, and a chain in which only neighbours are near."""
    rng, rows = random.Random(3), []
    base = [str(rng.randrange(10**6)) for _ in range(60)]
    for i in range(80):
        words = list(base)
        for _ in range(rng.choice([1, 3, 4])):
            words[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        rows.append((i * 7 % 1009, " ".join(words)))
    for i in range(60):
        for _ in range(2):
            base[rng.randrange(60)] = f"y{rng.randrange(10**6)}"
        rows.append((2000 + i * 7 % 1009, " ".join(base)))
    return rows


def test_groups_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "TEXT_BLOCK", 8000)
    monkeypatch.setattr(minhash_dedup, "SIGNATURE_BLOCK", 4 * minhash_dedup.HASHES * 20)
    found = minhash_dedup.find_components(spark.createDataFrame(_drifting(), "doc_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == _components(_drifting())
