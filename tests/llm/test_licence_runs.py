"""Licence notices inside longer texts, against a plain search over all runs of pieces."""

from __future__ import annotations

import random
import re
import textwrap

from marketmart.llm import licences


def _best_similarity(text: str) -> float:
    """The highest Dice value of any run of pieces with any template."""
    pieces = [re.findall("[a-z0-9]+", p) for line in text.lower().split("\n") for p in re.split(licences.PIECE_END, line)]
    pieces, best = [p for p in pieces if p], 0.0
    for i in range(len(pieces)):
        for j in range(i, len(pieces)):
            words = sum(pieces[i:j + 1], [])
            own = {f"{a} {b}" for a, b in zip(words, words[1:])}
            for _, t in licences.TEMPLATES:
                other = set(licences.template_bigrams(t))
                best = max(best, 2 * len(own & other) / max(1, len(own) + len(other)))
    return best


def test_notices_are_found_wherever_they_stand(spark):
    """Made-up prose around every template: on its own line, wrapped, and between sentences."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcde") for _ in range(5)) for _ in range(n)) + "."
    rows, want = [], {}
    for i, (name, notice) in enumerate(licences.TEMPLATES):
        flat = " ".join(notice.split())
        wrapped = textwrap.fill(flat, 60)
        rows += [(3 * i, f"{prose(30)}\n{flat}\n{prose(30)}"), (3 * i + 1, f"{prose(9)}\n\n{wrapped}\n\n{prose(80)}"),
                 (3 * i + 2, f"{prose(20)} {flat} {prose(20)}")]
        want |= {3 * i: (name, 2, 2), 3 * i + 1: (name, 3, 3 + wrapped.count("\n")), 3 * i + 2: (name, 1, 1)}
    got = {r.doc_id: [(s.licence, s.line, s.last_line) for s in r.statements]
           for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [found] for i, found in want.items()}


def test_altered_notices_equal_a_plain_search(spark):
    rng = random.Random(8)
    rows = [(-1, None), (-2, ""), (-3, "MIT"), (-4, "\n.\n! ?"), (-5, "the software " * 3000)]
    for i in range(60):
        words = rng.choice(licences.TEMPLATES)[1].split()
        words = [w if rng.random() > 0.12 else "changed" for w in words]
        rows.append((i, "Before it.\n" + textwrap.fill(" ".join(words), rng.choice([30, 80])) + "\nAfter it."))
    got = {r.doc_id: max((s.similarity for s in r.statements), default=0.0)
           for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        best = _best_similarity(text or "") if i > -5 else 0.0
        assert abs(got[i] - (best if best >= licences.THRESHOLD else 0.0)) < 1e-12, (i, text)
