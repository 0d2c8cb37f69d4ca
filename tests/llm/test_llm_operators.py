"""Text operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
import zlib
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketmart.llm import (decontamination, fingerprints, jaccard_join, licences, quotations,
                            sentencepiece_bpe, substring_dedup, suffix_dedup, toxicity, warc)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, hashes string, n_chars long"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 7))) for _ in range(n))


def _rows() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, shared passages, very long, empty and null ones."""
    base, shared = _prose(1, 120), _prose(2, 70)
    changed = base.split(" ")
    changed[60] = "changed"
    return [(1, base), (2, base), (3, " ".join(changed)), (4, _prose(3, 40) + "\n" + shared + "\t" + _prose(4, 30)),
            (5, shared + "  " + _prose(5, 90)), (6, ""), (7, None), (8, " \n\t "), (9, "one two three"),
            (10, "one two three"), (11, "x" * 70_000 + " " + _prose(6, 3000)), (12, _prose(7, 13)),
            (12, _prose(7, 13)), (None, base), (None, None), (13, "\x0b\x00a▁b　c 😀"), (14, "go " * 400)]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "k", "h", len(t or "")) for i, t in _rows()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library(docs, nothing):
    model = sentencepiece_bpe.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = sorted((r.doc_id or 0, r.ids, r.decoded) for r in sentencepiece_bpe.tokenize(docs, model).collect())
    want = []
    for i, text in _rows():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((i or 0, b"".join(x.to_bytes(4, "little") for x in ids), library.decode(ids)))
    assert got == sorted(want)
    assert sentencepiece_bpe.tokenize(nothing, model).count() == 0


def _first_copies(size: int) -> dict[int, list[bool]]:
    """Brute force: the words of each document covered by windows that an earlier one holds."""
    first: dict = {}
    rows = sorted((i, WORD.findall(t or "")) for i, t in _rows() if i is not None)
    for i, words in rows:
        for a in range(len(words) - size + 1):
            first.setdefault(tuple(words[a:a + size]), i)
    out = {}
    for i, words in rows:
        cover = [False] * len(words)
        for a in range(len(words) - size + 1):
            if first[tuple(words[a:a + size])] < i:
                cover[a:a + size] = [True] * size
        out[i] = cover
    return out


def test_repeated_windows_go(docs, nothing):
    texts, want = dict(_rows()), _first_copies(13)
    for r in substring_dedup.remove_repeats(docs).where("doc_id is not null").collect():
        words = WORD.findall(texts[r.doc_id] or "")
        assert (r.n_words, r.n_removed) == (len(words), sum(want[r.doc_id]))
        assert r.kept == " ".join(w for w, c in zip(words, want[r.doc_id]) if not c)
    left = substring_dedup.cut_repeats(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, None}
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_passages_are_found_by_sorted_suffixes(docs, nothing):
    spans = defaultdict(list)
    for r in suffix_dedup.repeated_spans(docs).where("source_id < doc_id").collect():
        spans[r.doc_id].append((r.begin, r.end))
    assert spans[2] == [(0, 120)] and spans[5] == [(0, 70)] and set(spans) == {2, 3, 5}
    assert suffix_dedup.repeated_spans(nothing).count() == 0


def test_near_copies_share_a_group(docs, nothing):
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.group_near_copies(docs).collect()}
    assert got[1] == got[2] == got[3] == (1, 2) and got[9] == got[10] == (9, 1)
    assert all(got[i] == (i, 0) for i in (4, 5, 6, 7, 8, 11, 13, 14)) and got[None] == (None, 0)
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns and {2, 3, 10}.isdisjoint({r.doc_id for r in kept.collect()})
    assert jaccard_join.group_near_copies(nothing).count() == 0


def test_copies_meet_through_the_text_they_were_made_from(spark):
    # every copy is similar enough to the original, but not to the other copies
    rng, base = random.Random(8), _prose(50, 400).split(" ")
    texts = []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(0, 400, 8), 7):
            words[at] = f"edit{i}"
        texts.append(words)
    texts.insert(37, base)
    sets = [{tuple(w[a:a + 5]) for a in range(396)} for w in texts]
    alike = lambda x, y: len(x & y) / len(x | y)
    assert min(alike(s, sets[37]) for s in sets) >= 0.8
    assert sum(alike(s, t) < 0.8 for s in sets for t in sets) > 0.8 * len(sets) ** 2
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in jaccard_join.group_near_copies(docs).collect()} == {0}


def test_every_pair_of_a_large_group_is_compared(spark, monkeypatch):
    # one common form, filled in differently: some pairs are similar enough, most are not
    rng, base = random.Random(9), _prose(51, 300).split(" ")
    texts = []
    for i in range(80):
        words = list(base)
        for at in rng.sample(range(0, 300, 6), 5 + i % 3):
            words[at] = f"field{rng.randrange(3)}"
        texts.append(words)
    sets = [{tuple(w[a:a + 5]) for a in range(296)} for w in texts]
    want = [sum(len(s & t) >= 0.8 * len(s | t) for t in sets) - 1 for s in sets]
    assert 0 < sum(want) < 0.5 * len(sets) ** 2
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for limit in (jaccard_join.TEXT_BLOCK, 30):  # in one block, and in several
        monkeypatch.setattr(jaccard_join, "TEXT_BLOCK", limit)
        monkeypatch.setattr(jaccard_join, "BUCKET_BLOCK", limit)
        got = {r.doc_id: r.n_links for r in jaccard_join.group_near_copies(docs).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_repeated_ids_keep_their_different_texts(spark):
    x, y = _prose(60, 50), _prose(61, 50)
    rows = [(5, x), (5, y), (1, x), (7, y + " end"), (8, _prose(62, 50)), (8, _prose(62, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id, r.text) for r in jaccard_join.drop_near_copies(docs).collect())
    assert kept == [(1, x), (5, y), (8, _prose(62, 50))]


def test_benchmark_passages(spark, docs, nothing):
    text = _prose(2, 70)
    items = spark.createDataFrame([(1, text[:200]), (2, "Three, ONE two"), (3, None), (4, "...")],
                                  "item_id long, text string")
    found = {r.doc_id: r.contamination for r in
             decontamination.scan(docs, decontamination.Windows(items)).collect()}
    hits = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text[:200]))
    assert hits - 1 <= found[5].n_hit <= hits and found[4].n_hit == found[5].n_hit
    assert found[1].n_hit == 0 and found[7].n_words == 0 and found[9].n_hit == 0
    kept = decontamination.drop_contaminated(docs, items)
    assert {4, 5}.isdisjoint({r.doc_id for r in kept.collect()}) and kept.columns == docs.columns
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, items).collect()}
    assert cut[1] == _prose(1, 120) and len(cut[5].split(" ")) == 160 - found[5].n_hit
    assert decontamination.scan(nothing, decontamination.Windows(items)).count() == 0


def test_fingerprints_compare_and_locate_edits():
    lines = [_prose(i, 12) for i in range(20)]
    a, b = "\n".join(lines), "\n".join([*lines[:7], _prose(99, 12), *lines[8:]])
    f, g, h = fingerprints.fingerprints([a, b, a])
    assert f == h != g and fingerprints.likeness(f, h) == 1 and 0.8 < fingerprints.likeness(f, g) < 1
    assert fingerprints.changed_paragraphs(f, g) == [7]
    assert len(set(fingerprints.fingerprints(["", " ", "a", "a ", "a\n"]))) == 5


def test_next_document_follows_by_id(docs, nothing):
    rows = fingerprints.with_next(docs.where("doc_id in (1, 3, 5)").select("doc_id", "text"))
    assert {r.id for r in rows.where("not border").collect()} == {1, 3, 5}
    assert fingerprints.with_next(nothing.select("doc_id", "text")).count() == 0


def test_toxic_words_raise_the_score():
    # invented insults stand for toxic text
    rng = random.Random(5)
    plain = [_prose(i, 60) for i in range(400)]
    rude = [_prose(i, 30) + " " + rng.choice(["zorkface", "blightwit", "grumbleskull"]) + " " + _prose(-i, 30)
            for i in range(1000, 1200)]
    model = toxicity.fit(plain[:200], rude[:100], [(t, 0) for t in plain[200:300]] + [(t, 1) for t in rude[100:150]])
    right = [s < 0.5 for s in model.scores(plain[300:])] + [s >= 0.5 for s in model.scores(rude[150:])]
    assert sum(right) > 0.9 * len(right) and 0 <= model.scores([""])[0] < 0.5


def test_quoted_insults_stay_telling():
    """Made-up insults, one of them also in a few ordinary texts, and a word that all texts use."""
    plain = [_prose(i, 60) + " common" + (" zorkface" if i < 3 else "") for i in range(1000)]
    rude = [_prose(-i - 1, 60) + " common " + ("zorkface" if i % 2 else "blightwit") for i in range(60)]
    assert toxicity.telling_words(plain, rude) == {"zorkface", "blightwit"}
    model = toxicity.fit(plain, rude, [(t, 0) for t in plain[500:]] + [(t, 1) for t in rude[:30]])
    assert all(s >= 0.5 for s in model.scores(rude)) and model.scores(["common words only"])[0] < 0.5


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/b c", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "y" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    back = {r.page_id: r for r in warc.read_archives(
        warc.write_archives(warc.with_revisits(table), f"file://{scratch}/warc")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in back.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert back[i].payload_bytes == len(data)
        assert back[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert back[i].payload is None or bytes(back[i].payload) == data


def test_damaged_archives_are_refused():
    good = warc.record(1, "u", b"body", None, False, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good + good))] == [b"body", b"body"]
    # deliberately corrupted: another body under the same digests
    bad = zlib.compressobj(wbits=31)
    data = bad.compress(zlib.decompress(good, wbits=31).replace(b"body", b"bodx")) + bad.flush()
    for damaged in (data, good[:-12]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))


def test_quotes_link_to_the_messages_they_repeat(spark):
    # invented mail thread
    messages = [(1, 0, "Shall we meet?\nAt noon."), (1, 1, "> Shall we  meet?\n> At noon.\nYes."),
                (1, 2, "> > Shall we meet?\n> > At noon.\n> Yes.\nGood."), (1, 3, "> at NOON.\nToo early."),
                (1, 4, None), (2, 0, "> Yes.\nWho said so?"), (None, 0, "> Yes.\nLost.")]
    got = {(r.thread, r.position): (r.reply_to, r.quote_levels, r.text) for r in quotations.link(
        spark.createDataFrame(messages, "thread long, position long, text string")).collect()}
    assert got == {(1, 0): (None, 0, "Shall we meet?\nAt noon."), (1, 1): (0, 1, "Yes."), (1, 2): (1, 2, "Good."),
                   (1, 3): (0, 1, "Too early."), (1, 4): (None, 0, ""), (2, 0): (None, 1, "Who said so?"),
                   (None, 0): (None, 1, "Lost.")}


def test_partial_quotes_build_conversations(spark):
    # invented mail thread
    messages = [(0, "One.\nTwo.\nThree."), (1, "Thanks."), (2, "> One.\n> Two.\nRight."), (3, "Thanks."),
                (4, "> Thanks.\nWelcome."), (5, "> One.\n> Two.\nYes.\n> Three.\n> Right.\nNo."),
                (6, "> One. Two.\n> Three.\nWrapped anew."), (7, "> Right.\nSure?"), (8, "> Sure?\nSure.")]
    got = {r.position: (r.reply_to, r.root, r.place) for r in quotations.conversations(spark.createDataFrame(
        [(1, *m) for m in messages], "thread long, position long, text string")).collect()}
    assert got == {0: (None, 0, 1), 1: (None, 1, 1), 2: (0, 0, 2), 3: (None, 3, 1), 4: (3, 3, 2), 5: (0, 0, 3),
                   6: (0, 0, 4), 7: (2, 0, 5), 8: (7, 0, 6)}


def test_licence_statements(spark, docs):
    rows = [(1, "Some prose here.\nreleased under the MIT license\nMore."), (2, None), (3, "MIT"),
            (4, licences.TEMPLATES[2][1].replace("free of charge", "at no charge"))]
    got = {r.doc_id: [(s.licence, s.line) for s in r.statements] for r in licences.scan(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == [("MIT", 2)] and got[2] == got[3] == [] and got[4] == [("MIT", 1)]
    assert licences.scan(docs).where(F.size("statements") > 0).count() == 0


def _foreign(head: str, block: bytes) -> bytes:
    return gzip.compress(f"WARC/1.0\r\n{head}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_archives_of_other_tools_are_read():
    """Made-up records without digests, HTTP lengths or page ids."""
    http = "Content-Type: application/http; msgtype=response"
    data = (_foreign("WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1-2>", b"software: x\r\n\r\n")
            + _foreign(f"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:3-4>\r\nWARC-Target-URI: u\r\n{http}",
                       b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\nbody")
            + _foreign(f"WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:5>\r\nWARC-Payload-Digest: md5:00\r\n{http}",
                       b"HTTP/1.1 304 Not Modified\r\n\r\n"))
    got = [(r["record_id"], r["page_id"], r["url"], r["record_type"], r["payload_bytes"], r["payload"])
           for r in warc.read_records(io.BytesIO(data))]
    assert got == [("<urn:uuid:1-2>", None, None, "warcinfo", 15, b"software: x\r\n\r\n"),
                   ("<urn:uuid:3-4>", None, "u", "response", 4, b"body"), ("<urn:uuid:5>", None, None, "revisit", None, None)]
    with pytest.raises(ValueError, match="payload digest"):
        list(warc.read_records(io.BytesIO(_foreign(f"WARC-Type: response\r\nWARC-Payload-Digest: sha1:{'A' * 32}\r\n{http}",
                                                   b"HTTP/1.1 200 OK\r\n\r\nbody"))))


def test_unrelated_long_texts_have_unlike_fingerprints():
    # words of 8 random digits, so that the texts have no run of words in common
    texts = [" ".join(str(random.Random(seed * 10**6 + i).randrange(10**7, 10**8)) for i in range(100_000)) for seed in (1, 2)]
    a, b = fingerprints.fingerprints(texts)
    assert fingerprints.likeness(a, b) < 0.01
