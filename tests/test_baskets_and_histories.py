"""Association rules, next deliveries, spellings and order documents on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter
from itertools import combinations

from marketmart import jobs
from marketmart.plans import baskets, histories, places
from marketmart.sources import raw

from conftest import sample
from rows import table


def test_pairs_of_a_large_order_are_dealt_out(spark):
    """Each pair comes once, and no key holds more than two blocks of products."""
    orders = {"large": [f"p{i:03}" for i in range(300)], "small": ["p001", "p002", "q"], "single": ["p001"]}
    rows = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id string, product_id string")
    got = Counter(tuple(r) for r in baskets.basket_pairs(rows, block=32).collect())
    assert got == Counter((o, *pair) for o, ps in orders.items() for pair in combinations(ps, 2))


def test_rules_with_a_hot_product(spark):
    rng = random.Random(4)
    orders = {f"o{i}": {"hot", *(f"p{rng.randrange(12)}" for _ in range(rng.randrange(4)))} for i in range(60)}
    lines = [{"order_id": o, "product_id": p, "src_line": i} for i, (o, ps) in enumerate(orders.items()) for p in ps for _ in (1, 2)]
    count = lambda *ps: sum(set(ps) <= found for found in orders.values())
    names = sorted({p for ps in orders.values() for p in ps})
    want = {(a, b): (count(a, b), count(a, b) / 60, count(a, b) / count(a), count(a, b) * 60 / count(a) / count(b))
            for a in names for b in names if a != b and count(a, b) >= 3}
    got = {(r.product_id, r.other_product_id): r[2:]
           for r in baskets.product_association_rules(table(spark, "order_lines", lines), min_orders=3).collect()}
    assert got.keys() == want.keys()
    assert all(abs(x - y) < 1e-9 for k in want for x, y in zip(got[k], want[k]))


def test_next_delivery_leaves_out_the_reviewed_order(spark):
    """Against all pairs, with one seller who holds most events and many equal times."""
    rng, day = random.Random(6), dt.datetime(2022, 3, 1)
    moment = lambda: day + dt.timedelta(hours=6 * rng.randrange(200))
    sold = [("hot" if rng.random() < 0.7 else f"s{rng.randrange(9)}", f"o{i}", moment()) for i in range(250)]
    reviews = [(s, o, moment(), i) for i, (s, o, _) in enumerate(sold) if i % 2] + [("idle", "x", day, -1)]
    got = {r.n: r.next_at for r in histories.next_deliveries(
        spark.createDataFrame(reviews, "seller_id string, order_id string, at timestamp_ntz, n long"),
        spark.createDataFrame(sold, "seller_id string, order_id string, at timestamp_ntz")).collect()}
    assert got == {n: min((t for s2, o2, t in sold if s2 == s and o2 != o and t > at), default=None)
                   for s, o, at, n in reviews}


def test_names_meet_only_if_they_decompose_alike():
    assert places.plain_name(" São  PAULO ") == places.plain_name("são paulo") == "sao paulo"
    assert places.plain_name("Ørsted") != places.plain_name("Orsted")
    assert places.plain_name("Straße") != places.plain_name("Strasse")


def test_nearest_sites_equal_a_full_comparison(spark):
    """Made-up points all over the earth, many of them in one town, some equal, one beyond the pole."""
    rng = random.Random(9)
    def point():
        return rng.choice([(rng.uniform(-90, 90), rng.uniform(-180, 180)), (-23.5 + rng.random() / 9, -46.6), (0.0, 180.0),
                           (0.0, -179.99), (91.0, 5.0)])
    town = [(i, c, *point()) for i in range(60) for c in ("a", "b", "none")]
    shops = [(f"s{i:03}", "a" if i % 9 else "b", *point()) for i in range(80)]
    got = {(r.place, r.category): (r.site, r.distance_km) for r in places.nearest_sites(
        spark.createDataFrame(town, "place long, category string, lat double, lng double"),
        spark.createDataFrame(shops, "site string, category string, lat double, lng double")).collect()}

    def km(p, q):
        (a, b), (c, d) = (map(math.radians, x) for x in (p, q))
        return 2 * 6371 * math.asin(min(1, math.sqrt(
            math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    assert got.keys() == {(i, c) for i, c, *_ in town if c != "none"}
    for i, c, *p in town:
        if c != "none":
            site, distance = got[i, c]
            far = {s: km(p, q) for s, c2, *q in shops if c2 == c}
            assert abs(distance - min(far.values())) < 1e-6 and abs(far[site] - distance) < 1e-6


def test_crowded_sites_are_sought_in_smaller_cells(spark):
    """Made-up sites over a country and within one town: few of them share a cell in either case."""
    rng = random.Random(4)
    for spread in (20, 0.05):
        sites = places._with_position(spark.createDataFrame(
            [("a", f"s{i}", -20 + rng.random() * spread, -50 + rng.random() * spread) for i in range(500)],
            "category string, site string, lat double, lng double"))
        edge = places.CELL_EDGES[places._first_edge(sites)]
        cells = sites.groupBy(*places._cell(edge)).count().collect()
        assert sum(r["count"] ** 2 for r in cells) <= places.SITES_PER_CELL * 500


def test_order_documents_hold_every_line_once(spark, scratch):
    folder = os.path.join(scratch, "documents")
    found = {r.order_id: r for r in jobs.export_order_documents(spark, sample("odd"), folder).collect()}
    sources = raw.Sources(spark, sample("odd"))
    lines = {r.src_line: r for r in sources["order_lines"].collect()}
    payments = {r.src_line: r for r in sources["order_payments"].collect()}
    assert found.keys() == {r.order_id for r in sources["shop_orders"].collect()}
    for order, r in found.items():
        own = [lines[i] for i in sorted(lines) if lines[i].order_id == order]
        assert [(x.order_item_id, x.product_id, x.seller_id, x.price) for x in r["items"]] == [
            (x.order_item_id, x.product_id, x.seller_id, x.price) for x in own]
        assert [x.payment_type for x in r.payments] == [
            payments[i].payment_type for i in sorted(payments) if payments[i].order_id == order]
        assert r.reviews is not None
    written = [json.loads(line) for name in os.listdir(folder) if name.endswith(".json")
               for line in open(os.path.join(folder, name), encoding="utf-8")]
    assert {d["order_id"] for d in written} == found.keys()
    assert any(d["reviews"] == [] for d in written)
