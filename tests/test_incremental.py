"""Incremental star refresh against a full build over the same lines."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from marketmart import jobs
from marketmart.plans.incremental import LOOKUPS, StarRefresh
from marketmart.plans.star import Star
from marketmart.schemas import LINE_TABLES, STAR_TABLES
from marketmart.sources import raw
from conftest import sample


def _split(sources, parts):
    bucket = F.pmod(F.xxhash64("src_line"), F.lit(3))
    return {t: sources[t].where(bucket.isin(parts)) for t in LINE_TABLES}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_in_batches_equals_full_build(spark, scratch):
    sources = raw.Sources(spark, sample("sf0.001"))
    lookups = {t: sources[t] for t in LOOKUPS}
    StarRefresh(spark, scratch).run({**_split(sources, [2]), **lookups}, "third")
    StarRefresh(spark, scratch).ingest(_split(sources, [0]), "first")  # stopped before merging
    StarRefresh(spark, scratch).run(_split(sources, [0]), "first")
    StarRefresh(spark, scratch).run(_split(sources, [1]), "second")
    StarRefresh(spark, scratch).run(_split(sources, [1]), "second")
    for t in STAR_TABLES:
        assert _rows(StarRefresh(spark, scratch).table(t)) == _rows(
            getattr(jobs, t)(spark, sample("sf0.001"))), t
    StarRefresh(spark, scratch).compact()
    assert {len(f) for t, f in StarRefresh(spark, scratch).store.folders().items() if t in STAR_TABLES} == {1}
    for t in ("dim_time", "dim_review", "fact_order_item"):
        assert _rows(StarRefresh(spark, scratch).table(t)) == _rows(getattr(jobs, t)(spark, sample("sf0.001"))), t


def test_copies_in_a_later_batch_count(spark, scratch):
    sources = raw.Sources(spark, sample("sf0.001"))
    again = {t: sources[t].where("src_line % 5 = 0") for t in LINE_TABLES}
    StarRefresh(spark, scratch).run({t: sources[t] for t in sources}, "all")
    StarRefresh(spark, scratch).run(again, "copies")
    both = Star({**{t: sources[t] for t in LOOKUPS}, **{t: sources[t].unionByName(again[t]) for t in LINE_TABLES}})
    for t in STAR_TABLES:
        assert _rows(StarRefresh(spark, scratch).table(t)) == _rows(both.table(t)), t


def test_new_lookup_version_rebuilds_dependent_tables(spark, scratch):
    sources = raw.Sources(spark, sample("sf0.001"))
    StarRefresh(spark, scratch).run({t: sources[t] for t in sources}, "all")
    # A changed translation: every English name gets a made-up prefix.
    renamed = sources["category_translation"].withColumn(
        "product_category_name_english", F.concat(F.lit("x_"), "product_category_name_english"))
    StarRefresh(spark, scratch).run({"category_translation": renamed}, "names")
    expected = Star({**{t: sources[t] for t in LINE_TABLES},
                     "category_translation": renamed,
                     "review_lexicon": sources["review_lexicon"]}).dim_product
    assert _rows(StarRefresh(spark, scratch).table("dim_product")) == _rows(expected)


def test_half_written_run_loses_no_lines(spark, scratch):
    sources = raw.Sources(spark, sample("sf0.001"))
    lookups = {t: sources[t] for t in LOOKUPS}
    StarRefresh(spark, scratch).run({**_split(sources, [0]), **lookups}, "first")
    # a second run that was stopped while it made its batch known
    StarRefresh(spark, scratch).ingest(_split(sources, [1]), "second")
    os.remove(f"{scratch}/release={max(StarRefresh(spark, scratch).store.releases())}/_SUCCESS")
    StarRefresh(spark, scratch).run(_split(sources, [1]), "second")
    StarRefresh(spark, scratch).run(_split(sources, [2]), "third")
    for t in ("fact_order_item", "dim_order", "dim_review"):
        assert _rows(StarRefresh(spark, scratch).table(t)) == _rows(
            getattr(jobs, t)(spark, sample("sf0.001"))), t


def test_erased_people_leave_no_rows(spark, scratch):
    """The tables equal a build without the covered lines, and no file still names these people."""
    sources = raw.Sources(spark, sample("odd"))
    people = sources["buyers"].where("customer_unique_id like '%0'").select("customer_unique_id")
    refresh = StarRefresh(spark, scratch)
    refresh.run({**_split(sources, [0, 1]), **{t: sources[t] for t in LOOKUPS}}, "first")
    refresh.run(_split(sources, [2]), "second")
    before = {t: refresh.table(t).count() for t in STAR_TABLES}
    counts = {r.table_name: r[1:] for r in refresh.erase_customers(people).collect()}

    gone = sources["buyers"].join(people, "customer_unique_id", "left_semi").select("customer_id")
    orders = sources["shop_orders"].join(gone, "customer_id", "left_semi").select("order_id")
    left = {**{t: sources[t] for t in sources}, "buyers": sources["buyers"].join(people, "customer_unique_id", "left_anti"),
            "shop_orders": sources["shop_orders"].join(gone, "customer_id", "left_anti"),
            **{t: sources[t].join(orders, "order_id", "left_anti")
               for t in ("order_lines", "order_payments", "order_reviews")}}
    for _ in range(2):
        for t in STAR_TABLES:
            rows = _rows(refresh.table(t))
            assert rows == _rows(Star(left).table(t)), t
            assert counts[t] == (before[t], sum(rows.values()))
        again = refresh.erase_customers(people)  # changes nothing more
        assert all(r.rows_before == r.rows_after == counts[r.table_name][1] for r in again.collect())
    assert counts["dim_customer"][0] > counts["dim_customer"][1]
    stored = {f for folders in refresh.store.folders().values() for f in folders}
    assert set(os.listdir(f"{scratch}/data")) == stored


def test_refresh_shuffles_ids_at_half_their_length(spark, scratch):
    refresh, orders = StarRefresh(spark, scratch), Star(raw.Sources(spark, sample("sf0.001"))).dim_order
    runs = [refresh.store.write(orders.withColumn("run", F.lit(n).cast("bigint"))) for n in (1, 2)]
    refresh.store.publish({"dim_order": runs})
    table = refresh.table("dim_order")
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(" in plan.split("Window", 1)[1]  # below the window, and so before its shuffle
    assert _rows(table) == _rows(orders)
