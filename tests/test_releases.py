"""Table sets, compaction, releases of the star and comparison of builds."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketmart.plans import merges, star_releases
from marketmart.schemas import STAR_TABLES, star_schema
from marketmart.sources import raw
from marketmart.sources.releases import TableSet, _written_here

from conftest import sample

KEY, STATE = ["order_id"], merges.ORDER_STATE


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def shop_orders(spark):
    return raw.Sources(spark, sample("odd"))["shop_orders"]


def test_compaction_keeps_the_current_state(spark, scratch, shop_orders):
    batches = [shop_orders.where(F.col("src_line") % 3 == i) for i in range(3)]
    for batch in batches[:2]:
        merges.merge_order_updates(spark, batch, scratch)
    before, store = _rows(merges.current_orders(spark, scratch)), TableSet(spark, scratch)
    lines = batches[0].union(batches[1])
    stored, kept = merges.compact(spark, scratch, KEY, STATE)
    assert (stored, kept) == (lines.select("src_line").distinct().count(), lines.select("order_id").distinct().count())
    assert _rows(merges.current_orders(spark, scratch)) == before
    assert os.listdir(f"{scratch}/data") == store.folders()["versions"]
    assert merges.compact(spark, scratch, KEY, STATE) == (kept, kept)
    merges.merge_order_updates(spark, batches[2], scratch)
    whole = merges.merge_order_updates(spark, shop_orders, os.path.join(scratch, "whole"))
    assert _rows(merges.current_orders(spark, scratch)) == _rows(whole)


def test_compaction_stopped_midway_loses_nothing(spark, scratch, shop_orders, monkeypatch):
    before = _rows(merges.merge_order_updates(spark, shop_orders, scratch))
    for step in ("publish", "discard_unused"):
        with monkeypatch.context() as stopped:
            stopped.setattr(TableSet, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                merges.compact(spark, scratch, KEY, STATE)
        assert _rows(merges.current_orders(spark, scratch)) == before
    merges.compact(spark, scratch, KEY, STATE)
    assert _rows(merges.current_orders(spark, scratch)) == before
    assert len(os.listdir(f"{scratch}/data")) == 1


def test_files_of_earlier_processes_are_named_not_removed(spark, scratch):
    store = TableSet(spark, scratch)
    store.publish({"t": [store.write(spark.range(2))]})
    old = f"{store.root}/data/{store.folders()['t'][0]}"
    _written_here.discard(old)
    store.publish({"t": [store.write(spark.range(3))]})
    assert store.discard_unused() == [old] and os.path.exists(old)


def _builds(spark):
    """Made-up tables: in the second build one row is repeated, one is new and one is gone."""
    empty = {t: spark.createDataFrame([], star_schema(t)) for t in STAR_TABLES}
    sellers = lambda *rows: {**empty, "dim_seller": spark.createDataFrame(rows, star_schema("dim_seller"))}
    a, b, c, d = ("a", 1, None, "SP"), ("b", None, "x", None), ("c", 3, "y ", "RJ"), ("c", 3, "y", "RJ")
    return sellers(a, a, b, c), sellers(a, a, a, b, d)


def test_diff_pairs_equal_rows_one_to_one(spark, scratch):
    older, newer = _builds(spark)
    there = {r.table_name: r[1:] for r in star_releases.diff_builds(older, newer, f"{scratch}/there").collect()}
    back = {r.table_name: r[1:] for r in star_releases.diff_builds(newer, older, f"{scratch}/back").collect()}
    assert there["dim_seller"] == (4, 5, 3, 1, 2) and back["dim_seller"] == (5, 4, 3, 2, 1)
    assert there["fact_payment"] == (0, 0, 0, 0, 0)
    assert _rows(spark.read.parquet(f"{scratch}/there/dim_seller")) == Counter(
        [("a", 1, None, "SP", "added"), ("c", 3, "y", "RJ", "added"), ("c", 3, "y ", "RJ", "removed")])


def test_roll_back_switches_all_tables(spark, scratch):
    builds = _builds(spark)
    for tables in builds:
        star_releases.release(spark, scratch, tables)
    running = star_releases.read_release(spark, scratch)  # a report that began on the second build
    for now in (builds[0], builds[1]):
        star_releases.roll_back(spark, scratch)
        current = star_releases.read_release(spark, scratch)
        assert all(_rows(current[t]) == _rows(now[t]) for t in ("dim_seller", "fact_payment"))
    assert _rows(running["dim_seller"]) == _rows(builds[1]["dim_seller"])
    with pytest.raises(ValueError):
        star_releases.roll_back(spark, os.path.join(scratch, "none"))
