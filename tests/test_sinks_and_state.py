"""Sinks round trips, catalog publishing, strict reload, upserts and streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketmart.plans import merges
from marketmart.schemas import STAR_TABLES
from marketmart.sources import sinks
from marketmart import jobs
from conftest import sample
from rows import orders, table

# Text made up to exercise the CSV dialect: separators, quotes, breaks, padding, emoji.
AWKWARD = ["a,b", 'say "hi"', "line1\nline2", "tab\there", "  padded  ", "", None,
           "emoji 😀", "cr\r\nlf", "\\back\\slash", "NA", '"', ",", "\n"]


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame([(i, v, dt.datetime(2021, 1, 2, 3, 4, 5)) for i, v in
                                enumerate(AWKWARD)], "i int, s string, t timestamp_ntz")
    path = os.path.join(scratch, "t")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)  # a second run replaces the first
    back = sinks.read_csv(spark, path, df.schema).collect()
    assert sorted((r.i, r.s, r.t) for r in back) == sorted(
        (i, v, dt.datetime(2021, 1, 2, 3, 4, 5)) for i, v in enumerate(AWKWARD))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.startswith("part-"))
    assert "2021-01-02 03:04:05" in text


def test_write_star_csv_and_publish(spark, scratch):
    folder = sample("sf0.001")
    written = {r.table_name: r.row_count
               for r in jobs.write_star_csv(spark, folder, os.path.join(scratch, "csv"))
               .collect()}
    published = {r.table_name: r.row_count
                 for r in jobs.publish_star_tables(spark, folder, "test_star").collect()}
    direct = {t: getattr(jobs, t)(spark, folder).count() for t in STAR_TABLES}
    assert written == published == direct
    assert spark.table("test_star.dim_order").schema == jobs.dim_order(spark, folder).schema
    reloaded = {r.table_name: r.row_count for r in
                jobs.load_star(spark, folder, os.path.join(scratch, "csv")).collect()}
    assert reloaded == {t: direct[t] for t in sinks.REPORT_TABLES}


def test_build_star_schema_counts(spark, scratch):
    folder = sample("sf0.001")
    got = {r.table_name: r.row_count for r in
           jobs.build_star_schema(spark, folder, os.path.join(scratch, "csv"), "built").collect()}
    again = {r.table_name: r.row_count for r in
             jobs.build_star_schema(spark, folder, os.path.join(scratch, "csv"), "built")
             .collect()}
    assert got == again == {t: getattr(jobs, t)(spark, folder).count() for t in STAR_TABLES}


def test_strict_reload_fails_on_bad_time(spark, scratch):
    schema = "order_id string, customer_id string, order_status string, " + ", ".join(
        f"{c} string" for c in ["order_purchase_timestamp", "order_approved_at",
                                "order_delivered_carrier_date",
                                "order_delivered_customer_date",
                                "order_estimated_delivery_date"])
    bad = spark.createDataFrame([("o", "c", "delivered", "2020-02-30 00:00:00", None, None,
                                  None, None)], schema)
    folder = os.path.join(scratch, "star")
    sinks.write_csv(bad, os.path.join(folder, "dim_order"))
    from marketmart.schemas import star_schema
    for name in sinks.REPORT_TABLES[1:]:
        sinks.write_csv(spark.createDataFrame([], star_schema(name)), os.path.join(folder, name))
    loaded = sinks.load_star(spark, folder)
    with pytest.raises(Exception, match="unparseable"):
        sinks.loaded_star_counts(loaded).collect()


def _order_rows(spark, rows):
    return orders(spark, [{"order_purchase_timestamp": "2020-01-01 00:00:00", **r}
                          for r in rows])


def test_upsert_keeps_latest_line_in_any_batching(spark, scratch):
    lines = [{"order_id": "a", "order_status": "shipped", "src_line": 1},
             {"order_id": "a", "order_status": "delivered", "src_line": 5},
             {"order_id": "b", "order_status": "created", "src_line": 2},
             {"order_id": "b", "order_status": "approved", "src_line": 3}]
    expected = {("a", "delivered", 5), ("b", "approved", 3)}
    for order in ([0, 1, 2, 3], [3, 1], [1, 0, 2, 3, 1]):
        target = os.path.join(scratch, f"t{len(order)}{order[0]}")
        for i in order:
            state = merges.merge_order_updates(spark, _order_rows(spark, [lines[i]]), target)
        if order == [3, 1]:
            state = merges.merge_order_updates(spark, _order_rows(spark, lines), target)
        assert {(r.order_id, r.order_status, r.src_line) for r in state.collect()} == expected


def test_customer_upsert_parses_zip(spark, scratch):
    buyers = table(spark, "buyers", [
        {"customer_id": "c", "customer_unique_id": "p", "customer_zip_code_prefix": "01037",
         "customer_city": "x", "src_line": 1},
        {"customer_id": "c", "customer_unique_id": "p", "customer_zip_code_prefix": "01037.0",
         "customer_city": "X", "src_line": 4}])
    state = merges.merge_customer_updates(spark, buyers, os.path.join(scratch, "c"))
    assert [(r.customer_city, r.customer_zip_code_prefix, r.src_line)
            for r in state.collect()] == [("X", 1037, 4)]


def test_sink_results_outlive_later_runs(spark):
    folder = sample("sf0.001")
    held = [job(spark, folder) for job in (jobs.write_star_csv, jobs.publish_star_tables, jobs.load_star)]
    before = [sorted(df.collect()) for df in held]
    jobs.build_star_schema(spark, folder)
    jobs.write_star_csv(spark, folder)
    assert [sorted(df.collect()) for df in held] == before


def test_quarantine_is_written(spark, scratch):
    path = os.path.join(scratch, "quarantine")
    found = jobs.source_value_quarantine(spark, sample("sf0.001"), path).count()
    assert found > 0 and spark.read.parquet(path).count() == found
