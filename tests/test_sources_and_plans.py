"""Source readers, first-look reports and the shape of the physical plans."""

from __future__ import annotations

import csv
import os
import shutil
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmart import jobs
from marketmart.functions import packing
from marketmart.plans import quality
from marketmart.plans.star import Star
from marketmart.schemas import LINE_TABLES, LOGICAL_SOURCES, SOURCE_COLUMNS, STAR_TABLES
from marketmart.sources import raw
from conftest import sample


def test_extract_counts_every_row(spark):
    folder = sample("sf0.01")
    got = {r.source_name: r.row_count for r in jobs.extract_sources(spark, folder).collect()}
    assert got == {name: len(pd.read_parquet(f"{folder}/{t}.parquet"))
                   for name, t in LOGICAL_SOURCES.items()}


def test_extract_fails_when_a_source_is_missing(spark, scratch):
    folder = sample("sf0.001")
    for t in LOGICAL_SOURCES.values():
        if t != "sellers":
            spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    with pytest.raises(FileNotFoundError, match="sellers"):
        jobs.extract_sources(spark, scratch)


def test_extract_selects_by_name(spark, scratch):
    src = spark.read.parquet(f"{sample('sf0.001')}/sellers.parquet")
    reordered = src.select(*reversed(src.columns)).withColumn("extra", src.seller_id)
    reordered.write.parquet(f"{scratch}/sellers.parquet")
    got = raw.read_table(spark, scratch, "sellers")
    assert got.columns == [c for c, _ in SOURCE_COLUMNS["sellers"]]
    assert sorted(got.collect()) == sorted(raw.read_table(spark, sample("sf0.001"),
                                                          "sellers").collect())


def test_folder_loader_takes_only_parquet_entries(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    df.write.parquet(f"{scratch}/a.parquet")
    df.write.parquet(f"{scratch}/b.PARQUET")
    df.write.csv(f"{scratch}/c.txt")
    os.makedirs(f"{scratch}/sub")
    df.write.parquet(f"{scratch}/sub/d.parquet")
    rows = jobs.load_source_folder(spark, scratch).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in rows] == [("a", 2, 2)]


def test_row_counts_and_distinct_lines(spark):
    folder = sample("odd")
    got = {r.table_name: (r.row_count, r.distinct_lines)
           for r in jobs.table_row_counts(spark, folder).collect()}
    for t in SOURCE_COLUMNS:
        pdf = pd.read_parquet(f"{folder}/{t}.parquet")
        lines = pdf.src_line.nunique() if t in LINE_TABLES else len(pdf)
        assert got[t] == (len(pdf), lines)


def test_preview_is_first_lines_in_order(spark):
    folder = sample("odd")
    got = jobs.preview_tables(spark, folder).collect()
    for t in LINE_TABLES:
        rows = sorted((r.position, r.src_line) for r in got if r.table_name == t)
        pdf = pd.read_parquet(f"{folder}/{t}.parquet").sort_values("src_line")
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [s for _, s in rows] == list(pdf.src_line[:5])


def test_schema_report_all_ok_on_given_tables(spark):
    rows = jobs.validate_source_schemas(spark, sample("sf0.01")).collect()
    assert rows and all(r.ok for r in rows)
    assert len(rows) == sum(len(c) for c in SOURCE_COLUMNS.values())


def test_schema_report_flags_missing_mistyped_and_extra(spark, scratch):
    folder = sample("sf0.001")
    for t in SOURCE_COLUMNS:
        df = spark.read.parquet(f"{folder}/{t}.parquet")
        if t == "sellers":
            df = df.drop("seller_city").withColumn("seller_state", df.src_line) \
                .withColumn("note", df.seller_id)
        df.write.parquet(f"{scratch}/{t}.parquet")
    bad = {(r.column_name, r.expected_type, r.found_type) for r in
           jobs.validate_source_schemas(spark, scratch).where("NOT ok").collect()}
    assert bad == {("seller_city", "string", None), ("seller_state", "string", "bigint"),
                   ("note", None, "string")}
    with pytest.raises(ValueError, match="seller_city"):
        raw.require_valid_sources(spark, scratch)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_revenue", "dim_review", "low_rated_categories",
                                  "delivery_distance", "seller_scorecard", "rfm_segments",
                                  "reference_integrity_report", "duplicate_key_report",
                                  "star_key_checks", "kpi_report"])
def test_plans_stay_in_the_jvm_without_pair_products(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sample("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark):
    import contextlib
    import io
    df = jobs.delivery_performance(spark, sample("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    schemas = [line for line in out.getvalue().splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == 1 and "order_approved_at" not in schemas[0]
    assert "order_delivered_customer_date" in schemas[0]
    plan = _plan(jobs.top_categories_by_revenue(spark, sample("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_lookup_joins_are_broadcast(spark):
    plan = _plan(jobs.dim_product(spark, sample("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = _plan(jobs.score_review_sentiment(spark, sample("sf0.001")))
    assert plan.count("BroadcastExchange") >= 2


def test_csv_exports_read_by_header_name(spark, scratch):
    folder = sample("sf0.001")
    src = spark.read.parquet(f"{folder}/order_payments.parquet")
    src.select(*reversed(src.columns)).write.options(header=True, escape='"').csv(
        f"{scratch}/order_payments.csv")
    got = raw.read_table(spark, scratch, "order_payments", fmt="csv")
    want = raw.read_table(spark, folder, "order_payments")
    assert got.schema == want.schema
    assert sorted(got.collect()) == sorted(want.collect())
    loaded = raw.load_source_folder(spark, scratch, fmt="csv")
    assert list(loaded) == ["order_payments"] and loaded["order_payments"].count() == src.count()


def test_star_from_csv_equals_star_from_parquet(spark, scratch):
    """CSV files with neither line numbers nor types give the same dimensions and facts."""
    folder = sample("sf0.001")
    for table in raw.SOURCE_COLUMNS:
        rows = raw.read_table(spark, folder, table)
        if "src_line" in rows.columns:
            rows = rows.orderBy("src_line").drop("src_line")
        rows.toPandas().to_csv(f"{scratch}/{table}.csv", index=False, na_rep="NA")
    raw.require_valid_sources(spark, scratch)
    for job in (jobs.dim_customer, jobs.dim_seller, jobs.dim_product, jobs.dim_geolocation, jobs.dim_order,
                jobs.fact_order_item, jobs.fact_payment):
        want, got = job(spark, folder), job(spark, scratch)
        assert got.schema == want.schema
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, job.__name__


def test_folder_entries_of_any_name_are_loaded(spark, scratch):
    """Names that Spark passes over or takes for patterns, each with a table of its own size."""
    names = ["plain", "_x", ".y", "a[1]", "b{c,d}", "star*", "two words", "percent%20", "é?"]
    for n, name in enumerate(names, 1):
        spark.range(n).coalesce(1).write.parquet(f"{scratch}/made/{n}")
        part = next(f for f in os.listdir(f"{scratch}/made/{n}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/folder", exist_ok=True)
        shutil.copy(f"{scratch}/made/{n}/{part}", f"{scratch}/folder/{name}.parquet")
    open(f"{scratch}/folder/other.txt", "w").close()
    got = {r.table_name: (r.row_count, r.column_count) for r in raw.loaded_tables_report(spark, f"{scratch}/folder").collect()}
    assert got == {name: (n, 1) for n, name in enumerate(names, 1)}


def test_csv_export_in_several_files_keeps_order_and_text(spark, scratch):
    """Made-up reviews in files of unequal size; carriage returns, quotes and spaces stay."""
    texts = ["a\r\nb", 'say "hi", twice', " padded ", "NA", "na", "", "x\ny", "back\\slash", "z" * 5000]
    rows = [(f"r{i}", f"o{i}", 1, None, texts[i % len(texts)], None, None) for i in range(90)]
    columns = [c for c, _ in raw.SOURCE_COLUMNS["order_reviews"] if c != "src_line"]
    for part, (a, b) in enumerate([(0, 5), (5, 70), (70, 90)]):
        with open(os.path.join(scratch, "part.csv"), "w", newline="") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerow(columns)
            writer.writerows(rows[a:b])
        os.makedirs(f"{scratch}/order_reviews.csv", exist_ok=True)
        shutil.copy(f"{scratch}/part.csv", f"{scratch}/order_reviews.csv/part-{part}.csv")
    got = raw.read_table(spark, scratch, "order_reviews").orderBy("src_line").collect()
    assert [r.review_id for r in got] == [r[0] for r in rows]
    assert [r.review_comment_message for r in got] == [None if r[4] in ("", "NA") else r[4] for r in rows]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_column_profiles_equal_plain_counts(spark, name):
    sources = raw.Sources(spark, sample(name))
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.profile_sources(spark, sample(name)).collect()}
    assert len(got) == sum(map(len, raw.SOURCE_COLUMNS.values()))
    for table, columns in raw.SOURCE_COLUMNS.items():
        rows = sources[table].collect()
        for column, kind in columns:
            values = [r[column] for r in rows if r[column] is not None and r[column] == r[column]]
            counts = Counter(values)
            top = max(counts.values(), default=0)
            ends = (min(values), max(values)) if values else (None, None)
            first = min((v for v, n in counts.items() if n == top), default=None)
            want = (len(rows), len(rows) - len(values), sum(kind == "string" and not v.strip() for v in values),
                    len(counts), *((None, None, *ends, first) if kind == "string" else (*ends, None, None, None)), top)
            assert got[table, column] == want, (table, column)


def test_profile_of_special_numbers_and_no_rows(spark):
    numbers = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,), (2.5,)], "x double")
    got = {r.table_name: tuple(r)[2:] for r in quality.profile_columns(
        {"numbers": numbers, "none": spark.createDataFrame([], "t string")}).collect()}
    assert got == {"numbers": (5, 2, 0, 2, 0.0, 2.5, None, None, None, 2),
                   "none": (0, 0, 0, 0, None, None, None, None, None, 0)}


def test_packed_texts_come_back_and_stay_apart(spark):
    digits = "0123456789abcdef" * 2  # made up, as are the others
    texts = [digits, digits.upper(), digits + "_1", digits + "_é", digits[1:], digits[1:] + "\n", "x" + digits, "", " ", None,
             "2021-01-31 08:15:00", "2021-01-31 08:15:00\n", "2021-01-31", "20210131081500", "é\x01", "\x00", "\x02"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", packing.pack_text(F.col("t")).alias("p")).select("*", packing.unpack_text(F.col("p")).alias("u"))
    got = rows.collect()
    assert [r.u for r in got] == [r.t for r in got] == texts
    assert len({None if r.p is None else bytes(r.p) for r in got}) == len(texts)
    assert [len(got[i].p) for i in (0, 10)] == [17, 8]


def test_profiles_and_star_tables_shuffle_ids_at_half_their_length(spark):
    sources = raw.Sources(spark, sample("sf0.001"))
    packed = Star({t: packing.pack_columns(rows) for t, rows in sources.items()})
    for t in STAR_TABLES:
        lean = packing.unpack_columns(packed.table(t))
        assert lean.schema.simpleString() == Star(sources).table(t).schema.simpleString(), t
        assert Counter(map(tuple, lean.collect())) == Counter(map(tuple, Star(sources).table(t).collect())), t
    plan = quality.profile_columns({"sellers": sources["sellers"]})._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(" in plan
