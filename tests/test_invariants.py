"""Invariants of the star schema and the indicators."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketmart import jobs
from marketmart.plans import analytics, kpis, quality
from marketmart.plans.star import Star
from marketmart.schemas import SOURCE_COLUMNS
from marketmart.sources import raw
from conftest import sample


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_keys_unique_and_date_time_keys_resolve(spark, folder):
    checks = {r.check_name: r.failing_rows
              for r in jobs.star_key_checks(spark, sample(folder)).collect()}
    assert checks["dim_keys_unique"] == 0
    assert checks["fact_date"] == 0 and checks["fact_time"] == 0


def test_unique_orders_keep_item_count_and_price_total(spark):
    src = raw.Sources(spark, sample("sf0.01"))
    orders = src["shop_orders"].dropDuplicates(["order_id"])
    fact = Star({**{t: src[t] for t in SOURCE_COLUMNS}, "shop_orders": orders}).fact_order_item
    lines = src["order_lines"]
    got = fact.agg(F.count(F.lit(1)), F.sum("price")).collect()[0]
    want = lines.agg(F.count(F.lit(1)), F.sum(F.col("price").cast("decimal(18,2)"))).collect()[0]
    assert tuple(got) == tuple(want)


@pytest.mark.parametrize("name", ["payment_mix", "delivery_performance", "customer_retention",
                                  "sentiment_breakdown", "basket_size_distribution"])
def test_shares_add_to_100(spark, name):
    total = getattr(jobs, name)(spark, sample("sf0.01")).agg(F.sum("pct")).collect()[0][0]
    assert abs(total - 100.0) < 1e-9


def test_month_shares_add_to_100(spark):
    df = jobs.order_status_mix_monthly(spark, sample("sf0.01"))
    sums = df.groupBy("month").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_repartitioning_changes_nothing(spark):
    src = raw.Sources(spark, sample("sf0.01"))
    shuffled = {t: src[t].repartition(7, F.rand(3)) for t in SOURCE_COLUMNS}
    a, b = Star(src), Star(shuffled)
    for build in (lambda s: kpis.monthly_revenue(s.fact_order_item, s.dim_order),
                  lambda s: s.dim_geolocation, lambda s: s.dim_customer,
                  lambda s: analytics.rfm_segments(s.dim_order, s.dim_customer,
                                                   s.fact_payment),
                  lambda s: quality.duplicate_key_report(s.sources)):
        assert Counter(tuple(r) for r in build(a).collect()) == Counter(
            tuple(r) for r in build(b).collect())
