"""Hand-worked cases for the star builders and the column rules.

All rows here are made up for the tests, including the deliberately broken time, zip
and money text.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketmart.plans import star
from rows import orders, table


def test_dimension_keeps_first_exported_row(spark):
    buyers = table(spark, "buyers", [
        {"customer_id": "c1", "customer_unique_id": "p", "customer_city": "b", "src_line": 1},
        {"customer_id": "c1", "customer_unique_id": "p", "customer_city": "a", "src_line": 2},
    ])
    assert [r.customer_city for r in star.dim_customer(buyers).collect()] == ["b"]


def test_zip_prefix_rules(spark):
    values = ["01037", "01037.0", "x", "", "12.5", "n/d", "0I214", None]
    buyers = table(spark, "buyers", [
        {"customer_id": f"c{i}", "customer_unique_id": "p", "customer_zip_code_prefix": v,
         "src_line": i} for i, v in enumerate(values)])
    got = {r.customer_id: r.customer_zip_code_prefix for r in star.dim_customer(buyers).collect()}
    assert [got[f"c{i}"] for i in range(len(values))] == [1037, 1037, None, None, None, None,
                                                           None, None]


def test_product_category_and_measures(spark):
    products = table(spark, "products", [
        {"product_id": "p1", "product_category_name": "a", "product_weight_g": 12.0,
         "product_length_cm": 12.5, "src_line": 1},
        {"product_id": "p2", "product_category_name": "untranslated", "src_line": 2},
        {"product_id": "p3", "product_category_name": None, "product_weight_g": float("nan"),
         "src_line": 3},
    ])
    lookup = spark.createDataFrame([("a", "A"), ("A ", "wrong")],
                                   "product_category_name string, "
                                   "product_category_name_english string")
    got = {r.product_id: r for r in star.dim_product(products, lookup).collect()}
    assert got["p1"].product_category_name_english == "A"
    assert got["p1"].product_weight_g == 12 and got["p1"].product_length_cm is None
    assert got["p2"].product_category_name_english is None
    assert got["p3"].product_category_name_english is None and got["p3"].product_weight_g is None


def test_dim_date_days_and_names(spark):
    o = orders(spark, [
        {"order_id": "1", "order_purchase_timestamp": "2018-01-01 10:00:00", "src_line": 1},
        {"order_id": "2", "order_purchase_timestamp": "2018-01-01 11:00:00", "src_line": 2},
        {"order_id": "3", "order_purchase_timestamp": "2018-01-06 00:00:00", "src_line": 3},
        {"order_id": "4", "order_purchase_timestamp": None, "src_line": 4},
        {"order_id": "5", "order_purchase_timestamp": "2018-02-30 00:00:00", "src_line": 5},
    ])
    got = sorted((r.date_key, r.day_name, r.day_of_week, r.is_weekend, r.month_name)
                 for r in star.dim_date(o).collect())
    assert got == [(20180101, "Monday", 0, False, "January"),
                   (20180106, "Saturday", 5, True, "January")]


def test_dim_time_parts_of_day(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21]
    o = orders(spark, [{"order_id": str(h), "src_line": h,
                        "order_purchase_timestamp": f"2018-01-01 {h:02d}:00:00"} for h in hours]
               + [{"order_id": "x", "src_line": 99,
                   "order_purchase_timestamp": "2018-01-01 00:00:07"}])
    got = {r.hour: r.time_of_day for r in star.dim_time(o).where("second = 0").collect()}
    assert [got[h] for h in hours] == ["Night", "Morning", "Morning", "Afternoon", "Afternoon",
                                       "Evening", "Evening", "Night"]
    seven = star.dim_time(o).where("time_key = 7").collect()
    assert [(r.full_time, r.hour) for r in seven] == [("00:00:07", 0)]


def test_geolocation_first_non_null_per_column_and_ties_to_even(spark):
    geo = table(spark, "geolocation", [
        {"geolocation_zip_code_prefix": "00001", "geolocation_lat": 1.0,
         "geolocation_lng": 0.000002, "geolocation_city": None, "geolocation_state": "SP",
         "src_line": 1},
        {"geolocation_zip_code_prefix": "1", "geolocation_lat": 2.0,
         "geolocation_lng": 0.000003, "geolocation_city": "b", "geolocation_state": "RJ",
         "src_line": 2},
        {"geolocation_zip_code_prefix": None, "geolocation_lat": 5.0, "geolocation_lng": 5.0,
         "src_line": 3},
    ])
    rows = star.dim_geolocation(geo).collect()
    assert [(r.zip_code_prefix, r.geolocation_lat, r.geolocation_lng, r.geolocation_city,
             r.geolocation_state) for r in rows] == [(1, 1.5, 0.000002, "b", "SP")]


def test_order_times_bad_text_is_null_and_row_kept(spark):
    o = orders(spark, [
        {"order_id": "1", "order_purchase_timestamp": "2018-02-30 00:00:00", "src_line": 1},
        {"order_id": "2", "order_purchase_timestamp": "bad", "src_line": 2},
        {"order_id": "3", "order_purchase_timestamp": "0000-00-00 00:00:00", "src_line": 3},
        {"order_id": "4", "order_purchase_timestamp": "2018-1-5 1:02:03", "src_line": 4},
        {"order_id": "5", "order_purchase_timestamp": "2018-03-04 05:06:07", "src_line": 5},
    ])
    got = {r.order_id: r.order_purchase_timestamp for r in star.dim_order(o).collect()}
    assert got == {"1": None, "2": None, "3": None, "4": None,
                   "5": dt.datetime(2018, 3, 4, 5, 6, 7)}


def test_review_repeats_per_distinct_product(spark):
    reviews = table(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 5, "src_line": 1},
        {"review_id": "r2", "order_id": "o2", "review_score": 1, "src_line": 2},
    ])
    lines = table(spark, "order_lines", [
        {"order_id": "o1", "order_item_id": i, "product_id": p, "seller_id": "s", "src_line": i}
        for i, p in [(1, "p1"), (2, "p1"), (3, "p2")]])
    lexicon = spark.createDataFrame([("good", 0.5, None)],
                                    "term string, polarity double, multiplier double")
    got = sorted((r.review_id, r.product_id) for r in
                 star.dim_review(reviews, lines, lexicon).collect())
    assert got == [("r1", "p1"), ("r1", "p2"), ("r2", None)]


def test_payment_totals_on_every_line(spark):
    lines = table(spark, "order_lines", [
        {"order_id": o, "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": 1.0,
         "src_line": i} for i, o in enumerate(["a", "a2", "b", "c"])]
        + [{"order_id": "a", "order_item_id": 2, "product_id": "p", "seller_id": "s",
            "price": 2.0, "src_line": 9}])
    pay = table(spark, "order_payments", [
        {"order_id": "a", "payment_sequential": 1, "payment_type": "x", "payment_value": "10.00",
         "src_line": 1},
        {"order_id": "a", "payment_sequential": 2, "payment_type": "x", "payment_value": "5",
         "src_line": 2},
        {"order_id": "b", "payment_sequential": 1, "payment_type": "x", "payment_value": None,
         "src_line": 3},
        {"order_id": "b", "payment_sequential": 2, "payment_type": "x",
         "payment_value": "R$ 10,00", "src_line": 4},
    ])
    o = orders(spark, [{"order_id": k, "src_line": i,
                        "order_purchase_timestamp": "2020-05-06 07:08:09"}
                       for i, k in enumerate(["a", "b"])])
    got = {(r.order_item_id, r.total_order_value, r.date_key, r.order_time_key)
           for r in star.fact_order_item(lines, o, pay).collect()}
    assert got == {("a_1", Decimal("15.00"), 20200506, 70809),
                   ("a_2", Decimal("15.00"), 20200506, 70809),
                   ("b_1", Decimal("0.00"), 20200506, 70809),
                   ("a2_1", None, None, None), ("c_1", None, None, None)}


def test_order_listed_twice_doubles_its_lines(spark):
    lines = table(spark, "order_lines", [{"order_id": "a", "order_item_id": 1,
                                          "product_id": "p", "seller_id": "s", "src_line": 1}])
    o = orders(spark, [{"order_id": "a", "src_line": 1}, {"order_id": "a", "src_line": 2,
                                                         "order_status": "shipped"}])
    pay = table(spark, "order_payments", [])
    assert star.fact_order_item(lines, o, pay).count() == 2


def test_payment_ids_and_values(spark):
    pay = table(spark, "order_payments", [
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "x",
         "payment_value": "1.234,56", "src_line": 1},
        {"order_id": "o1", "payment_sequential": 3, "payment_type": "x",
         "payment_value": "12.5", "src_line": 2},
        {"order_id": "o1", "payment_sequential": 4, "payment_type": "x",
         "payment_value": "", "src_line": 3},
    ])
    got = sorted((r.payment_id, r.payment_value) for r in star.fact_payment(pay).collect())
    assert got == [("o1_2", None), ("o1_3", Decimal("12.50")), ("o1_4", None)]




def test_lateness_buckets(spark):
    est = "2020-01-10 00:00:00"
    deliveries = ["2020-01-09 23:00:00", "2020-01-10 18:00:00", "2020-01-11 00:00:00",
                  "2020-01-17 23:00:00", "2020-01-18 00:00:00"]
    o = orders(spark, [{"order_id": str(i), "src_line": i, "order_estimated_delivery_date": est,
                        "order_delivered_customer_date": d,
                        "order_purchase_timestamp": "2020-01-01 00:00:00"}
                       for i, d in enumerate(deliveries)])
    from marketmart.plans import kpis
    days = {r.order_id: r.days_late for r in kpis.order_days_late(star.dim_order(o)).collect()}
    assert [days[str(i)] for i in range(5)] == [-1, 0, 1, 7, 8]
    perf = {r.delivery_status: r.order_count
            for r in kpis.delivery_performance(star.dim_order(o)).collect()}
    assert perf == {"On Time": 2, "1–7 days late": 2, "7+ days late": 1}


def test_every_bucket_appears_when_all_on_time(spark):
    o = orders(spark, [{"order_id": "1", "src_line": 1,
                        "order_estimated_delivery_date": "2020-01-10 00:00:00",
                        "order_delivered_customer_date": "2020-01-01 00:00:00"}])
    from marketmart.plans import kpis
    rows = kpis.delivery_performance(star.dim_order(o)).collect()
    assert sorted((r.delivery_status, r.order_count, r.pct) for r in rows) == [
        ("1–7 days late", 0, 0.0), ("7+ days late", 0, 0.0), ("On Time", 1, 100.0)]


def test_status_must_be_exactly_delivered(spark):
    o = orders(spark, [{"order_id": str(i), "src_line": i, "order_status": s,
                        "order_estimated_delivery_date": "2020-01-10 00:00:00",
                        "order_delivered_customer_date": "2020-01-01 00:00:00"}
                       for i, s in enumerate(["delivered", "Delivered", "delivered "])])
    from marketmart.plans import kpis
    assert [r.order_id for r in kpis.order_days_late(star.dim_order(o)).collect()] == ["0"]


def test_monthly_revenue_is_exact_and_trimmed(spark):
    o = orders(spark, [{"order_id": m, "src_line": i,
                        "order_purchase_timestamp": f"2020-{m}-15 10:00:00"}
                       for i, m in enumerate(["01", "03", "06"])])
    lines = table(spark, "order_lines", [
        {"order_id": "01", "order_item_id": 1, "product_id": "p", "seller_id": "s",
         "price": 1.0, "src_line": 1},
        {"order_id": "03", "order_item_id": 1, "product_id": "p", "seller_id": "s",
         "price": 0.1, "src_line": 2},
        {"order_id": "03", "order_item_id": 2, "product_id": "p", "seller_id": "s",
         "price": 0.2, "src_line": 3},
        {"order_id": "06", "order_item_id": 1, "product_id": "p", "seller_id": "s",
         "price": 1.0, "src_line": 4}])
    pay = table(spark, "order_payments", [])
    from marketmart.plans import kpis
    fact = star.fact_order_item(lines, o, pay)
    rows = kpis.monthly_revenue(fact, star.dim_order(o)).collect()
    assert [(r.month, r.revenue) for r in rows] == [(dt.date(2020, 3, 1), Decimal("0.30"))]
    two = kpis.monthly_revenue(fact.where(F.col("order_id") != "03"), star.dim_order(o))
    assert two.count() == 0
