"""Hand-worked cases for the indicators and the sentiment scorer."""

from __future__ import annotations

import datetime as dt

from marketmart.operators.sentiment import score_messages
from marketmart.plans import kpis, star
from rows import orders, table

# A small word list made up for these tests.
LEXICON = [("good", 0.6, None), ("bad", -0.6, None), ("terrible", -1.0, None),
           ("late", -0.2, None), ("very", None, 1.5), ("not", None, -0.5),
           ("ótimo", 0.8, None), ("super", None, 2.0)]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term string, polarity double, multiplier double")


def test_word_list_scores(spark):
    messages = [None, "  ", "\t\n  ", "good product", "very good", "not good",
                "terrible, late", "good but bad", "chegou ontem", "GOOD!!", "Ótimo",
                "super good", "super terrible", "good1bad", "late late late late late late"]
    df = spark.createDataFrame(list(enumerate(messages)), "id long, msg string")
    got = {r.id: (r.sentiment_label, r.sentiment_score)
           for r in score_messages(df, lexicon(spark), ["id"], "msg").collect()}
    assert [got[i] for i in range(len(messages))] == [
        ("Neutral", 0.0), ("Neutral", 0.0), ("Neutral", 0.0), ("Positive", 0.6),
        ("Positive", 0.9), ("Negative", -0.3), ("Negative", -0.6), ("Neutral", 0.0),
        ("Neutral", 0.0), ("Positive", 0.6), ("Positive", 0.8), ("Positive", 1.0),
        ("Negative", -1.0), ("Neutral", 0.0), ("Negative", -0.2)]


def test_thresholds_judged_before_rounding(spark):
    words = spark.createDataFrame([("a", 0.1, None), ("b", -0.1, None), ("c", 0.10004, None)],
                                  "term string, polarity double, multiplier double")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, msg string")
    got = {r.id: (r.sentiment_label, r.sentiment_score)
           for r in score_messages(df, words, ["id"], "msg").collect()}
    assert got == {1: ("Neutral", 0.1), 2: ("Neutral", -0.1), 3: ("Positive", 0.1)}


def test_ties_round_to_even(spark):
    words = spark.createDataFrame([("a", 0.00015, None), ("b", 0.00025, None)],
                                  "term string, polarity double, multiplier double")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, msg string")
    got = {r.id: r.sentiment_score for r in score_messages(df, words, ["id"], "msg").collect()}
    assert got == {1: 0.0002, 2: 0.0002}


def _kpi_orders(spark):
    # Customer x first buys in the earliest month, then again later.
    return star.dim_order(orders(spark, [
        {"order_id": "o1", "customer_id": "x", "src_line": 1,
         "order_purchase_timestamp": "2020-01-05 00:00:00"},
        {"order_id": "o2", "customer_id": "y", "src_line": 2,
         "order_purchase_timestamp": "2020-02-05 00:00:00"},
        {"order_id": "o3", "customer_id": "x", "src_line": 3,
         "order_purchase_timestamp": "2020-02-06 00:00:00"},
        {"order_id": "o4", "customer_id": "z", "src_line": 4,
         "order_purchase_timestamp": "2020-03-05 00:00:00"},
    ]))


def test_new_customers_counted_in_first_month_only(spark):
    rows = kpis.monthly_new_customers(_kpi_orders(spark)).collect()
    assert [(r.month, r.new_customers) for r in rows] == [(dt.date(2020, 2, 1), 1)]


def test_top_categories_drop_null_and_break_ties_by_name(spark):
    products = table(spark, "products", [
        {"product_id": p, "product_category_name": c, "src_line": i}
        for i, (p, c) in enumerate([("p1", None), ("p2", "a"), ("p3", "b"), ("p4", "c")])])
    lookup = spark.createDataFrame([("a", "a"), ("b", "b"), ("c", "c")],
                                   "product_category_name string, "
                                   "product_category_name_english string")
    lines = table(spark, "order_lines", [
        {"order_id": "o", "order_item_id": i, "product_id": p, "seller_id": "s", "price": v,
         "src_line": i} for i, (p, v) in enumerate([("p1", 100.0), ("p2", 5.0), ("p3", 5.0),
                                                    ("p4", 9.0)])])
    fact = star.fact_order_item(lines, orders(spark, [{"order_id": "o", "src_line": 1}]),
                                table(spark, "order_payments", []))
    top = kpis.top_categories_by_revenue(fact, star.dim_product(products, lookup), n=2)
    assert [r.category for r in top.collect()] == ["c", "a"]


def test_low_review_share_without_low_scores_and_without_scores(spark):
    reviews = spark.createDataFrame([(1,), (5,), (5,), (5,), (None,)], "review_score bigint")
    assert kpis.low_review_share(reviews).collect()[0].pct_low == 25.0
    empty = spark.createDataFrame([(None,)], "review_score bigint")
    assert kpis.low_review_share(empty).collect()[0].pct_low is None


def test_retention_counts_people_not_customer_ids(spark):
    o = star.dim_order(orders(spark, [{"order_id": "o1", "customer_id": "c1", "src_line": 1},
                                      {"order_id": "o2", "customer_id": "c2", "src_line": 2}]))
    buyers = star.dim_customer(table(spark, "buyers", [
        {"customer_id": "c1", "customer_unique_id": "p", "src_line": 1},
        {"customer_id": "c2", "customer_unique_id": "p", "src_line": 2}]))
    got = {r.segment: r.customers for r in kpis.customer_retention(o, buyers).collect()}
    assert got == {"One-time": 0, "Repeat (2+)": 1}


def test_low_rated_categories_threshold(spark):
    rows = ([("p99", 1)] * 99) + ([("p100", 2)] * 50) + ([("p100", 5)] * 50)
    reviews = spark.createDataFrame(rows, "product_id string, review_score bigint")
    products = spark.createDataFrame([("p99", "small"), ("p100", "big")],
                                     "product_id string, product_category_name_english string")
    got = [(r.category, r.total_reviews, r.low_reviews, r.pct_low)
           for r in kpis.low_rated_categories(reviews, products).collect()]
    assert got == [("big", 100, 50, 50.0)]


def test_trim_needs_three_months(spark):
    o = _kpi_orders(spark)
    assert kpis.monthly_order_volume(o).count() == 1
    assert kpis.monthly_order_volume(o.where("order_id != 'o4'")).count() == 0
