"""Sketches, components and ranks checked against exact brute-force answers."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from marketmart import functions as mf
from marketmart import jobs
from marketmart.operators.components import connected_components
from marketmart.operators.ranks import count_smaller
from marketmart.plans import analytics
from marketmart.sources import raw
from conftest import sample


def test_components_match_union_find(spark):
    # Made-up memberships: orders (groups) holding products (items).
    pairs = [("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "c"), ("o3", "d"), ("o4", "e"),
             ("o4", "f"), ("o5", "f"), ("o5", "g"), ("o6", "g"), ("o6", "a"), ("o7", "h"),
             ("o8", "h"), ("o9", "z"), ("o9", "y")]
    df = spark.createDataFrame(pairs, "order_id string, product_id string")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in connected_components(df, "product_id", "order_id").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_order = defaultdict(list)
    for o, p in pairs:
        by_order[o].append(p)
        find(p)
    for items in by_order.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert got == expected


def test_copurchase_components_on_sample(spark):
    folder = sample("sf0.001")
    lines = raw.Sources(spark, folder)["order_lines"].select("order_id", "product_id") \
        .distinct().toPandas()
    got = {r.product_id: r.component_id
           for r in jobs.product_copurchase_components(spark, folder).collect()}
    parent = {p: p for p in lines.product_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for _, g in lines.groupby("order_id"):
        items = list(g.product_id)
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    assert got == {p: find(p) for p in parent}


def test_count_smaller_is_exact(spark):
    values = [5, 3, 3, None, 9, 1, 3, 7, 7, 7, 0, -2] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    out, total = count_smaller(df, "v", ranges=4)
    got = {r.id: (r.smaller, r.total) for r in out.select("id", "smaller",
                                                           total.alias("total")).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (sum(1 for u in present if u < v), len(present))


def test_rfm_scores_match_definition(spark):
    df = jobs.rfm_segments(spark, sample("sf0.01")).toPandas()
    n = len(df)
    for value, score, sign in (("recency_days", "r_score", -1), ("frequency", "f_score", 1),
                               ("monetary", "m_score", 1)):
        v = df[value].astype(float) * sign
        smaller = v.apply(lambda x: int((v < x).sum()))
        assert (df[score] == 1 + (5 * smaller // n)).all()
    assert df.customer_unique_id.is_unique


def test_distinct_buyers_estimate_within_five_percent(spark):
    folder = sample("sf0.01")
    got = jobs.approx_distinct_buyers_monthly(spark, folder).toPandas()
    st = jobs._star(spark, folder)
    from marketmart.plans.analytics import people_orders
    from marketmart import functions as mf
    exact = (people_orders(st.dim_order, st.dim_customer)
             .groupBy(mf.month_start("order_purchase_timestamp").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("n"),
                  F.count_distinct("order_id").alias("o")).toPandas())
    merged = got.merge(exact, on="month")
    assert len(merged) == len(got) == len(exact)
    assert ((merged.buyers_estimate - merged.n).abs() <= 0.05 * merged.n).all()
    assert (merged.order_count == merged.o).all()


def test_delivery_quantiles_within_five_percent(spark):
    folder = sample("sf0.01")
    got = jobs.approx_delivery_time_quantiles(spark, folder).toPandas().set_index(
        "customer_state")
    st = jobs._star(spark, folder)
    from marketmart import functions as mf
    days = (st.dim_order.where((F.col("order_status") == "delivered")
                               & F.col("order_purchase_timestamp").isNotNull()
                               & F.col("order_delivered_customer_date").isNotNull())
            .join(st.dim_customer.select("customer_id", "customer_state"), "customer_id")
            .where(F.col("customer_state").isNotNull())
            .select("customer_state", mf.days_between("order_purchase_timestamp",
                                                      "order_delivered_customer_date")
                    .alias("d")).toPandas())
    for state, g in days.groupby("customer_state"):
        vals = sorted(g.d)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(got.loc[state, col] - exact) <= 0.05 * abs(exact)
        assert got.loc[state, "order_count"] == len(vals)


def test_top_products_meet_sketch_bounds(spark):
    folder = sample("sf0.01")
    lines = raw.Sources(spark, folder)["order_lines"].select("src_line", "product_id") \
        .distinct().toPandas()
    exact = Counter(lines.product_id)
    n = len(lines)
    got = jobs.approx_top_products(spark, folder).toPandas()
    c20 = sorted(exact.values(), reverse=True)[19]
    listed = set(got.product_id)
    assert len(got) == 20
    assert all(p in listed for p, c in exact.items() if c >= 1.2 * c20)
    assert all(exact[p] >= 0.8 * c20 for p in listed)
    assert all(abs(r.count_estimate - exact[r.product_id]) <= 0.01 * n
               for r in got.itertuples())
    assert got.product_id.iloc[0] == exact.most_common(1)[0][0]


def test_review_sample_is_reproducible_and_balanced(spark):
    folder = sample("sf0.1")
    a = jobs.sample_reviews_by_score(spark, folder).toPandas()
    b = jobs.sample_reviews_by_score(spark, folder).toPandas()
    assert sorted(a.src_line) == sorted(b.src_line)
    population = (raw.Sources(spark, folder)["order_reviews"]
                  .where(F.col("review_score").isNotNull())
                  .select("src_line", "review_score").distinct().toPandas())
    sizes = population.groupby("review_score").size()
    taken = a.groupby("review_score").size().reindex(sizes.index, fill_value=0)
    for score, n in sizes.items():
        assert abs(taken[score] - 0.01 * n) <= 4 * math.sqrt(n * 0.01) + 1


def test_word_scores_match_pandas(spark):
    import regex
    folder = sample("sf0.01")
    reviews = (raw.Sources(spark, folder)["order_reviews"]
               .select("src_line", "review_score", "review_comment_message").distinct()
               .toPandas().dropna())
    rows = []
    for r in reviews.itertuples():
        for tok in set(regex.findall(r"\p{L}+", r.review_comment_message.lower())):
            rows.append((tok, r.review_score))
    words = pd.DataFrame(rows, columns=["token", "score"])
    exp = words.groupby("token").agg(reviews=("score", "size"), avg=("score", "mean"),
                                     low=("score", lambda s: (s <= 2).mean()))
    exp = exp[exp.reviews >= 20]
    got = jobs.review_word_scores(spark, folder).toPandas().set_index("token")
    assert set(got.index) == set(exp.index)
    for tok in exp.index:
        assert got.loc[tok, "reviews"] == exp.loc[tok, "reviews"]
        assert abs(got.loc[tok, "avg_score"] - exp.loc[tok, "avg"]) < 1e-9
        assert abs(got.loc[tok, "low_share"] - exp.loc[tok, "low"]) < 1e-9


def test_values_with_a_trailing_line_break_are_rejected(spark):
    row = spark.sql("select '01037\n' as zip, '12.50\n' as price, '2021-01-02 03:04:05\n' as time")
    assert row.select(mf.zip_prefix("zip"), mf.plain_decimal("price"),
                      mf.parse_timestamp("time")).first() == (None, None, None)


def test_distinct_buyers_keep_one_sketch_per_month(spark):
    """Not one per order, which would take 10 KB of memory for each."""
    st = jobs._star(spark, sample("sf0.001"))
    plan = analytics.approx_distinct_buyers_monthly(st.dim_order, st.dim_customer)._jdf.queryExecution().toString()
    assert "approx_count_distinct" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*order_id", plan)
