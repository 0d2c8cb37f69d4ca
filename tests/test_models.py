"""Models checked on held-out rows or against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from marketmart import jobs
from conftest import sample
from rows import table


def test_late_model_is_calibrated_on_later_orders(spark):
    folder = sample("sf0.01")
    pred = jobs.late_delivery_model(spark, folder).cache()
    test = pred.where("split = 'test'").agg(F.avg("late").alias("y"),
                                            F.avg("late_probability").alias("p")).collect()[0]
    assert abs(test.y - test.p) < 0.05
    assert pred.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)) \
        .count() == 0
    assert pred.select("order_id").distinct().count() == pred.count()


def _index(month) -> int:
    return month.year * 12 + month.month


def test_clusters_assign_nearest_centre(spark):
    df = jobs.zip_delivery_clusters(spark, sample("sf0.01")).toPandas()
    centres = df.groupby("cluster_id")[["center_lat", "center_lng"]].first()
    for r in df.sample(200, random_state=1).itertuples():
        d = ((centres.center_lat - r.geolocation_lat) ** 2
             + (centres.center_lng - r.geolocation_lng) ** 2)
        assert d.idxmin() == r.cluster_id or np.isclose(d.min(), d[r.cluster_id])


def test_recommendations_are_new_products_for_repeat_buyers(spark):
    folder = sample("sf0.01")
    recs = jobs.product_recommendations(spark, folder).cache()
    st = jobs._star(spark, folder)
    people = (st.dim_order.join(st.dim_customer, "customer_id")
              .select("order_id", "customer_unique_id"))
    bought = st.fact_order_item.join(people, "order_id").select("customer_unique_id",
                                                                "product_id").distinct()
    repeat = people.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n")) \
        .where("n >= 2")
    assert recs.join(bought, ["customer_unique_id", "product_id"]).count() == 0
    assert recs.join(repeat, "customer_unique_id", "left_anti").count() == 0
    assert recs.groupBy("customer_unique_id").count().agg(F.max("count")).collect()[0][0] <= 10
    assert recs.count() > 0
