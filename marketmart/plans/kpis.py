"""Investor indicators over the star schema.

Each function takes star tables and returns a small grouped DataFrame.  Joins against a
product dimension are made after pre-aggregating the fact per product, so a product
holding a large share of the lines is collapsed map-side before any shuffle.  Windows
without a partition only ever run on grouped results (months, buckets, segments).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart import functions as mf
from marketmart.functions.calendar import LATENESS_BUCKETS
from marketmart.operators.frames import share_of_total, top_n, trim_edge_months

DELIVERED = "delivered"


def order_months(dim_order: DataFrame) -> DataFrame:
    """order_id with the first day of its purchase month (null purchase times dropped)."""
    return (dim_order.select("order_id", mf.month_start("order_purchase_timestamp")
                             .alias("month"))
            .where(F.col("month").isNotNull()))


def monthly_item_revenue(fact_order_item: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Sum of line prices and number of lines per purchase month of the matched order."""
    per_order = fact_order_item.groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_count"))
    return (per_order.join(order_months(dim_order), "order_id")
            .groupBy("month").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                  F.sum("item_count").alias("item_count")))


def monthly_revenue(fact_order_item: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Item revenue per purchase month, without the first and last month."""
    monthly = monthly_item_revenue(fact_order_item, dim_order).select("month", "revenue")
    return trim_edge_months(monthly)


def monthly_order_volume(dim_order: DataFrame) -> DataFrame:
    """Distinct orders per purchase month, without the first and last month."""
    counts = order_months(dim_order).groupBy("month").agg(
        F.count_distinct("order_id").alias("order_count"))
    return trim_edge_months(counts)


def monthly_new_customers(dim_order: DataFrame) -> DataFrame:
    """Customer ids counted in the month of their earliest purchase, edges trimmed."""
    first = (dim_order.where(F.col("order_purchase_timestamp").isNotNull())
             .groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("first_ts")))
    counts = first.groupBy(mf.month_start("first_ts").alias("month")).agg(
        F.count("customer_id").alias("new_customers"))
    return trim_edge_months(counts)


def revenue_by_product(fact_order_item: DataFrame) -> DataFrame:
    """Per product: sum of price and number of lines (the map-side pre-aggregation)."""
    return fact_order_item.groupBy("product_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_count"))


def top_categories_by_revenue(fact_order_item: DataFrame, dim_product: DataFrame,
                              n: int = 10) -> DataFrame:
    """The n English categories with the largest item revenue; ties to the smaller name."""
    per_cat = (revenue_by_product(fact_order_item)
               .join(dim_product.select("product_id",
                                        F.col("product_category_name_english")
                                        .alias("category")), "product_id")
               .where(F.col("category").isNotNull())
               .groupBy("category").agg(F.sum("revenue").cast("decimal(28,2)")
                                        .alias("revenue")))
    return top_n(per_cat, n, [F.col("revenue").desc(), F.col("category").asc()])


def top_states_by_orders(dim_order: DataFrame, dim_customer: DataFrame,
                         n: int = 15) -> DataFrame:
    """The n customer states with the most distinct orders; ties to the smaller state."""
    per_state = (dim_order.select("order_id", "customer_id")
                 .join(dim_customer.select("customer_id", "customer_state"), "customer_id")
                 .where(F.col("customer_state").isNotNull())
                 .groupBy("customer_state")
                 .agg(F.count_distinct("order_id").alias("order_count")))
    return top_n(per_state, n, [F.col("order_count").desc(), F.col("customer_state").asc()])


def payment_mix(fact_payment: DataFrame) -> DataFrame:
    """Payment value per method and its share of all payment value."""
    per_type = (fact_payment.where(F.col("payment_type").isNotNull())
                .groupBy("payment_type")
                .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)")
                     .alias("payment_value")))
    return per_type.withColumn("pct", share_of_total("payment_value"))


def order_days_late(dim_order: DataFrame, late_days: int = 7) -> DataFrame:
    """Delivered orders with both dates: whole days late, bucket and purchase month."""
    delivered = dim_order.where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull())
    days = mf.days_late("order_delivered_customer_date", "order_estimated_delivery_date")
    return delivered.select(
        "order_id", mf.month_start("order_purchase_timestamp").alias("purchase_month"),
        days.alias("days_late"),
        mf.lateness_bucket(days, late_days).alias("delivery_status"))


def _bucket_rows(counts: DataFrame, value_cols: dict[str, list[str]]) -> DataFrame:
    """Unpivot one aggregated row holding a column per (measure, bucket) into bucket rows."""
    measures = list(value_cols)
    stack = ", ".join(
        f"'{b}', " + ", ".join(f"`{value_cols[m][i]}`" for m in measures)
        for i, b in enumerate(LATENESS_BUCKETS))
    return counts.selectExpr(
        f"stack({len(LATENESS_BUCKETS)}, {stack}) AS (delivery_status, "
        + ", ".join(measures) + ")")


def delivery_performance(dim_order: DataFrame, late_days: int = 7) -> DataFrame:
    """Delivered orders per lateness bucket; all three buckets always appear."""
    late = order_days_late(dim_order, late_days)
    counts = late.agg(*[F.count_if(F.col("delivery_status") == b).alias(f"c{i}")
                        for i, b in enumerate(LATENESS_BUCKETS)])
    rows = _bucket_rows(counts, {"order_count": ["c0", "c1", "c2"]})
    return rows.withColumn("pct", share_of_total("order_count"))


def monthly_delivery_delay(dim_order: DataFrame, late_days: int = 7) -> DataFrame:
    """Mean days late per purchase month, late when above 0; edges trimmed."""
    late = order_days_late(dim_order, late_days).where(F.col("purchase_month").isNotNull())
    monthly = late.groupBy(F.col("purchase_month").alias("month")).agg(
        F.avg("days_late").alias("avg_days_late"))
    return trim_edge_months(monthly.withColumn("is_late", F.col("avg_days_late") > 0))


def review_score_distribution(dim_review: DataFrame) -> DataFrame:
    """Review rows per non-null score."""
    return (dim_review.where(F.col("review_score").isNotNull())
            .groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count")))


def low_review_share(dim_review: DataFrame) -> DataFrame:
    """100 * rows scored 1 or 2 / scored rows; null when nothing is scored."""
    return dim_review.agg(F.try_divide(
        F.lit(100.0) * F.count_if(F.col("review_score").isin(1, 2)).cast("double"),
        F.count("review_score").cast("double")).alias("pct_low"))


def customer_retention(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """People with one order against people with two or more."""
    per_person = (dim_order.select("order_id", "customer_id")
                  .join(dim_customer.select("customer_id", "customer_unique_id"),
                        "customer_id")
                  .groupBy("customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("orders")))
    counts = per_person.agg(F.count_if(F.col("orders") == 1).alias("one"),
                            F.count_if(F.col("orders") >= 2).alias("repeat"))
    rows = counts.selectExpr("stack(2, 'One-time', one, 'Repeat (2+)', repeat) "
                             "AS (segment, customers)")
    return rows.withColumn("pct", share_of_total("customers"))


def sentiment_breakdown(dim_review: DataFrame) -> DataFrame:
    """Review rows and share per sentiment label present."""
    counts = dim_review.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("review_count"))
    return counts.withColumn("pct", share_of_total("review_count"))


def low_rated_categories(dim_review: DataFrame, dim_product: DataFrame,
                         min_reviews: int = 100, max_score: int = 2,
                         n: int = 10) -> DataFrame:
    """Categories with enough scored rows and the highest share of low scores."""
    per_product = dim_review.groupBy("product_id").agg(
        F.count("review_score").alias("total"),
        F.count_if(F.col("review_score") <= max_score).alias("low"))
    per_cat = (per_product
               .join(dim_product.select("product_id", F.col("product_category_name_english")
                                        .alias("category")), "product_id")
               .where(F.col("category").isNotNull())
               .groupBy("category").agg(F.sum("total").alias("total_reviews"),
                                        F.sum("low").alias("low_reviews"))
               .where(F.col("total_reviews") >= min_reviews)
               .withColumn("pct_low", F.lit(100.0) * F.col("low_reviews").cast("double")
                           / F.col("total_reviews").cast("double")))
    return top_n(per_cat, n, [F.col("pct_low").desc(), F.col("category").asc()])
