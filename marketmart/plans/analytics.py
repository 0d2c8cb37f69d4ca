"""Business analyses beyond the investor indicators.

Conventions, chosen for very large inputs:

* facts are pre-aggregated on the join key before meeting a dimension, so a hot product
  or seller is combined map-side instead of gathering in one task;
* "distinct export lines" is a ``distinct`` over the needed columns plus ``src_line``:
  rows sharing a line number are exact copies, so this equals one row per line, and it
  plans as a hash aggregate (``dropDuplicates`` on a subset would need ``first()`` over
  text columns, a sort-based aggregate);
* windows are partitioned by a key of bounded size (a month, a person, a category after
  a per-group limit), never over a whole fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart import functions as mf
from marketmart.functions.calendar import LATENESS_BUCKETS
from marketmart.operators.frames import share_of_total, small_lookup, top_n
from marketmart.operators.heavy_hitters import frequent_items
from marketmart.operators.ranks import rank_of_values
from marketmart.plans.kpis import DELIVERED, monthly_item_revenue, order_months
from marketmart.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0


def _key_month(date_key: str = "date_key") -> F.Column:
    k = F.col(date_key)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), F.lit(1))


def _category(dim_product: DataFrame) -> DataFrame:
    return dim_product.select("product_id",
                              F.col("product_category_name_english").alias("category"))


def _lines(order_lines: DataFrame, *cols: str) -> DataFrame:
    """One row per export line with the given columns."""
    return order_lines.select(*cols, "src_line").distinct()


def people_orders(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders with their person and purchase time (both required)."""
    return (dim_order.select("order_id", "customer_id", "order_purchase_timestamp")
            .where(F.col("order_purchase_timestamp").isNotNull())
            .join(dim_customer.select("customer_id", "customer_unique_id"), "customer_id")
            .where(F.col("customer_unique_id").isNotNull()))


def monthly_revenue_by_state(fact_order_item: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Item revenue and distinct orders per purchase month and customer state."""
    per_order = (fact_order_item.where(F.col("date_key").isNotNull())
                 .groupBy("order_id", "customer_id", _key_month().alias("month"))
                 .agg(F.sum("price").alias("revenue")))
    return (per_order.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
            .where(F.col("customer_state").isNotNull())
            .groupBy("month", "customer_state")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.count_distinct("order_id").alias("order_count")))


def monthly_revenue_by_category(fact_order_item: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Item revenue and lines per purchase month and English category."""
    per_product = (fact_order_item.where(F.col("date_key").isNotNull())
                   .groupBy("product_id", _key_month().alias("month"))
                   .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("n")))
    return (per_product.join(_category(dim_product), "product_id")
            .where(F.col("category").isNotNull())
            .groupBy("month", "category")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.sum("n").alias("item_count")))


def category_share_trend(fact_order_item: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each category's share of its month's item revenue, and its rank in the month."""
    monthly = monthly_revenue_by_category(fact_order_item, dim_product)
    by_month = Window.partitionBy("month")
    return monthly.select(
        "month", "category", "revenue",
        F.try_divide(F.lit(100.0) * F.col("revenue").cast("double"),
                     F.sum("revenue").over(by_month).cast("double")).alias("month_share"),
        F.rank().over(by_month.orderBy(F.col("revenue").desc())).cast("int")
        .alias("rank_in_month"))


def _seller_orders(fact_order_item: DataFrame) -> DataFrame:
    return fact_order_item.select("seller_id", "order_id").distinct()


def seller_scorecard(fact_order_item: DataFrame, dim_seller: DataFrame,
                     order_reviews: DataFrame, days_late: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue, freight, mean review score, late share."""
    base = fact_order_item.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(28,2)").alias("freight"))
    seller_orders = _seller_orders(fact_order_item)
    review_per_order = (order_reviews.select("order_id", "review_score", "src_line").distinct()
                        .groupBy("order_id")
                        .agg(F.sum("review_score").alias("s"),
                             F.count("review_score").alias("n")))
    reviews = (seller_orders.join(review_per_order, "order_id")
               .groupBy("seller_id")
               .agg(F.try_divide(F.sum("s").cast("double"), F.sum("n").cast("double"))
                    .alias("avg_review_score")))
    late = (seller_orders.join(days_late.select("order_id", "days_late"), "order_id")
            .groupBy("seller_id")
            .agg(F.try_divide(F.count_if(F.col("days_late") > 0).cast("double"),
                              F.count(F.lit(1)).cast("double")).alias("late_share")))
    return (base.join(dim_seller.select("seller_id", "seller_state"), "seller_id", "left")
            .join(reviews, "seller_id", "left").join(late, "seller_id", "left")
            .select("seller_id", "seller_state", "order_count", "item_count", "revenue",
                    "freight", "avg_review_score", "late_share"))


def top_sellers_by_revenue(fact_order_item: DataFrame, dim_seller: DataFrame,
                           n: int = 20) -> DataFrame:
    """The n sellers with the largest item revenue; ties to the smaller seller_id."""
    per_seller = fact_order_item.groupBy("seller_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"))
    top = top_n(per_seller, n, [F.col("revenue").desc(), F.col("seller_id").asc()])
    return (top.join(dim_seller.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "revenue", "order_count"))


def delivery_performance_by_state(days_late: DataFrame, dim_order: DataFrame,
                                  dim_customer: DataFrame) -> DataFrame:
    """Lateness of delivered orders per customer state."""
    d = F.col("days_late")
    return (days_late.select("order_id", "days_late")
            .join(dim_order.select("order_id", "customer_id"), "order_id")
            .join(dim_customer.select("customer_id", "customer_state"), "customer_id")
            .where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.count_if(d <= 0).alias("on_time"),
                 F.count_if((d >= 1) & (d <= 7)).alias("late_1_7"),
                 F.count_if(d >= 8).alias("late_8_plus"),
                 F.avg(d).alias("avg_days_late")))


def haversine_km(lat1, lng1, lat2, lng2) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def delivery_distance(fact_order_item: DataFrame, dim_customer: DataFrame,
                      dim_seller: DataFrame, dim_geolocation: DataFrame) -> DataFrame:
    """Great-circle km between customer and seller zip centroids per order and seller.

    The zip-prefix table is bounded by the prefix space and is broadcast after a size
    check; customers and sellers grow with the data and are shuffle-joined.
    """
    pairs = (fact_order_item.where(F.col("customer_id").isNotNull())
             .groupBy("order_id", "seller_id").agg(F.min("customer_id").alias("customer_id")))
    geo = small_lookup(dim_geolocation.select("zip_code_prefix", "geolocation_lat",
                                              "geolocation_lng"))
    cgeo = geo.select(F.col("zip_code_prefix").alias("customer_zip"),
                      F.col("geolocation_lat").alias("clat"),
                      F.col("geolocation_lng").alias("clng"))
    sgeo = geo.select(F.col("zip_code_prefix").alias("seller_zip"),
                      F.col("geolocation_lat").alias("slat"),
                      F.col("geolocation_lng").alias("slng"))
    return (pairs
            .join(dim_customer.select("customer_id",
                                      F.col("customer_zip_code_prefix").alias("customer_zip")),
                  "customer_id")
            .join(dim_seller.select("seller_id",
                                    F.col("seller_zip_code_prefix").alias("seller_zip")),
                  "seller_id")
            .join(cgeo, "customer_zip").join(sgeo, "seller_zip")
            .select("order_id", "seller_id", "customer_zip", "seller_zip",
                    haversine_km(F.col("clat"), F.col("clng"), F.col("slat"), F.col("slng"))
                    .alias("distance_km")))


def average_order_value_monthly(order_lines: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Orders, revenue with freight and mean order value per purchase month."""
    lines = _lines(order_lines, "order_id", "price", "freight_value")
    per_order = lines.groupBy("order_id").agg(F.sum(
        F.coalesce(mf.money("price"), F.lit(0)) + F.coalesce(mf.money("freight_value"),
                                                               F.lit(0))).alias("value"))
    return (per_order.join(order_months(dim_order), "order_id")
            .groupBy("month")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum("value").cast("decimal(28,2)").alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue").cast("double")
                        / F.col("order_count").cast("double")))


def basket_size_distribution(order_lines: DataFrame) -> DataFrame:
    """Orders by number of distinct items, with their share of all orders."""
    per_order = order_lines.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("items"))
    counts = per_order.groupBy("items").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.withColumn("pct", share_of_total("order_count"))


def installments_by_payment_type(fact_payment: DataFrame) -> DataFrame:
    """Payments and value per method and instalment count."""
    return (fact_payment.where(F.col("payment_type").isNotNull()
                               & F.col("payment_installments").isNotNull())
            .groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)")
                 .alias("total_value"),
                 F.avg(F.col("payment_value").cast("double")).alias("avg_value")))


def freight_ratio_by_category(order_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Freight relative to price per English category, over distinct export lines."""
    per_product = (_lines(order_lines, "product_id", "price", "freight_value")
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(mf.money("price")).alias("p"),
                        F.sum(mf.money("freight_value")).alias("f")))
    per_cat = (per_product.join(_category(dim_product), "product_id")
               .where(F.col("category").isNotNull())
               .groupBy("category")
               .agg(F.sum("n").alias("item_count"),
                    F.coalesce(F.sum("p"), F.lit(0)).cast("decimal(28,2)").alias("price_total"),
                    F.coalesce(F.sum("f"), F.lit(0)).cast("decimal(28,2)")
                    .alias("freight_total")))
    return per_cat.withColumn("freight_ratio", F.try_divide(
        F.col("freight_total").cast("double"), F.col("price_total").cast("double")))


def review_score_by_delay(order_reviews: DataFrame, days_late: DataFrame) -> DataFrame:
    """Mean review score and low-score share per lateness bucket (all three present)."""
    reviews = (order_reviews.select("order_id", "review_score", "src_line").distinct()
               .where(F.col("review_score").isNotNull()))
    joined = reviews.join(days_late.select("order_id", "delivery_status"), "order_id")
    aggs = []
    for i, b in enumerate(LATENESS_BUCKETS):
        inb = F.col("delivery_status") == b
        aggs += [F.count_if(inb).alias(f"n{i}"),
                 F.sum(F.when(inb, F.col("review_score"))).alias(f"s{i}"),
                 F.count_if(inb & F.col("review_score").isin(1, 2)).alias(f"l{i}")]
    one = joined.agg(*aggs)
    stack = ", ".join(f"'{b}', n{i}, s{i}, l{i}" for i, b in enumerate(LATENESS_BUCKETS))
    rows = one.selectExpr(f"stack({len(LATENESS_BUCKETS)}, {stack}) AS "
                          "(delivery_status, review_count, s, l)")
    return rows.select(
        "delivery_status", "review_count",
        F.try_divide(F.col("s").cast("double"), F.col("review_count").cast("double"))
        .alias("avg_score"),
        F.try_divide(F.lit(100.0) * F.col("l").cast("double"),
                     F.col("review_count").cast("double")).alias("pct_low"))


def sentiment_by_category(dim_review: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sentiment label mix per English category."""
    per_product = dim_review.groupBy("product_id", "sentiment_label").agg(
        F.count(F.lit(1)).alias("n"))
    counts = (per_product.join(_category(dim_product), "product_id")
              .where(F.col("category").isNotNull())
              .groupBy("category", "sentiment_label").agg(F.sum("n").alias("review_count")))
    return counts.withColumn("pct", share_of_total("review_count", ["category"]))


def repeat_customers_by_state(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """People ordering from each state, and how many of them ordered twice or more."""
    orders = (dim_order.select("order_id", "customer_id")
              .join(dim_customer.select("customer_id", "customer_unique_id", "customer_state"),
                    "customer_id"))
    per_person = orders.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"))
    person_state = (orders.where(F.col("customer_state").isNotNull())
                    .select("customer_unique_id", "customer_state").distinct())
    return (person_state.join(per_person, "customer_unique_id")
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
            .withColumn("repeat_pct", F.lit(100.0) * F.col("repeat_customers").cast("double")
                        / F.col("customers").cast("double")))


def cohort_retention_monthly(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort ordering again in each later month."""
    person_month = (people_orders(dim_order, dim_customer)
                    .select("customer_unique_id",
                            mf.month_start("order_purchase_timestamp").alias("month"))
                    .distinct())
    cohorts = person_month.groupBy("customer_unique_id").agg(
        F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + \
        (F.month("month") - F.month("cohort_month"))
    active = (person_month.join(cohorts, "customer_unique_id")
              .groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active",
                    (F.col("active").cast("double") / F.col("cohort_size").cast("double"))
                    .alias("retention")))


def rfm_segments(dim_order: DataFrame, dim_customer: DataFrame,
                 fact_payment: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person, each scored 1-5 by rank."""
    orders = people_orders(dim_order, dim_customer)
    paid = fact_payment.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    last_day = dim_order.agg(F.max(F.to_date("order_purchase_timestamp")).alias("d"))
    per_person = (orders.join(paid, "order_id", "left")
                  .groupBy("customer_unique_id")
                  .agg(F.max(F.to_date("order_purchase_timestamp")).alias("last_day"),
                       F.count_distinct("order_id").alias("frequency"),
                       F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)")
                       .alias("monetary")))
    ref_day = F.date_add(last_day.select("d").scalar(), 1)
    # One row per person; written once to the checkpoint folder so that the three rank
    # computations below read it instead of recomputing the joins.
    checkpoint_root(dim_order.sparkSession)
    people = (per_person.withColumn("recency_days", F.datediff(ref_day, F.col("last_day"))
                                    .cast("int"))
              .withColumn("_neg_recency", -F.col("recency_days"))
              .select("customer_unique_id", "recency_days", "_neg_recency", "frequency",
                      "monetary").checkpoint())
    out = people
    for value, score in (("_neg_recency", "r_score"), ("frequency", "f_score"),
                         ("monetary", "m_score")):
        ranks = rank_of_values(people, value)
        out = out.join(ranks.select(value, (F.lit(1) + F.floor(
            F.lit(5) * F.col("smaller") / F.col("total"))).cast("int").alias(score)),
            value, "left")
    return out.select("customer_unique_id", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def orders_by_weekday_hour(dim_order: DataFrame) -> DataFrame:
    """Distinct orders per weekday (Monday 0) and purchase hour."""
    ts = F.col("order_purchase_timestamp")
    return (dim_order.where(ts.isNotNull())
            .groupBy(mf.weekday(ts).alias("day_of_week"), F.hour(ts).alias("hour"))
            .agg(F.count_distinct("order_id").alias("order_count")))


def revenue_by_time_of_day(fact_order_item: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Lines and item revenue per part of the day of the purchase."""
    per_key = (fact_order_item.where(F.col("order_time_key").isNotNull())
               .groupBy("order_time_key")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")))
    # At most 86,400 clock seconds exist, so the time dimension is always broadcast.
    clock = F.broadcast(dim_time.select(F.col("time_key").alias("order_time_key"),
                                        "time_of_day"))
    return (per_key.join(clock, "order_time_key")
            .groupBy("time_of_day")
            .agg(F.sum("n").alias("item_count"),
                 F.sum("r").cast("decimal(28,2)").alias("revenue")))


def payment_reconciliation(order_lines: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose parseable payments differ from their prices plus freight."""
    items = (_lines(order_lines, "order_id", "price", "freight_value")
             .groupBy("order_id")
             .agg(F.sum(F.coalesce(mf.money("price"), F.lit(0))
                        + F.coalesce(mf.money("freight_value"), F.lit(0))).alias("items_total"))
             .withColumn("has_lines", F.lit(True)))
    paid = (order_payments.select("order_id", "payment_value", "src_line").distinct()
            .groupBy("order_id")
            .agg(F.coalesce(F.sum(mf.plain_decimal("payment_value")), F.lit(0))
                 .alias("paid_total"))
            .withColumn("has_payments", F.lit(True)))
    both = items.join(paid, "order_id", "full")
    it = F.coalesce(F.col("items_total"), F.lit(0)).cast("decimal(28,2)")
    pt = F.coalesce(F.col("paid_total"), F.lit(0)).cast("decimal(28,2)")
    return (both.select("order_id", it.alias("items_total"), pt.alias("paid_total"),
                        (pt - it).cast("decimal(28,2)").alias("difference"),
                        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
                        F.coalesce("has_payments", F.lit(False)).alias("has_payments"))
            .where(F.col("difference") != 0))


def review_response_time(order_reviews: DataFrame) -> DataFrame:
    """Reviews and mean hours to answer per month of review creation."""
    reviews = (order_reviews.select("review_creation_date", "review_answer_timestamp",
                                    "src_line").distinct()
               .select(mf.parse_timestamp("review_creation_date").alias("created"),
                       mf.parse_timestamp("review_answer_timestamp").alias("answered"))
               .where(F.col("created").isNotNull()))
    return (reviews.groupBy(mf.month_start("created").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.count("answered").alias("answered"),
                 F.avg(mf.hours_between("created", "answered")).alias("avg_response_hours")))


def product_rank_in_category(fact_order_item: DataFrame, dim_product: DataFrame,
                             k: int = 10) -> DataFrame:
    """Top-k products by item revenue within each English category, ties sharing a rank.

    ``rank() <= k`` plans as a group limit that also runs before the shuffle, so even a
    category holding a large share of products sends only its local top-k per task.
    """
    per_product = fact_order_item.groupBy("product_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("item_count"))
    ranked = (per_product.join(_category(dim_product), "product_id")
              .where(F.col("category").isNotNull())
              .withColumn("rank", F.rank().over(
                  Window.partitionBy("category").orderBy(F.col("revenue").desc()))))
    return (ranked.where(F.col("rank") <= k)
            .select("category", "product_id", "revenue", "item_count",
                    F.col("rank").cast("int").alias("rank")))


def revenue_growth_mom(fact_order_item: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Monthly item revenue with the previous calendar month and growth in percent."""
    monthly = monthly_item_revenue(fact_order_item, dim_order).select("month", "revenue")
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("revenue").alias("prev_revenue"))
    return (monthly.join(prev, "month", "left")
            .select("month", "revenue", "prev_revenue",
                    F.try_divide(F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue"))
                                 .cast("double"),
                                 F.col("prev_revenue").cast("double")).alias("growth_pct")))


def state_to_state_flows(fact_order_item: DataFrame, dim_seller: DataFrame,
                         dim_customer: DataFrame) -> DataFrame:
    """Lines, orders and revenue from each seller state to each customer state."""
    per_pair = (fact_order_item
                .groupBy("seller_id", "customer_id", "order_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")))
    flows = (per_pair
             .join(dim_seller.select("seller_id", "seller_state"), "seller_id")
             .join(dim_customer.select("customer_id", "customer_state"), "customer_id")
             .where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
             .groupBy("seller_state", "customer_state")
             .agg(F.sum("n").alias("item_count"),
                  F.count_distinct("order_id").alias("order_count"),
                  F.sum("r").cast("decimal(28,2)").alias("revenue")))
    return flows.withColumn("same_state", F.col("seller_state") == F.col("customer_state"))


def order_status_mix_monthly(dim_order: DataFrame) -> DataFrame:
    """Orders per purchase month and status as written, with the month share."""
    counts = (dim_order.where(F.col("order_purchase_timestamp").isNotNull())
              .groupBy(mf.month_start("order_purchase_timestamp").alias("month"),
                       "order_status")
              .agg(F.count(F.lit(1)).alias("order_count")))
    return counts.withColumn("pct", share_of_total("order_count", ["month"]))


def fulfillment_stage_times(dim_order: DataFrame) -> DataFrame:
    """Mean hours per fulfilment stage per purchase month; negative spans are kept."""
    p, a = "order_purchase_timestamp", "order_approved_at"
    c, d = "order_delivered_carrier_date", "order_delivered_customer_date"
    return (dim_order.where(F.col(p).isNotNull())
            .groupBy(mf.month_start(p).alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.avg(mf.hours_between(p, a)).alias("approve_hours"),
                 F.avg(mf.hours_between(a, c)).alias("carrier_hours"),
                 F.avg(mf.hours_between(c, d)).alias("deliver_hours"),
                 F.avg(mf.hours_between(p, d)).alias("total_hours")))


def late_delivery_by_seller(order_lines: DataFrame, days_late: DataFrame,
                            min_orders: int = 30, n: int = 20) -> DataFrame:
    """Sellers with enough delivered orders and the highest share delivered late."""
    seller_orders = order_lines.select("seller_id", "order_id").distinct()
    per_seller = (seller_orders.join(days_late.select("order_id", "days_late"), "order_id")
                  .groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.count_if(F.col("days_late") > 0).alias("late_orders"))
                  .where(F.col("orders") >= min_orders)
                  .withColumn("pct_late", F.lit(100.0) * F.col("late_orders").cast("double")
                              / F.col("orders").cast("double")))
    return top_n(per_seller, n, [F.col("pct_late").desc(), F.col("seller_id").asc()])


def review_word_scores(order_reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Per message word: reviews using it, their mean score and low-score share."""
    reviews = (order_reviews.select("src_line", "review_score", "review_comment_message")
               .where(F.col("review_score").isNotNull()
                      & F.col("review_comment_message").isNotNull())
               .distinct())
    words = reviews.select("review_score", F.explode(F.array_distinct(
        mf.word_tokens("review_comment_message"))).alias("token"))
    return (words.groupBy("token")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 (F.count_if(F.col("review_score") <= 2).cast("double")
                  / F.count(F.lit(1)).cast("double")).alias("low_share"))
            .where(F.col("reviews") >= min_reviews))


def active_sellers_monthly(fact_order_item: DataFrame) -> DataFrame:
    """Sellers with sales per month, first-time sellers and revenue per active seller."""
    seller_month = (fact_order_item.where(F.col("date_key").isNotNull())
                    .groupBy("seller_id", _key_month().alias("month"))
                    .agg(F.sum("price").alias("r")))
    first = seller_month.groupBy("seller_id").agg(F.min("month").alias("first_month"))
    return (seller_month.join(first, "seller_id")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_sellers"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("new_sellers"),
                 F.sum("r").alias("_rev"))
            .select("month", "active_sellers", "new_sellers",
                    (F.col("_rev").cast("double") / F.col("active_sellers").cast("double"))
                    .alias("revenue_per_seller")))


def repeat_purchase_gaps(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Days since the same person's previous order, for every order after their first."""
    orders = people_orders(dim_order, dim_customer)
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp",
                                                          "order_id")
    seq = orders.select(
        "customer_unique_id", "order_id",
        F.lag("order_id").over(w).alias("prev_order_id"),
        F.row_number().over(w).cast("int").alias("order_number"),
        mf.days_between(F.lag("order_purchase_timestamp").over(w),
                        F.col("order_purchase_timestamp")).alias("gap_days"))
    return seq.where(F.col("order_number") >= 2)


def approx_distinct_buyers_monthly(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Exact orders and an HLL++ estimate (1% relative error) of distinct people per month.

    Both dimensions hold a key once, so orders are counted as rows.  Counting them as distinct
    values would keep a sketch of people for every single order.
    """
    return (people_orders(dim_order, dim_customer)
            .groupBy(mf.month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count("order_id").alias("order_count"),
                 F.approx_count_distinct("customer_unique_id", 0.01).cast("double")
                 .alias("buyers_estimate")))


def approx_delivery_time_quantiles(dim_order: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Exact delivered orders and sketched median and 90th percentile of delivery days."""
    delivered = (dim_order.where((F.col("order_status") == DELIVERED)
                                 & F.col("order_purchase_timestamp").isNotNull()
                                 & F.col("order_delivered_customer_date").isNotNull())
                 .select("customer_id", mf.days_between(
                     "order_purchase_timestamp", "order_delivered_customer_date")
                     .alias("days")))
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    return (delivered.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
            .where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
            .select("customer_state", "order_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def approx_top_products(order_lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most sold products by distinct lines, from a bounded-memory sketch."""
    lines = _lines(order_lines, "product_id")
    return frequent_items(lines, "product_id", k).select("product_id", "count_estimate")


def sample_reviews_by_score(order_reviews: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of review lines, the same rate in every score.

    Each line is kept when a hash of (seed, src_line) falls below ``fraction``, so the
    sample does not depend on partitioning or task order.
    """
    lines = (order_reviews.where(F.col("review_score").isNotNull())
             .select("src_line", "review_id", "review_score", "review_comment_message")
             .distinct())
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("src_line")), F.lit(1 << 53)) \
        .cast("double") / F.lit(float(1 << 53))
    return lines.where(u < F.lit(float(fraction)))


def category_delivery_delay(fact_order_item: DataFrame, dim_product: DataFrame,
                            days_late: DataFrame) -> DataFrame:
    """Per purchase month and English category: delivered orders, mean days late and the
    share delivered after the estimate (an order counts once in each of its categories)."""
    order_cats = (fact_order_item.select("order_id", "product_id").distinct()
                  .join(_category(dim_product), "product_id")
                  .where(F.col("category").isNotNull())
                  .select("order_id", "category").distinct())
    late = days_late.where(F.col("purchase_month").isNotNull()).select(
        "order_id", F.col("purchase_month").alias("month"), "days_late")
    return (order_cats.join(late, "order_id")
            .groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.avg("days_late").alias("avg_days_late"),
                 F.avg((F.col("days_late") > 0).cast("double")).alias("late_share")))


def seller_sentiment_trend(order_lines: DataFrame, order_reviews: DataFrame,
                           sentiment: DataFrame) -> DataFrame:
    """Per month of review creation and seller: review lines of orders holding the
    seller's lines, and the share of them scored Negative by the word list."""
    seller_orders = order_lines.select("seller_id", "order_id").distinct()
    reviews = (order_reviews.select("src_line", "order_id", "review_creation_date")
               .distinct()
               .select("src_line", "order_id",
                       mf.month_start(mf.parse_timestamp("review_creation_date"))
                       .alias("month"))
               .where(F.col("month").isNotNull())
               .join(sentiment.select("src_line", "sentiment_label"), "src_line"))
    return (reviews.join(seller_orders, "order_id")
            .groupBy("month", "seller_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg((F.col("sentiment_label") == "Negative").cast("double"))
                 .alias("negative_share")))


def payment_installment_trend(fact_payment: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Per purchase month: payments, mean instalments, and the credit-card share of value."""
    card = F.col("payment_type") == "credit_card"
    return (fact_payment.join(order_months(dim_order), "order_id")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.avg(F.col("payment_installments").cast("double"))
                 .alias("avg_installments"),
                 F.try_divide(F.sum(F.when(card, F.col("payment_value"))).cast("double"),
                              F.sum("payment_value").cast("double")).alias("card_value_share")))
