"""The ten star-schema tables, each built independently from the raw sources.

Every builder is a DataFrame transformation; nothing is collected.  The keyed
dimensions keep the first exported row per key (smallest ``src_line``) through a
``row_number`` filter, which Spark plans as a partial group limit before the shuffle.
Sources may have their ids packed (``functions.packing``); the tables then have them packed too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart import functions as mf
from marketmart.functions.packing import id_text
from marketmart.operators.frames import keep_first, small_lookup
from marketmart.operators.sentiment import score_messages
from marketmart.schemas import ORDER_TIMES

# Decimal precision used to average coordinates exactly before rounding ties to even.
COORD = "decimal(30,15)"


def dim_customer(buyers: DataFrame) -> DataFrame:
    """One row per customer_id from its first exported row; integer zip prefix."""
    return keep_first(buyers, ["customer_id"]).select(
        "customer_id", "customer_unique_id",
        mf.zip_prefix("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state")


def dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per seller_id from its first exported row; integer zip prefix."""
    return keep_first(sellers, ["seller_id"]).select(
        "seller_id", mf.zip_prefix("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        "seller_city", "seller_state")


def dim_product(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """One row per product with its English category and whole-number measures.

    The category lookup is a fixed, small table; it is broadcast after a size check.
    Codes match exactly; a null or untranslated code gives a null English name.
    """
    lookup = small_lookup(category_translation.select(
        "product_category_name", "product_category_name_english"))
    first = keep_first(products, ["product_id"])
    return first.join(lookup, "product_category_name", "left").select(
        "product_id", "product_category_name_english",
        *[mf.whole_number(c).alias(c) for c in
          ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]])


def _purchase_times(shop_orders: DataFrame) -> DataFrame:
    return (shop_orders.select(mf.parse_timestamp("order_purchase_timestamp").alias("ts"))
            .where(F.col("ts").isNotNull()))


def dim_date(shop_orders: DataFrame) -> DataFrame:
    """One row per calendar day with at least one parseable purchase time."""
    days = _purchase_times(shop_orders).select(F.to_date("ts").alias("full_date")).distinct()
    d = F.col("full_date")
    return days.select(
        mf.date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        mf.month_name(d).alias("month_name"), mf.weekday(d).alias("day_of_week"),
        mf.day_name(d).alias("day_name"),
        (mf.weekday(d) >= 5).alias("is_weekend"))


def dim_time(shop_orders: DataFrame) -> DataFrame:
    """One row per clock second at which some order was purchased."""
    clock = _purchase_times(shop_orders).select(
        F.hour("ts").alias("hour"), F.minute("ts").alias("minute"),
        F.second("ts").alias("second")).distinct()
    h, m, s = F.col("hour"), F.col("minute"), F.col("second")
    return clock.select(
        (h * 10000 + m * 100 + s).cast("bigint").alias("time_key"),
        F.format_string("%02d:%02d:%02d", h, m, s).alias("full_time"),
        h, m, s, mf.time_of_day(h).alias("time_of_day"))


def _first_non_null(c: str) -> F.Column:
    # min_by ignores rows whose ordering value is null, so nulling the line number of
    # rows without a value picks the first row that has one.
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("src_line")))


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per integer zip prefix: mean coordinates, first non-null city and state.

    Means are exact decimal averages over all rows (copies included), rounded to six
    places with ties to even.  The aggregation is partial before the shuffle, so a
    prefix holding a large share of the samples does not gather in one task.
    """
    zipped = geolocation.withColumn(
        "zip_code_prefix", mf.zip_prefix("geolocation_zip_code_prefix")) \
        .where(F.col("zip_code_prefix").isNotNull())
    return zipped.groupBy("zip_code_prefix").agg(
        F.bround(F.avg(F.col("geolocation_lat").cast(COORD)), 6).cast("double")
        .alias("geolocation_lat"),
        F.bround(F.avg(F.col("geolocation_lng").cast(COORD)), 6).cast("double")
        .alias("geolocation_lng"),
        _first_non_null("geolocation_city").alias("geolocation_city"),
        _first_non_null("geolocation_state").alias("geolocation_state"))


def dim_order(shop_orders: DataFrame) -> DataFrame:
    """One row per order from its first exported row; the five times parsed."""
    parsed = shop_orders.select("order_id", "customer_id", "order_status", "src_line",
                                *[mf.parse_timestamp(c).alias(c) for c in ORDER_TIMES])
    return keep_first(parsed, ["order_id"]).drop("src_line")


def review_sentiment(order_reviews: DataFrame, review_lexicon: DataFrame) -> DataFrame:
    """Sentiment of each review export line: src_line, review_id, label, score."""
    return score_messages(order_reviews, review_lexicon, ["src_line", "review_id"],
                          "review_comment_message")


def dim_review(order_reviews: DataFrame, order_lines: DataFrame,
               review_lexicon: DataFrame) -> DataFrame:
    """Every review row once per distinct product of its order (null if none).

    Sentiment is scored once per export line, before the fan-out to products.
    """
    scored = score_messages(order_reviews, review_lexicon, ["src_line"],
                            "review_comment_message")
    # Partitioned by order once: the distinct pairs and the join both use that layout.
    products = order_lines.select("order_id", "product_id").repartition("order_id").distinct()
    return (order_reviews.join(scored, "src_line", "left")
            .join(products, "order_id", "left")
            .select("review_id", "order_id", "product_id", "review_score",
                    "review_comment_title", "review_comment_message",
                    "sentiment_label", "sentiment_score",
                    mf.parse_timestamp("review_creation_date").alias("review_creation_date"),
                    mf.parse_timestamp("review_answer_timestamp")
                    .alias("review_answer_timestamp")))


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Per order: sum of parseable payment values, 0 when every value is unparseable."""
    return order_payments.groupBy("order_id").agg(
        F.coalesce(F.sum(mf.plain_decimal("payment_value")), F.lit(0))
        .cast("decimal(18,2)").alias("total_order_value"))


def fact_order_item(order_lines: DataFrame, shop_orders: DataFrame,
                    order_payments: DataFrame) -> DataFrame:
    """Each order line paired with each export row of its order, keys and payment total.

    Lines, order rows and the payment aggregate all shuffle on order_id once and are
    joined on that shared partitioning.
    """
    orders = shop_orders.select(
        "order_id", "customer_id",
        mf.parse_timestamp("order_purchase_timestamp").alias("_ts"))
    totals = order_payment_totals(order_payments)
    joined = order_lines.join(orders, "order_id", "left").join(totals, "order_id", "left")
    return joined.select(
        F.concat(id_text(joined, "order_id"), F.lit("_"), F.col("order_item_id").cast("string"))
        .alias("order_item_id"),
        "order_id", "customer_id", "product_id", "seller_id",
        mf.date_key("_ts").alias("date_key"), mf.time_key("_ts").alias("order_time_key"),
        mf.money("price").alias("price"), mf.money("freight_value").alias("freight_value"),
        "total_order_value",
        mf.parse_timestamp("shipping_limit_date").alias("shipping_limit_date"))


def fact_payment(order_payments: DataFrame) -> DataFrame:
    """Every payment row with a composite id and a decimal value."""
    return order_payments.select(
        F.concat(id_text(order_payments, "order_id"), F.lit("_"), F.col("payment_sequential").cast("string"))
        .alias("payment_id"),
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        mf.plain_decimal("payment_value").alias("payment_value"))


class Star:
    """The star tables over one set of sources, each built on first use and shared."""

    def __init__(self, sources: Mapping[str, DataFrame]):
        self.sources = sources
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def dim_customer(self):
        return self._get("dim_customer", lambda: dim_customer(self.sources["buyers"]))

    @property
    def dim_seller(self):
        return self._get("dim_seller", lambda: dim_seller(self.sources["sellers"]))

    @property
    def dim_product(self):
        return self._get("dim_product", lambda: dim_product(
            self.sources["products"], self.sources["category_translation"]))

    @property
    def dim_date(self):
        return self._get("dim_date", lambda: dim_date(self.sources["shop_orders"]))

    @property
    def dim_time(self):
        return self._get("dim_time", lambda: dim_time(self.sources["shop_orders"]))

    @property
    def dim_geolocation(self):
        return self._get("dim_geolocation",
                         lambda: dim_geolocation(self.sources["geolocation"]))

    @property
    def dim_order(self):
        return self._get("dim_order", lambda: dim_order(self.sources["shop_orders"]))

    @property
    def dim_review(self):
        return self._get("dim_review", lambda: dim_review(
            self.sources["order_reviews"], self.sources["order_lines"],
            self.sources["review_lexicon"]))

    @property
    def fact_order_item(self):
        return self._get("fact_order_item", lambda: fact_order_item(
            self.sources["order_lines"], self.sources["shop_orders"],
            self.sources["order_payments"]))

    @property
    def fact_payment(self):
        return self._get("fact_payment", lambda: fact_payment(self.sources["order_payments"]))
