"""Job entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<table>.parquet`` or ``<table>.csv``.  Jobs that
write (files, catalog tables, stream state) take their target as an optional keyword and
otherwise use a fresh folder under the session's warehouse or checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators.components import connected_components
from marketmart.operators.frames import keep_last, write_and_read
from marketmart.plans import (analytics, baskets, documents, histories, incremental, kpis, merges, models, pipeline,
                              places, quality, star)
from marketmart.session import job_folder
from marketmart.sources import sinks
from marketmart.sources import raw


def _star(spark: SparkSession, source_dir: str) -> star.Star:
    return star.Star(raw.Sources(spark, source_dir))


def _stored(dimension: DataFrame, *columns: str) -> DataFrame:
    """Columns of a dimension, written once.  Adaptive execution can split a join with it where
    one key holds many rows; a dimension still to be deduplicated would rule that out."""
    return write_and_read(dimension.select(*columns), "dimension")


# Sources and first-look reports

def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the nine warehouse inputs by logical name; fails if one is missing."""
    return raw.extract_sources(spark, source_dir)


def load_source_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables loaded from every .parquet entry of the folder, with row and column counts."""
    return raw.loaded_tables_report(spark, source_dir)


def preview_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows in export order of each table with line numbers."""
    return raw.preview_tables(spark, source_dir)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct export lines of each of the ten raw tables."""
    return raw.table_row_counts(spark, source_dir)


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected against found column types of the ten raw tables."""
    return raw.schema_report(spark, source_dir)


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct values, range and most frequent value of every raw column."""
    return quality.profile_columns(raw.Sources(spark, source_dir))


# Star tables

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: first exported row per customer id."""
    return _star(spark, source_dir).dim_customer


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension: first exported row per seller id."""
    return _star(spark, source_dir).dim_seller


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with English category and whole-number measures."""
    return _star(spark, source_dir).dim_product


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension over the days with purchases."""
    return _star(spark, source_dir).dim_date


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-of-day dimension over the purchase seconds."""
    return _star(spark, source_dir).dim_time


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip-prefix dimension: mean coordinates, first city and state."""
    return _star(spark, source_dir).dim_geolocation


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dimension: first exported row per order, times parsed."""
    return _star(spark, source_dir).dim_order


def dim_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows repeated per distinct product of the order, with sentiment."""
    return _star(spark, source_dir).dim_review


def fact_order_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact with buyer, date and time keys and payment total."""
    return _star(spark, source_dir).fact_order_item


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact with composite id and decimal value."""
    return _star(spark, source_dir).fact_payment


def score_review_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-list sentiment label and score per review export line."""
    s = raw.Sources(spark, source_dir)
    return star.review_sentiment(s["order_reviews"], s["review_lexicon"])


# Indicators

def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue per purchase month, first and last month left out."""
    st = _star(spark, source_dir)
    return kpis.monthly_revenue(st.fact_order_item, st.dim_order)


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per purchase month, edges left out."""
    return kpis.monthly_order_volume(_star(spark, source_dir).dim_order)


def monthly_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids per month of their first purchase, edges left out."""
    return kpis.monthly_new_customers(_star(spark, source_dir).dim_order)


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten English categories with the highest item revenue."""
    st = _star(spark, source_dir)
    return kpis.top_categories_by_revenue(st.fact_order_item, st.dim_product)


def top_states_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen customer states with the most orders."""
    st = _star(spark, source_dir)
    return kpis.top_states_by_orders(st.dim_order, st.dim_customer)


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment value and share per payment method."""
    return kpis.payment_mix(_star(spark, source_dir).fact_payment)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per lateness bucket, all buckets present."""
    return kpis.delivery_performance(_star(spark, source_dir).dim_order)


def monthly_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days late per purchase month, edges left out."""
    return kpis.monthly_delivery_delay(_star(spark, source_dir).dim_order)


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows per score."""
    return kpis.review_score_distribution(_star(spark, source_dir).dim_review)


def low_review_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of scored review rows scored one or two."""
    return kpis.low_review_share(_star(spark, source_dir).dim_review)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with one order against people with two or more."""
    st = _star(spark, source_dir)
    return kpis.customer_retention(st.dim_order, st.dim_customer)


def sentiment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows and share per sentiment label."""
    return kpis.sentiment_breakdown(_star(spark, source_dir).dim_review)


def low_rated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories with enough reviews and the highest share of low scores."""
    st = _star(spark, source_dir)
    return kpis.low_rated_categories(st.dim_review, st.dim_product)


def order_days_late(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days late and lateness bucket per delivered order."""
    return kpis.order_days_late(_star(spark, source_dir).dim_order)


# Quality reports

def source_value_quarantine(spark: SparkSession, source_dir: str,
                            path: str | None = None) -> DataFrame:
    """Raw values the build turns into null, per line and column, written to a quarantine table."""
    return quality.write_quarantine(spark, raw.Sources(spark, source_dir),
                                    path or job_folder(spark, "quarantine", fresh=True))


def reference_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that point to no row, per relation."""
    return quality.reference_integrity_report(raw.Sources(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting natural keys per raw table."""
    return quality.duplicate_key_report(raw.Sources(spark, source_dir))


def star_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate dimension keys and dangling fact keys of the star."""
    return quality.star_key_checks(_star(spark, source_dir))


# Analyses

def monthly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and orders per purchase month and customer state."""
    st = _star(spark, source_dir)
    return analytics.monthly_revenue_by_state(st.fact_order_item, st.dim_customer)


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and lines per purchase month and category."""
    st = _star(spark, source_dir)
    return analytics.monthly_revenue_by_category(st.fact_order_item, st.dim_product)


def category_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share and rank of its month's item revenue."""
    st = _star(spark, source_dir)
    return analytics.category_share_trend(st.fact_order_item, st.dim_product)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, lines, revenue, freight, review score, late share."""
    st = _star(spark, source_dir)
    return analytics.seller_scorecard(st.fact_order_item, st.dim_seller,
                                      st.sources["order_reviews"],
                                      kpis.order_days_late(st.dim_order))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty sellers with the highest item revenue."""
    st = _star(spark, source_dir)
    return analytics.top_sellers_by_revenue(st.fact_order_item, st.dim_seller)


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of delivered orders per customer state."""
    st = _star(spark, source_dir)
    return analytics.delivery_performance_by_state(kpis.order_days_late(st.dim_order),
                                                   st.dim_order, st.dim_customer)


def delivery_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle distance per order and seller between zip centroids."""
    st = _star(spark, source_dir)
    sellers = _stored(st.dim_seller, "seller_id", "seller_zip_code_prefix")
    return analytics.delivery_distance(st.fact_order_item, st.dim_customer, sellers,
                                       st.dim_geolocation)


def average_order_value_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue with freight and mean order value per month."""
    st = _star(spark, source_dir)
    return analytics.average_order_value_monthly(st.sources["order_lines"], st.dim_order)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of distinct items."""
    return analytics.basket_size_distribution(raw.Sources(spark, source_dir)["order_lines"])


def installments_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and value per method and instalment count."""
    return analytics.installments_by_payment_type(_star(spark, source_dir).fact_payment)


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per English category."""
    st = _star(spark, source_dir)
    return analytics.freight_ratio_by_category(st.sources["order_lines"], st.dim_product)


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review score and low-score share per lateness bucket."""
    st = _star(spark, source_dir)
    return analytics.review_score_by_delay(st.sources["order_reviews"],
                                           kpis.order_days_late(st.dim_order))


def sentiment_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment label mix per English category."""
    st = _star(spark, source_dir)
    return analytics.sentiment_by_category(st.dim_review, st.dim_product)


def repeat_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """People and repeat buyers per customer state."""
    st = _star(spark, source_dir)
    return analytics.repeat_customers_by_state(st.dim_order, st.dim_customer)


def cohort_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase cohort ordering in later months."""
    st = _star(spark, source_dir)
    return analytics.cohort_retention_monthly(st.dim_order, st.dim_customer)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person, scored 1-5 by rank."""
    st = _star(spark, source_dir)
    return analytics.rfm_segments(st.dim_order, st.dim_customer, st.fact_payment)


def orders_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per weekday and purchase hour."""
    return analytics.orders_by_weekday_hour(_star(spark, source_dir).dim_order)


def revenue_by_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and item revenue per part of the day."""
    st = _star(spark, source_dir)
    return analytics.revenue_by_time_of_day(st.fact_order_item, st.dim_time)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from prices plus freight."""
    s = raw.Sources(spark, source_dir)
    return analytics.payment_reconciliation(s["order_lines"], s["order_payments"])


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean hours to answer per creation month."""
    return analytics.review_response_time(raw.Sources(spark, source_dir)["order_reviews"])


def product_rank_in_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten products by revenue within each category, with rank."""
    st = _star(spark, source_dir)
    return analytics.product_rank_in_category(st.fact_order_item, st.dim_product)


def revenue_growth_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly item revenue, previous month and growth in percent."""
    st = _star(spark, source_dir)
    return analytics.revenue_growth_mom(st.fact_order_item, st.dim_order)


def state_to_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and revenue from seller state to customer state."""
    st = _star(spark, source_dir)
    sellers = _stored(st.dim_seller, "seller_id", "seller_state")
    return analytics.state_to_state_flows(st.fact_order_item, sellers, st.dim_customer)


def order_status_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and status, with month share."""
    return analytics.order_status_mix_monthly(_star(spark, source_dir).dim_order)


def fulfillment_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours per fulfilment stage per purchase month."""
    return analytics.fulfillment_stage_times(_star(spark, source_dir).dim_order)


def late_delivery_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with enough delivered orders and the most late ones."""
    st = _star(spark, source_dir)
    return analytics.late_delivery_by_seller(st.sources["order_lines"],
                                             kpis.order_days_late(st.dim_order))


def review_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean score per message word, for the word list."""
    return analytics.review_word_scores(raw.Sources(spark, source_dir)["order_reviews"])


def product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product families linked by shared orders."""
    lines = raw.Sources(spark, source_dir)["order_lines"]
    return connected_components(lines, "product_id", "order_id")


def active_sellers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and first-time sellers and revenue per seller per month."""
    return analytics.active_sellers_monthly(_star(spark, source_dir).fact_order_item)


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since the same person's previous order."""
    st = _star(spark, source_dir)
    return analytics.repeat_purchase_gaps(st.dim_order, st.dim_customer)


def approx_distinct_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and an HLL estimate of distinct buyers per month."""
    st = _star(spark, source_dir)
    return analytics.approx_distinct_buyers_monthly(st.dim_order, st.dim_customer)


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of delivery days per state."""
    st = _star(spark, source_dir)
    return analytics.approx_delivery_time_quantiles(st.dim_order, st.dim_customer)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most sold products from a frequent-items sketch."""
    return analytics.approx_top_products(raw.Sources(spark, source_dir)["order_lines"])


def sample_reviews_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent sample of review lines."""
    return analytics.sample_reviews_by_score(raw.Sources(spark, source_dir)["order_reviews"])


# Whole jobs and sinks

STAR_DATABASE = "marketmart_star"


def _csv_folder(spark: SparkSession, csv_dir: str | None) -> str:
    """The folder given, or a new one under the shared checkpoint folder."""
    return csv_dir or job_folder(spark, "star_csv", fresh=True)


def build_star_schema(spark: SparkSession, source_dir: str, csv_dir: str | None = None,
                      database: str = STAR_DATABASE) -> DataFrame:
    """Build, publish and save the ten star tables; row counts per table."""
    return pipeline.build_star_schema(spark, source_dir, _csv_folder(spark, csv_dir), database)


def build_star_from_exports(spark: SparkSession, export_dir: str, csv_dir: str | None = None,
                            database: str = STAR_DATABASE) -> DataFrame:
    """Build, publish and save the ten star tables from CSV exports; counts per star column."""
    return pipeline.build_star_from_exports(spark, export_dir, _csv_folder(spark, csv_dir), database)


def write_star_csv(spark: SparkSession, source_dir: str,
                   csv_dir: str | None = None) -> DataFrame:
    """Save the ten star tables as header CSV; rows read back per table."""
    return sinks.write_star_csv(spark, pipeline.star_tables(spark, source_dir),
                                _csv_folder(spark, csv_dir))


def publish_star_tables(spark: SparkSession, source_dir: str,
                        database: str = STAR_DATABASE) -> DataFrame:
    """Replace the ten star tables in a catalog database; row counts."""
    return sinks.publish_tables(spark, pipeline.star_tables(spark, source_dir), database)


def load_star(spark: SparkSession, source_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Reload the report tables saved as CSV (saving them first when no folder is given)."""
    if csv_dir is None:
        csv_dir = _csv_folder(spark, None)
        write_star_csv(spark, source_dir, csv_dir)
    return sinks.loaded_star_counts(sinks.load_star(spark, csv_dir))


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every investor indicator as (kpi, label, measure, value) rows."""
    return pipeline.kpi_report_job(spark, source_dir)


# Current-state tables

def merge_order_updates(spark: SparkSession, source_dir: str,
                        target: str | None = None) -> DataFrame:
    """Apply all order export lines to the order table at ``target`` (new if not given)."""
    target = target or job_folder(spark, "order_state", fresh=True)
    return merges.merge_order_updates(spark, raw.Sources(spark, source_dir)["shop_orders"],
                                      target)


def merge_customer_updates(spark: SparkSession, source_dir: str,
                           target: str | None = None) -> DataFrame:
    """Apply all customer export lines to the customer table at ``target``."""
    target = target or job_folder(spark, "customer_state", fresh=True)
    return merges.merge_customer_updates(spark, raw.Sources(spark, source_dir)["buyers"],
                                         target)


# Models

def review_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted review scores from a TF-IDF logistic regression."""
    return models.review_score_model(raw.Sources(spark, source_dir)["order_reviews"])


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each delivered order arrives late, from purchase-time data."""
    st = _star(spark, source_dir)
    sellers = _stored(st.dim_seller, "seller_id", "seller_state", "seller_zip_code_prefix")
    products = _stored(st.dim_product, "product_id", "product_weight_g")
    features = models.late_delivery_features(st.dim_order, st.fact_order_item, st.dim_customer,
                                             sellers, st.dim_geolocation, products)
    return models.late_delivery_model(features)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten new products per repeat buyer from implicit ALS."""
    st = _star(spark, source_dir)
    return models.product_recommendations(st.fact_order_item, st.dim_order, st.dim_customer)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear-trend forecast of orders and revenue per category."""
    st = _star(spark, source_dir)
    products = _stored(st.dim_product, "product_id", "product_category_name_english")
    history = models.category_monthly_demand(st.fact_order_item, st.dim_order, products)
    return models.linear_trend_forecast(history)


def zip_delivery_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means delivery regions of customer zip centroids."""
    st = _star(spark, source_dir)
    return models.zip_delivery_clusters(st.dim_customer, st.dim_geolocation)


def refresh_star_incremental(spark: SparkSession, source_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Merge the folder, as a batch of its name, into the star state at ``state_dir``."""
    state_dir = state_dir or job_folder(spark, "star_refresh", fresh=True)
    sources = raw.Sources(spark, source_dir)
    return incremental.StarRefresh(spark, state_dir).run({t: sources[t] for t in sources}, source_dir)


# Further analyses

def category_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, days late and late share per month and category."""
    st = _star(spark, source_dir)
    products = _stored(st.dim_product, "product_id", "product_category_name_english")
    return analytics.category_delivery_delay(st.fact_order_item, products,
                                             kpis.order_days_late(st.dim_order))


def seller_sentiment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review lines and negative share per review month and seller."""
    s = raw.Sources(spark, source_dir)
    return analytics.seller_sentiment_trend(
        s["order_lines"], s["order_reviews"],
        star.review_sentiment(s["order_reviews"], s["review_lexicon"]))


def payment_installment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, mean instalments and card share per purchase month."""
    st = _star(spark, source_dir)
    return analytics.payment_installment_trend(st.fact_payment, st.dim_order)


def product_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in two or more orders, with support, confidence and lift."""
    return baskets.product_association_rules(raw.Sources(spark, source_dir)["order_lines"])


def seller_response_to_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low reviews per seller and the days until the seller's next delivered order."""
    s = raw.Sources(spark, source_dir)
    return histories.seller_response_to_reviews(s["order_reviews"], s["order_lines"], _star(spark, source_dir).dim_order)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each person lived, in periods by the zip prefix of their orders."""
    st = _star(spark, source_dir)
    return histories.customer_address_history(st.dim_order, st.dim_customer)


def daily_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue stands out from the 28 days before."""
    return histories.daily_sales_anomalies(_star(spark, source_dir).fact_order_item)


def city_spelling_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a city with the standard name of that city."""
    s = raw.Sources(spark, source_dir)
    return places.city_spelling_map(s["buyers"], s["sellers"], s["geolocation"])


def export_order_documents(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """One nested JSON document per order, written to ``folder`` (new if not given)."""
    s = raw.Sources(spark, source_dir)
    products = _stored(_star(spark, source_dir).dim_product, "product_id", "product_category_name_english")
    found = documents.order_documents(
        keep_last(merges.order_versions(s["shop_orders"]), ["order_id"]),
        keep_last(merges.customer_versions(s["buyers"]), ["customer_id"]),
        s["order_lines"], products, s["order_payments"], s["order_reviews"])
    return documents.write_documents(found, folder or job_folder(spark, "order_documents", fresh=True))


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the seller handed a late order over after the shipping limit."""
    st = _star(spark, source_dir)
    return histories.late_delivery_causes(kpis.order_days_late(st.dim_order), st.dim_order, st.sources["order_lines"])


def order_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting for approval, for the carrier or on their way, at the end of each day."""
    lines = merges.order_versions(raw.Sources(spark, source_dir)["shop_orders"])
    return histories.order_backlog_daily(keep_last(lines, ["order_id"]))


def repeat_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyers who have ordered again, by days since their first order."""
    st = _star(spark, source_dir)
    return histories.repeat_purchase_curve(analytics.people_orders(st.dim_order, st.dim_customer))


def seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the seller's deliveries and reviews as known at the purchase."""
    st = _star(spark, source_dir)
    return histories.seller_record_at_purchase(st.sources["order_lines"], st.dim_order, kpis.order_days_late(st.dim_order),
                                               st.sources["order_reviews"])


def nearest_seller_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest seller of every category for each customer area."""
    st = _star(spark, source_dir)
    return places.nearest_seller_by_category(st.dim_customer, st.dim_seller, st.dim_geolocation, st.sources["order_lines"],
                                             _stored(st.dim_product, "product_id", "product_category_name_english"))


def complaint_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the messages of low reviews complain about, with counts."""
    return models.complaint_topics(raw.Sources(spark, source_dir)["order_reviews"])
