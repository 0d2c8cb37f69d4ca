"""Documented source columns and the star-schema output columns.

Source tables are exports: every value is text except line numbers, a few integer ids
and the measures stored as double.  Columns are always selected by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Documented columns of each raw source table, in export order, with their types.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "shop_orders": [
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("order_purchase_timestamp", "string"), ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"), ("src_line", "bigint"),
    ],
    "buyers": [
        ("customer_id", "string"), ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"), ("customer_city", "string"),
        ("customer_state", "string"), ("src_line", "bigint"),
    ],
    "sellers": [
        ("seller_id", "string"), ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"), ("seller_state", "string"), ("src_line", "bigint"),
    ],
    "products": [
        ("product_id", "string"), ("product_category_name", "string"),
        ("product_name_length", "double"), ("product_description_length", "double"),
        ("product_photos_qty", "double"), ("product_weight_g", "double"),
        ("product_length_cm", "double"), ("product_height_cm", "double"),
        ("product_width_cm", "double"), ("src_line", "bigint"),
    ],
    "category_translation": [
        ("product_category_name", "string"), ("product_category_name_english", "string"),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", "string"), ("geolocation_lat", "double"),
        ("geolocation_lng", "double"), ("geolocation_city", "string"),
        ("geolocation_state", "string"), ("src_line", "bigint"),
    ],
    "order_lines": [
        ("order_id", "string"), ("order_item_id", "bigint"), ("product_id", "string"),
        ("seller_id", "string"), ("shipping_limit_date", "string"), ("price", "double"),
        ("freight_value", "double"), ("src_line", "bigint"),
    ],
    "order_payments": [
        ("order_id", "string"), ("payment_sequential", "bigint"), ("payment_type", "string"),
        ("payment_installments", "bigint"), ("payment_value", "string"),
        ("src_line", "bigint"),
    ],
    "order_reviews": [
        ("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", "string"), ("review_answer_timestamp", "string"),
        ("src_line", "bigint"),
    ],
    "review_lexicon": [
        ("term", "string"), ("polarity", "double"), ("multiplier", "double"),
    ],
}

# The nine warehouse inputs under their logical names, and the table holding each.
LOGICAL_SOURCES: dict[str, str] = {
    "customers": "buyers",
    "geolocation": "geolocation",
    "order_items": "order_lines",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "orders": "shop_orders",
    "products": "products",
    "sellers": "sellers",
    "category_translation": "category_translation",
}

# Tables that carry the export line number.
LINE_TABLES = ["shop_orders", "buyers", "sellers", "products", "geolocation",
               "order_lines", "order_payments", "order_reviews"]

# The five order lifecycle times.
ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"]

# Star tables in publishing order, with their output columns.
STAR_COLUMNS: dict[str, str] = {
    "dim_customer": "customer_id string, customer_unique_id string, "
                    "customer_zip_code_prefix bigint, customer_city string, "
                    "customer_state string",
    "dim_seller": "seller_id string, seller_zip_code_prefix bigint, seller_city string, "
                  "seller_state string",
    "dim_product": "product_id string, product_category_name_english string, "
                   "product_weight_g bigint, product_length_cm bigint, "
                   "product_height_cm bigint, product_width_cm bigint",
    "dim_date": "date_key bigint, full_date date, year int, quarter int, month int, "
                "month_name string, day_of_week int, day_name string, is_weekend boolean",
    "dim_time": "time_key bigint, full_time string, hour int, minute int, second int, "
                "time_of_day string",
    "dim_geolocation": "zip_code_prefix bigint, geolocation_lat double, "
                       "geolocation_lng double, geolocation_city string, "
                       "geolocation_state string",
    "dim_order": "order_id string, customer_id string, order_status string, "
                 "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                 "order_delivered_carrier_date timestamp_ntz, "
                 "order_delivered_customer_date timestamp_ntz, "
                 "order_estimated_delivery_date timestamp_ntz",
    "dim_review": "review_id string, order_id string, product_id string, "
                  "review_score bigint, review_comment_title string, "
                  "review_comment_message string, sentiment_label string, "
                  "sentiment_score double, review_creation_date timestamp_ntz, "
                  "review_answer_timestamp timestamp_ntz",
    "fact_order_item": "order_item_id string, order_id string, customer_id string, "
                       "product_id string, seller_id string, date_key bigint, "
                       "order_time_key bigint, price decimal(18,2), "
                       "freight_value decimal(18,2), total_order_value decimal(18,2), "
                       "shipping_limit_date timestamp_ntz",
    "fact_payment": "payment_id string, order_id string, payment_sequential bigint, "
                    "payment_type string, payment_installments bigint, "
                    "payment_value decimal(18,2)",
}

STAR_TABLES = list(STAR_COLUMNS)


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2), "decimal(28,2)": T.DecimalType(28, 2),
}


def struct(columns: str | list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from "name type, ..." text or (name, type) pairs.

    Only the simple types used by this package are known; no Spark session is needed.
    """
    if isinstance(columns, str):
        pairs = []
        for part in columns.replace("decimal(18, 2)", "decimal(18,2)").split(", "):
            name, kind = part.strip().split(" ", 1)
            pairs.append((name, kind.strip()))
        columns = pairs
    return T.StructType([T.StructField(n, _TYPES[k], True) for n, k in columns])


def source_schema(table: str) -> T.StructType:
    """Declared schema of a raw source table."""
    return struct(SOURCE_COLUMNS[table])


def star_schema(table: str) -> T.StructType:
    """Declared schema of a star table."""
    return struct(STAR_COLUMNS[table])
