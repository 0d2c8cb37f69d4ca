"""Orders as nested documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart import functions as mf

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def _entries(lines: DataFrame, name: str, *fields: str | Column) -> DataFrame:
    """Per order, the fields of its export lines in export order, each line once."""
    entry = F.struct("src_line", F.struct(*fields).alias("entry"))
    return (lines.dropDuplicates(["src_line"]).groupBy("order_id")
            .agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x.entry).alias(name)))


def order_documents(orders: DataFrame, customers: DataFrame, order_lines: DataFrame, dim_product: DataFrame,
                    order_payments: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """One document per order with its buyer and its items, payments and reviews.

    ``orders`` and ``customers`` are current-state tables.  Lists without entries are empty.  The
    three lists are built and joined by order, on one partitioning.
    """
    category = F.col("product_category_name_english").alias("category")
    lines = order_lines.join(dim_product.select("product_id", category), "product_id", "left")
    lists = {
        "items": _entries(lines, "items", "order_item_id", "product_id", "category", "seller_id", "price", "freight_value"),
        "payments": _entries(order_payments, "payments", "payment_sequential", "payment_type", "payment_installments",
                             mf.plain_decimal("payment_value").alias("payment_value")),
        "reviews": _entries(order_reviews, "reviews", "review_id", "review_score", "review_comment_title",
                            "review_comment_message"),
    }
    out = (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
           .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left"))
    for name, entries in lists.items():
        out = out.join(entries, "order_id", "left").withColumn(name, F.coalesce(name, F.array().cast(entries.schema[name].dataType)))
    return out.select("order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp", *lists)


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write one JSON document per line under ``folder`` and return them as read back."""
    documents.write.options(**JSON_OPTIONS).json(folder)
    return documents.sparkSession.read.options(**JSON_OPTIONS, mode="FAILFAST").schema(documents.schema).json(folder)
