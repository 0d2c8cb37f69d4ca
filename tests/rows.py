"""Build small made-up source tables from dicts for tests; missing columns are null."""

from __future__ import annotations

from marketmart.schemas import SOURCE_COLUMNS, source_schema


def table(spark, name: str, rows: list[dict]):
    cols = [c for c, _ in SOURCE_COLUMNS[name]]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, source_schema(name))


def orders(spark, rows):
    defaults = {"customer_id": "c", "order_status": "delivered"}
    return table(spark, "shop_orders", [{**defaults, **r} for r in rows])
