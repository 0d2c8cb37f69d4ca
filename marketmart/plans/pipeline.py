"""Whole jobs: the warehouse build and the investor report.

The warehouse build checks the source schemas, builds the ten star tables independently
from the sources, publishes each to the catalog and writes each as CSV.  Every write
replaces the earlier output, so a rerun after a stop yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions.packing import pack_columns, unpack_columns
from marketmart.operators.frames import write_and_read
from marketmart.plans import kpis, quality
from marketmart.plans.star import Star
from marketmart.schemas import STAR_TABLES
from marketmart.sources import raw, sinks


def build_star_schema(spark: SparkSession, source_dir: str, csv_dir: str,
                      database: str) -> DataFrame:
    """Build, publish and save the star schema; return (table_name, row_count).

    Each table is computed once, into the catalog; the CSV copy is written from the
    published table.  A publishing error raises and stops the run.
    """
    raw.require_valid_sources(spark, source_dir)
    star = Star({t: pack_columns(rows) for t, rows in raw.Sources(spark, source_dir).items()})
    counts = sinks.publish_tables(spark, {t: unpack_columns(star.table(t)) for t in STAR_TABLES}, database)
    published = {t: spark.table(f"`{database}`.`{t}`") for t in STAR_TABLES}
    for t in STAR_TABLES:
        sinks.write_csv(published[t], f"{csv_dir.rstrip('/')}/{t}")
    return counts


def build_star_from_exports(spark: SparkSession, export_dir: str, csv_dir: str, database: str) -> DataFrame:
    """The same build from CSV exports, ``<table>.csv`` each, which have no line numbers.

    Returns rows, values and distinct values of every star column, which show at a glance when
    missing-value text or broken quoting shifted a column.
    """
    build_star_schema(spark, export_dir, csv_dir, database)
    return quality.profile_columns({t: spark.table(f"`{database}`.`{t}`") for t in STAR_TABLES}).select(
        "table_name", "column_name", "row_count", (F.col("row_count") - F.col("null_count")).alias("value_count"),
        "distinct_count")


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    star = Star(raw.Sources(spark, source_dir))
    return {t: star.table(t) for t in STAR_TABLES}


# Each indicator: its result, the label column and the numeric columns.
def _indicator_results(t: dict[str, DataFrame]) -> list[tuple[str, DataFrame, F.Column,
                                                              list[str]]]:
    def month(c: str = "month") -> F.Column:
        return F.date_format(c, "yyyy-MM-dd")

    fo, do, dc, dp, dr, fp = (t["fact_order_item"], t["dim_order"], t["dim_customer"],
                              t["dim_product"], t["dim_review"], t["fact_payment"])
    return [
        ("monthly_revenue", kpis.monthly_revenue(fo, do), month(), ["revenue"]),
        ("monthly_order_volume", kpis.monthly_order_volume(do), month(), ["order_count"]),
        ("monthly_new_customers", kpis.monthly_new_customers(do), month(),
         ["new_customers"]),
        ("top_categories_by_revenue", kpis.top_categories_by_revenue(fo, dp),
         F.col("category"), ["revenue"]),
        ("top_states_by_orders", kpis.top_states_by_orders(do, dc),
         F.col("customer_state"), ["order_count"]),
        ("payment_mix", kpis.payment_mix(fp), F.col("payment_type"),
         ["payment_value", "pct"]),
        ("delivery_performance", kpis.delivery_performance(do), F.col("delivery_status"),
         ["order_count", "pct"]),
        ("monthly_delivery_delay", kpis.monthly_delivery_delay(do), month(),
         ["avg_days_late", "is_late"]),
        ("review_score_distribution", kpis.review_score_distribution(dr),
         F.col("review_score").cast("string"), ["review_count"]),
        ("low_review_share", kpis.low_review_share(dr), F.lit(""), ["pct_low"]),
        ("customer_retention", kpis.customer_retention(do, dc), F.col("segment"),
         ["customers", "pct"]),
        ("sentiment_breakdown", kpis.sentiment_breakdown(dr), F.col("sentiment_label"),
         ["review_count", "pct"]),
        ("low_rated_categories", kpis.low_rated_categories(dr, dp), F.col("category"),
         ["total_reviews", "low_reviews", "pct_low"]),
    ]


def kpi_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every indicator as rows of (kpi, label, measure, value)."""
    parts = []
    for name, df, label, measures in _indicator_results(tables):
        wide = df.select(F.lit(name).alias("kpi"), label.alias("label"),
                         *[F.col(m).cast("double").alias(m) for m in measures])
        parts.append(wide.unpivot(["kpi", "label"], measures, "measure", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The investor report over star tables built once and kept for all indicators.

    The six star tables the indicators read are built once and written as Parquet under
    the shared checkpoint folder; all thirteen indicators then read those files.
    """
    star = Star(raw.Sources(spark, source_dir))
    used = ["fact_order_item", "dim_order", "dim_customer", "dim_product", "dim_review",
            "fact_payment"]
    # no indicator reads the review texts
    unread = [c for c in star.table("dim_review").columns if c.startswith("review_comment")]
    tables = {t: write_and_read(star.table(t).drop(*unread), t) for t in used}
    return kpi_report(tables)
