"""Writing star tables as CSV files or catalog tables, and reading them back.

CSV dialect: UTF-8, header row, RFC 4180 quoting (a quote inside text is doubled), no
trimming of leading or trailing spaces, times as ``yyyy-MM-dd HH:mm:ss``.  A null is
written as an empty unquoted field and an empty text as ``""``; the reader maps only
the former to null, so both survive a round trip, as do commas, quotes, line breaks,
tabs and emoji.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart import functions as mf
from marketmart.functions.parse import require_timestamp_text
from marketmart.schemas import STAR_TABLES, star_schema

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_WRITE_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT, "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# Reading: only an unquoted empty field is null (the NUL marker never occurs in text).
CSV_READ_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT, "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd", "nullValue": "\u0000", "emptyValue": "",
    "enforceSchema": "false", "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one table as header CSV part files under ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_csv``; header names must match the schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_star_csv(spark: SparkSession, tables: Mapping[str, DataFrame],
                   folder: str) -> DataFrame:
    """Write each star table to ``folder/<table>`` and report the rows read back."""
    parts = []
    for name in STAR_TABLES:
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(tables[name], path)
        back = read_csv(spark, path, star_schema(name))
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return _counted(parts)


def _counted(parts: list[DataFrame]) -> DataFrame:
    """The few count rows as plain values, so that they outlive the files counted."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.sparkSession.createDataFrame(out.collect(), out.schema)


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                   fmt: str = "parquet") -> DataFrame:
    """Replace each table in ``database`` (created if absent), one after another.

    Each replacement is its own write; the set of tables is not replaced atomically.
    Each table is stored at ``<database location>/<table>``, so a table whose files an
    earlier session left behind is replaced as well.  Any failure raises.  Returns the
    row count of each table as read from the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    # ids fill most of the tables; zstd stores them in a third less than Spark's default
    options = {"compression": "zstd"} if fmt == "parquet" else {}
    for name in STAR_TABLES:
        (tables[name].write.mode("overwrite").format(fmt).options(**options)
         .option("path", f"{location}/{name}").saveAsTable(f"`{database}`.`{name}`"))
    parts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in STAR_TABLES]
    return _counted(parts)


# The star tables the reports read back, and the order times parsed strictly.
REPORT_TABLES = ["dim_order", "dim_customer", "dim_product", "dim_review",
                 "fact_order_item", "fact_payment"]
STRICT_ORDER_TIMES = ["order_purchase_timestamp", "order_delivered_customer_date",
                      "order_estimated_delivery_date"]


def load_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six report tables from CSV files; bad order time text fails the read.

    In ``dim_order`` the purchase, delivered and estimated times are read as text and
    parsed strictly: a non-empty value that is not a valid time raises when evaluated.
    """
    out = {}
    for name in REPORT_TABLES:
        schema = star_schema(name)
        if name == "dim_order":
            as_text = T.StructType([
                T.StructField(f.name, T.StringType()) if f.name in STRICT_ORDER_TIMES else f
                for f in schema.fields])
            text = read_csv(spark, f"{folder.rstrip('/')}/{name}", as_text)
            # A filter that raises on bad text: every query over the table evaluates it.
            valid = F.lit(True)
            for c in STRICT_ORDER_TIMES:
                valid = valid & require_timestamp_text(c, c)
            df = text.where(valid).select(*[mf.parse_timestamp(f.name).alias(f.name)
                                            if f.name in STRICT_ORDER_TIMES else F.col(f.name)
                                            for f in schema.fields])
        else:
            df = read_csv(spark, f"{folder.rstrip('/')}/{name}", schema)
        out[name] = df
    return out


def loaded_star_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of reloaded tables (bad order times fail the count)."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return _counted(parts)
