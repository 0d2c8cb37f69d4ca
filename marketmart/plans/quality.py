"""Data-quality reports over the raw sources and the built star schema.

Every report is one DataFrame, a union of per-table aggregates, and never pulls rows to the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart import functions as mf
from marketmart.functions.packing import pack_text, unpack_text
from marketmart.operators.frames import write_and_read
from marketmart.schemas import ORDER_TIMES, SOURCE_COLUMNS

# Checked columns per table and the rule each value must pass.
QUARANTINE_RULES: dict[str, list[tuple[str, str]]] = {
    "shop_orders": [(c, "timestamp") for c in ORDER_TIMES],
    "order_lines": [("shipping_limit_date", "timestamp")],
    "order_reviews": [("review_creation_date", "timestamp"),
                      ("review_answer_timestamp", "timestamp")],
    "buyers": [("customer_zip_code_prefix", "zip")],
    "sellers": [("seller_zip_code_prefix", "zip")],
    "geolocation": [("geolocation_zip_code_prefix", "zip")],
    "order_payments": [("payment_value", "decimal")],
    "products": [(c, "whole") for c in
                 ["product_weight_g", "product_length_cm", "product_height_cm",
                  "product_width_cm"]],
}

# Spark's names of number types other than decimals.
NUMBER_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}

_RULES = {
    "timestamp": mf.is_valid_timestamp,
    "zip": mf.is_zip_prefix,
    "decimal": mf.is_plain_decimal,
    "whole": mf.is_whole_number,
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_value_quarantine(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null raw values that the build turns into null, one row per line and column.

    Each table is scanned once: every checked column becomes one (column, value) entry
    of an array, and only failing entries are exploded.
    """
    parts = []
    for table, rules in QUARANTINE_RULES.items():
        df = sources[table]
        entries = [F.when(F.col(c).isNotNull() & ~F.coalesce(_RULES[kind](c), F.lit(False)),
                          F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).cast("string").alias("raw_value")))
                   for c, kind in rules]
        failing = df.select("src_line", F.explode(F.filter(
            F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        parts.append(failing.select(F.lit(table).alias("table_name"), "src_line",
                                    "e.column_name", "e.raw_value"))
    return _union(parts).distinct()


def write_quarantine(spark, sources: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the quarantine table as Parquet at ``path`` (replacing it) and return it.

    The rows themselves still load into the star tables, with null in the failed column.
    """
    source_value_quarantine(sources).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Relations checked for dangling references: name, referring table and column, target
# table and column.  'zip' relations compare integer zip prefixes.
RELATIONS = [
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines.product_id", "order_lines", "product_id", "products", "product_id"),
    ("order_lines.seller_id", "order_lines", "seller_id", "sellers", "seller_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews.order_id", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders.customer_id", "shop_orders", "customer_id", "buyers", "customer_id"),
    ("buyers.zip", "buyers", "customer_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix"),
    ("sellers.zip", "sellers", "seller_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix"),
]


def reference_integrity_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per relation: referring lines checked, lines and distinct values pointing nowhere.

    Repeated lines are removed once per referring table.  Its lines are then counted per value
    (partial aggregation collapses hot values such as a top seller) and joined to the target's
    distinct values.
    """
    used: dict[str, list[str]] = {}
    for _, table, col, _, _ in RELATIONS:
        used.setdefault(table, []).append(col)
    lines = {t: write_and_read(sources[t].select("src_line", *cols).distinct(), f"lines_{t}")
             for t, cols in used.items()}
    parts = []
    for name, table, col, target, tcol in RELATIONS:
        zip_rel = name.endswith(".zip")
        conv = mf.zip_prefix if zip_rel else (lambda c: F.col(c))
        per_value = (lines[table].select(conv(col).alias("v"))
                     .where(F.col("v").isNotNull())
                     .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
        targets = (sources[target].select(conv(tcol).alias("v")).where(
            F.col("v").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
        flagged = per_value.join(targets, "v", "left")
        orphan = F.col("_hit").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint")
            .alias("orphan_rows"),
            F.count_if(orphan).cast("bigint").alias("orphan_keys"))
            .select(F.lit(name).alias("relation"), "checked_rows", "orphan_rows",
                    "orphan_keys"))
    return _union(parts)


NATURAL_KEYS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "buyers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "order_lines": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}


def duplicate_key_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, repeated lines, keys, keys on several lines, conflicting keys.

    A key conflicts when its lines differ in any column but ``src_line``; the content is
    compared as a struct, in which null equals null.  Only keys on several lines have theirs
    compared, so the text of all others is never shuffled while those keys are few.
    """
    parts = []
    for table, keys in NATURAL_KEYS.items():
        df = sources[table]
        content = F.struct(*[F.col(c) for c, _ in SOURCE_COLUMNS[table] if c != "src_line"])
        # Rows sharing a line number are copies.
        per_line = df.groupBy(*keys, "src_line").agg(F.count(F.lit(1)).alias("copies"))
        per_key = write_and_read(per_line.groupBy(*keys).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("n_lines")), f"keys_{table}")
        repeated = per_key.where("n_lines >= 2").select(*[F.col(k).alias(f"repeated_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"repeated_{k}")) for k in keys]
        conflicts = (df.join(repeated, same, "left_semi").groupBy(*keys)
                     .agg(F.count_distinct(content).alias("n_versions"))
                     .agg(F.count_if(F.col("n_versions") >= 2).alias("conflicting_keys")))
        totals = per_key.agg(
            F.sum("rows").alias("rows"), F.sum("n_lines").alias("lines"),
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("n_lines") >= 2).alias("repeated_keys"))
        both = totals.unionByName(conflicts, allowMissingColumns=True)  # one row each
        parts.append(both.agg(*[F.sum(c).alias(c) for c in both.columns])
            .select(F.lit(table).alias("table_name"), F.col("rows").cast("bigint"),
                    (F.col("rows") - F.col("lines")).cast("bigint").alias("repeated_lines"),
                    "keys", "repeated_keys", "conflicting_keys"))
    return _union(parts)


DIM_KEYS = {
    "dim_customer": "customer_id", "dim_seller": "seller_id", "dim_product": "product_id",
    "dim_date": "date_key", "dim_time": "time_key", "dim_geolocation": "zip_code_prefix",
    "dim_order": "order_id",
}

# Fact checks: name, fact table, fact column, dimension, dimension key.
FACT_CHECKS = [
    ("fact_order", "fact_order_item", "order_id", "dim_order", "order_id"),
    ("fact_customer", "fact_order_item", "customer_id", "dim_customer", "customer_id"),
    ("fact_product", "fact_order_item", "product_id", "dim_product", "product_id"),
    ("fact_seller", "fact_order_item", "seller_id", "dim_seller", "seller_id"),
    ("fact_date", "fact_order_item", "date_key", "dim_date", "date_key"),
    ("fact_time", "fact_order_item", "order_time_key", "dim_time", "time_key"),
    ("payment_order", "fact_payment", "order_id", "dim_order", "order_id"),
]


def _count(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("failing_rows")) \
        .select(F.lit(name).alias("check_name"), "failing_rows")


def star_key_checks(star) -> DataFrame:
    """Duplicate dimension keys and fact keys with no dimension row, as failing rows."""
    dup_parts = []
    for dim, key in DIM_KEYS.items():
        counts = star.table(dim).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dup_parts.append(counts.where(F.col("n") > 1).select("n"))
    parts = [_count(_union(dup_parts), "dim_keys_unique", F.sum("n"))]
    for name, fact, col, dim, key in FACT_CHECKS:
        per_value = (star.table(fact).where(F.col(col).isNotNull())
                     .groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n")))
        keys = star.table(dim).select(F.col(key).alias("v")).distinct()
        parts.append(_count(per_value.join(keys, "v", "left_anti"), name, F.sum("n")))
    return _union(parts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: missing, blank and distinct values, range, top value.

    All rows count, repeats too.  NaN counts as null, and -0.0 as 0.0.  Texts are compared exactly
    and ordered by code point; of equally frequent ones the first is ``top_text``.  Number
    columns have no texts and other columns no numbers.

    Values are counted within each task first, so a value that fills a column sends one row
    a task; the second step reads distinct values only.  Values travel packed, as most are ids.
    """
    counted, columns = [], []
    for table, df in tables.items():
        entries, own = [], len(columns)
        for at, (name, kind) in enumerate(df.dtypes):
            value = F.col(f"`{name}`")
            if kind in ("double", "float"):
                value = F.when(value == 0, F.lit(0.0)).when(~F.isnan(value), value)
            columns.append((table, name, kind in NUMBER_TYPES or kind.startswith("decimal"), None, 0))
            entries.append(F.struct(F.lit(at).alias("at"), pack_text(value.cast("string")).alias("value")))
        of_column = lambda i: F.array(*[F.lit(c[i]) for c in columns[own:]])[F.col("at")]
        counted.append(df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                       .groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
                       .select(F.lit(table).alias("table_name"), of_column(1).alias("column_name"),
                               of_column(2).alias("is_number"), unpack_text(F.col("value")).alias("value"), "n"))
    # a count of 0 for each column, so that those of empty tables have a row
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        columns, "table_name string, column_name string, is_number boolean, value string, n bigint")
    known, text = F.col("value").isNotNull(), F.when(~F.col("is_number"), F.col("value"))
    number = F.when(F.col("is_number"), F.col("value").cast("double"))
    return (_union([listed, *counted]).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"),
        F.sum(F.when(text.isNotNull() & mf.is_blank(text), F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"),
        F.min(F.when(text.isNotNull(), F.struct(-F.col("n"), text.alias("text"))))["text"].alias("top_text"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("top_count")))
