"""Reading the raw marketplace sources and first-look reports over them.

A source folder holds one table per source, named ``<table>.parquet`` or, for CSV
exports, ``<table>.csv``.  Columns are always selected by name and cast to their
documented type; extra columns are ignored, so exports may add or reorder columns.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.schemas import LINE_TABLES, LOGICAL_SOURCES, SOURCE_COLUMNS


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


# Reading CSV exports: header names, RFC 4180 quoting, free text across lines, a
# leading byte-order mark dropped, and every value kept as text until it is cast.
CSV_SOURCE_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                      "encoding": "UTF-8", "inferSchema": "false", "mode": "PERMISSIVE"}


# Text that stands for a missing value in CSV exports.
MISSING_TEXT = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def table_format(spark: SparkSession, folder: str, table: str) -> str:
    """'csv' for a table that the folder holds only as a CSV export, else 'parquet'."""
    only_csv = (not path_exists(spark, table_path(folder, table))
                and path_exists(spark, table_path(folder, table, "csv")))
    return "csv" if only_csv else "parquet"


def _read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of them, as text.

    Where rows end in a plain line feed, carriage returns inside of quoted text are kept; with
    any other row end, Spark turns line breaks in text into line feeds.
    """
    header = spark.read.text(path, lineSep="\n").first()
    plain = {"lineSep": "\n"} if header and not header.value.endswith("\r") and "\r" not in header.value else {}
    return spark.read.options(**CSV_SOURCE_OPTIONS, **plain).csv(path)


def _number_lines(rows: DataFrame) -> DataFrame:
    """Add ``src_line``, ascending by file name and then by place in the file.

    A file is read by one task from start to end, so Spark's row numbers ascend within it.  Their
    lower 33 bits count a task's rows; the file's rank in name order goes above them.
    """
    spark = rows.sparkSession
    if not (names := sorted(rows.inputFiles())):
        return rows.withColumn("src_line", F.monotonically_increasing_id())
    files = spark.createDataFrame(list(enumerate(names)), "_rank long, _path string")
    at = F.struct(F.input_file_name().alias("path"), F.monotonically_increasing_id().alias("row"))
    return (rows.withColumn("_at", at).join(F.broadcast(files), F.col("_at.path") == F.col("_path"))
            .withColumn("src_line", F.shiftleft("_rank", 33) + F.col("_at.row").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_rank", "_path"))


def read_table(spark: SparkSession, folder: str, table: str, fmt: str | None = None) -> DataFrame:
    """One raw source, documented columns only (selected by name), typed as documented.

    ``fmt`` is 'parquet' for ``<table>.parquet``, 'csv' for ``<table>.csv``, by default the
    one that is there.  CSV text that stands for a missing value or does not fit a numeric
    column becomes null.  A CSV export without ``src_line`` has its rows numbered as they stand
    in the file, or in its files by name.
    """
    if (fmt or table_format(spark, folder, table)) == "csv":
        raw = _read_csv_export(spark, table_path(folder, table, "csv"))
        if "src_line" not in raw.columns and table in LINE_TABLES:
            raw = _number_lines(raw)
        known = lambda c: F.when(~F.col(f"`{c}`").cast("string").isin(MISSING_TEXT), F.col(f"`{c}`"))
        return raw.select(*[known(name).try_cast(kind).alias(name)
                            for name, kind in SOURCE_COLUMNS[table]])
    raw = spark.read.parquet(table_path(folder, table))
    return raw.select(*[F.col(f"`{name}`").cast(kind).alias(name)
                        for name, kind in SOURCE_COLUMNS[table]])


class Sources(Mapping):
    """Lazily read raw sources of one folder, by table name.

    A table is read (its footer looked up) only when first used; the DataFrame is then
    shared by everything built from this object.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 overrides: Mapping[str, DataFrame] | None = None, fmt: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in SOURCE_COLUMNS:
                raise KeyError(table)
            self._frames[table] = read_table(self.spark, self.folder, table, self.fmt)
        return self._frames[table]

    def __iter__(self):
        return iter(SOURCE_COLUMNS)

    def __len__(self):
        return len(SOURCE_COLUMNS)

    def require(self, tables: Iterable[str]) -> None:
        """Fail before any work when a needed table is missing from the folder."""
        missing = [t for t in tables if t not in self._frames
                   and not path_exists(self.spark, table_path(
                       self.folder, t, self.fmt or table_format(self.spark, self.folder, t)))]
        if missing:
            raise FileNotFoundError(f"missing source tables in {self.folder}: {missing}")


def extract_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The nine warehouse inputs under their logical names, with their row counts.

    Fails, before reading any rows, when any of the nine is absent.
    """
    sources = Sources(spark, folder)
    sources.require(LOGICAL_SOURCES.values())
    parts = [sources[table].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("source_name"), "row_count")
             for name, table in LOGICAL_SOURCES.items()]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_table_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Names of the entries directly in ``folder`` ending in ``suffix`` (case-sensitive)."""
    fs, p = _hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if n.endswith(suffix))


def _reader_of(spark: SparkSession, folder: str, name: str) -> tuple[DataFrameReader, str]:
    """A reader and a path for one entry of a folder, whatever its name.

    Spark passes over files whose names begin with ``_`` or ``.`` and takes brackets, braces and
    stars for patterns.  Such an entry is read through a mounted view (Hadoop's viewfs) in which it
    has a plain name.
    """
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.=-]*", name):
        return spark.read, f"{folder.rstrip('/')}/{name}"
    fs, p = _hadoop_path(spark, folder)
    target = next(s.getPath() for s in fs.listStatus(p) if s.getPath().getName() == name)
    mount = uuid.uuid4().hex  # Hadoop remembers the links of a mount by its name
    return (spark.read.option(f"fs.viewfs.mounttable.{mount}.link./entry", target.toUri().toString()),
            f"viewfs://{mount}/entry")


def load_source_folder(spark: SparkSession, folder: str,
                       fmt: str = "parquet") -> dict[str, DataFrame]:
    """Every ``*.<fmt>`` entry directly in the folder as a table named by its file name.

    CSV entries are read with their header and inferred column types.
    """
    suffix = f".{fmt}"
    out = {}
    for name in list_table_files(spark, folder, suffix):
        reader, path = _reader_of(spark, folder, name)
        out[name[: -len(suffix)]] = (
            reader.options(**{**CSV_SOURCE_OPTIONS, "inferSchema": "true"}).csv(path)
            if fmt == "csv" else reader.parquet(path))
    return out


def loaded_tables_report(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """What ``load_source_folder`` loaded: table name, row and column counts."""
    tables = load_source_folder(spark, folder, fmt)
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    return _union(parts)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct export lines of each of the ten raw tables."""
    sources = Sources(spark, folder)
    parts = []
    for table in SOURCE_COLUMNS:
        df = sources[table]
        lines = (F.count_distinct("src_line") if table in LINE_TABLES
                 else F.count(F.lit(1)))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            lines.alias("distinct_lines"))
                     .select(F.lit(table).alias("table_name"), "row_count",
                             "distinct_lines"))
    return _union(parts)


def preview_tables(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in export order of each table with ``src_line``.

    Each table contributes a top-n (TakeOrderedAndProject), so no table is sorted whole.
    """
    sources = Sources(spark, folder)
    parts = []
    for table in LINE_TABLES:
        df = sources[table]
        first = df.columns[0]
        text = F.concat_ws(" | ", *[F.concat(F.lit(f"{c}="), F.coalesce(
            F.col(c).cast("string"), F.lit("NULL"))) for c in df.columns])
        head = (df.orderBy("src_line").limit(n)
                .select(F.lit(table).alias("table_name"), "src_line",
                        F.col(first).cast("string").alias("first_value"),
                        text.alias("row_text")))
        parts.append(head)
    w = Window.partitionBy("table_name").orderBy("src_line", "row_text")
    return (_union(parts).withColumn("position", F.row_number().over(w).cast("int"))
            .select("table_name", "position", "src_line", "first_value", "row_text"))




def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against found column types for each of the ten source tables.

    Reads only the tables' schemas (file footers), never their rows.  CSV columns are text
    that is read as the documented type, so only their names can differ.
    """
    rows = []
    for table, cols in SOURCE_COLUMNS.items():
        expected = dict(cols)
        path = table_path(folder, table)
        if table_format(spark, folder, table) == "csv":
            header = spark.read.options(**CSV_SOURCE_OPTIONS).csv(table_path(folder, table, "csv")).columns
            found = {c: expected.get(c, "string") for c in [*header, *({"src_line"} & set(expected))]}
        else:
            found = ({f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema}
                     if path_exists(spark, path) else {})
        for name in list(expected) + [c for c in found if c not in expected]:
            e, f = expected.get(name), found.get(name)
            rows.append((table, name, e, f, e is not None and e == f))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "found_type string, ok boolean")


def require_valid_sources(spark: SparkSession, folder: str) -> None:
    """Stop a build when a documented column is missing or has another type."""
    bad = [(r.table_name, r.column_name, r.expected_type, r.found_type)
           for r in schema_report(spark, folder).where("expected_type IS NOT NULL AND NOT ok")
           .collect()]
    if bad:
        raise ValueError(f"source schema check failed (table, column, expected, found): {bad}")
