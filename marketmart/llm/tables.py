"""Reading the text tables and handing work to Python in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Python steps work on slices of about this many bytes of text, whatever the batch holds.
SLICE_BYTES = 4 << 20


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One of the text tables of a source folder."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def keyed_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, null texts as empty; other columns can't clash later."""
    return docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def text_slices(batch: pa.RecordBatch, text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``limit`` bytes of text, or one row each."""
    sizes = pc.binary_length(batch.column(text)).to_pylist()
    begin = held = 0
    for row, size in enumerate(sizes):
        size = size or 0
        if row > begin and held + size > limit:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += size
    if len(sizes) > begin:
        yield batch.slice(begin)
