"""Cleaning a text corpus for language-model training, stage by stage.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, source_dir)``, works on
everything its predecessor kept and returns a DataFrame that is written as Parquet and read
again as the next one's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import decontamination, jaccard_join, sentencepiece_bpe, substring_dedup, tables, toxicity
from marketmart.operators.frames import write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below 0.5."""
    model = toxicity.train(docs, tables.read(spark, source_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return jaccard_join.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; texts that lose nothing stay
    as they are, and documents with nothing left go."""
    return substring_dedup.cut_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return decontamination.drop_contaminated(docs, tables.read(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Ids of every text, checked by decoding them again."""
    coded = sentencepiece_bpe.tokenize(docs, sentencepiece_bpe.model_bytes())
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored under the shared checkpoint folder."""
    docs = tables.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
