"""From raw documents to packed training sequences, in stages that are each written before the next reads them.

Every stage decides row by row: documents with a null or repeated doc_id are judged by their own text, and
columns that a stage does not use are passed on.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import queries
from quarry.llm.decontamination import drop_benchmark_leaks
from quarry.llm.exact_duplicates import drop_exact_duplicates
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.toxicity import drop_toxic
from quarry.session import materialize_step
from quarry.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier, learned from the folder's labels, takes for toxic; null and empty texts stay."""
    return drop_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts; null counts as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-equal texts; all texts without words are one class."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a question of the folder's benchmark; null and empty texts stay."""
    return drop_benchmark_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences; a null or empty text is one end mark."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the places of the pieces in their sequences."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize_step(spark, lambda stage=stage, docs=docs: stage(spark, docs, folder))
    return docs
