"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the tables) and returns what it
keeps; the next one starts from that, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlake.llm.decontaminate import without_benchmark_passages
from weatherlake.llm.minhash import without_near_duplicates
from weatherlake.llm.packing import pack_documents, words_and_end
from weatherlake.llm.private import without_personal_data
from weatherlake.llm.quality import good_documents
from weatherlake.llm.tables import keep, read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return without_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, words_and_end())


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("benchmark", benchmark),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table; returns the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
