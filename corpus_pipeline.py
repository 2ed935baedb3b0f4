"""Turn a table of raw documents into packed training sequences.

Run all stages with ``run(spark, data_dir)``; the folder holds the tables
``documents``, ``labels`` and ``benchmark``. Each stage works on what the one
before it kept, and its result is written before the next one starts, so a lost
executor never sends the job back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinari.llm import decontamination, near_duplicates, packing, quality, secrets
from opinari.llm.queries import tokenizer_file
from opinari.sources.scratch import stored
from opinari.sources.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the pairwise quality ranking does not reject."""
    return quality.good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def benchmark_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, also not one with other values."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def secret_mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.masked(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", quality_filter),
    ("near-duplicates", near_duplicate_filter),
    ("benchmark decontamination", benchmark_filter),
    ("secret scan", secret_mask),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
