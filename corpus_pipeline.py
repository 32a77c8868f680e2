"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; ``run``
writes every result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipstead.llm import contamination, mixing, near_duplicates, quality, sharding
from zipstead.sinks.storage import saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes furniture lines, and documents that are mostly furniture, too short or repetitive."""
    return quality.keep_clean_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.one_per_class(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a benchmark item."""
    return contamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleaves the sources by target weight; small sources are read more than once."""
    return mixing.mixed_documents(docs)


def shard_assignment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives each row of the mix, with its text, a shard and a slot there."""
    return sharding.sharded_texts(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("shard_assignment", shard_assignment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned and mixed texts of all documents under ``sf_dir``, each with its shard and slot."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
