"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
All stages preserve their input columns, including extra ones; only the last adds a column,
`shard`. The first stage drops null and empty texts, ids are handled as in
`corpus.deduplicate_by_id`, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from telemill.llm.decontamination import drop_contaminated
from telemill.llm.mixing import mix_documents
from telemill.llm.quality_rules import drop_low_quality
from telemill.llm.queries import SHARDS, TRAINING_MIX, read_table
from telemill.llm.sharding import repartition_by_shard
from telemill.llm.simhash import drop_near_duplicates
from telemill.llm.storing import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, using a single epoch to avoid reintroducing duplicates."""
    return mix_documents(docs, replace(TRAINING_MIX, max_epochs=1))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition by shard."""
    return repartition_by_shard(docs, SHARDS)


PIPELINE_STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
