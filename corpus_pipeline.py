"""Prepare a corpus for training: language, near duplicates, benchmark leaks, mix, shards.

Each stage takes (spark, docs, folder) and returns a DataFrame. Every stage's result is written
as Parquet and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from layercake.llm import decontamination, language, mixing, sharding, simhash
from layercake.llm.common import use_checkpoint_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language at all (null, or without a letter)."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 3 bits."""
    return simhash.drop_near_duplicates(docs, words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold 10 consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_leaked(docs, benchmark, window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take 150% of the corpus in words, sources weighing 3, 1 and 2 in turn, each at most twice."""
    return mixing.take_mix(docs, weights=(3.0, 1.0, 2.0), share=1.5, most=2.0)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add size, shard and slot: 40 shards of near equal bytes, equal texts together."""
    return sharding.shard_by_size(docs, shards=40)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the sharded corpus."""
    use_checkpoint_folder(spark)
    to = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{number}")
        docs = spark.read.parquet(f"{to}/{number}")
    return docs
