"""The corpus pipeline: from raw documents to balanced shards of training text.

Each stage keeps what the next one should work on.  Stages are written to the
cluster's shared folder in between, so a lost executor never costs more than
the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.decontamination import drop_contaminated
from logtally.llm.language import drop_unidentified
from logtally.llm.mixing import mix_documents
from logtally.llm.sharding import shard_documents
from logtally.llm.simhash import drop_near_duplicates
from logtally.llm.tables import documents, stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are in none of the learned languages."""
    return drop_unidentified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the stored benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the documents of each source as often as its target weight asks."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return shard_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contamination),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
