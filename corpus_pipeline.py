"""Prepares a training corpus: from raw documents to a clean, mixed and sharded set.

Each stage takes (spark, docs, base) and returns the documents it keeps.  Every
result is written before the next stage reads it, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontaminate, mixing, near_dedup, quality, sharding
from shoplens.llm.tables import BENCHMARK, LABELS, documents, stored
from shoplens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Reject documents of poor quality."""
    return quality.good_documents(docs, read_table(spark, base, LABELS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    return decontaminate.clean_documents(docs, read_table(spark, base, BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and cut each source to its share of the words."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under a base folder."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
