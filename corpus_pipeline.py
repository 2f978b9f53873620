"""From raw documents to shards of training data, stage by stage.

Each stage takes (spark, documents, tables folder) and returns a table that is
written before the next stage reads it, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathframe.llm import decontamination, jobs, languages, mixing, near_duplicates, sharding
from pathframe.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents without a recognisable language."""
    return languages.with_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item."""
    return decontamination.without_contaminated(docs, jobs.read(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights, and add each one's ``slot`` in the mix."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, slot="slot")


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the shard of each document."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.even_tree(8)))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = jobs.read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
