"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps; :func:`run` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyseries.llm.decontamination import without_benchmark_passages
from tidyseries.llm.ngram_join import near_duplicate_groups
from tidyseries.llm.quality import select_quality
from tidyseries.llm.queries import MIX_WEIGHTS, SHARDS, domain
from tidyseries.llm.sharding import shard_documents
from tidyseries.llm.source_mixing import LEVELS, mix_sources
from tidyseries.session import WorkTables, materialize
from tidyseries.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what the quality selection rejects; rows that are equal in doc_id and text share its verdict."""
    own = F.xxhash64("doc_id", "text")
    judged = select_quality(docs.select("doc_id", "text", own.alias("own")), read_table(spark, data_dir, "labels"), further=("own",))
    rejected = judged.where("not kept").select(F.col("doc_id").alias("_id"), F.col("own").alias("_own"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_id"]) & (own == rejected["_own"]), "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest doc_id, of each near-duplicate group."""
    # A doc_id can be null or repeat, so the rows are stored with a number of their own.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    members = groups.join(rows.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents so that the sources meet their weights; small sources repeat in later epochs."""
    level = "domain"
    while level in docs.columns:
        level += "_"
    return mix_sources(docs.withColumn(level, domain(F.col("source"))), MIX_WEIGHTS, levels=(level, *LEVELS[1:])).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard that each document goes to, in place of any column of that name."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality selection", good_quality),
    ("near-duplicate groups", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; a stage's result is deleted once the next one is stored."""
    docs, before = read_table(spark, data_dir, "documents"), None
    *stages, (_, last) = STAGES
    with WorkTables(spark, "corpus-pipeline") as tables:
        for name, stage in stages:
            docs = tables.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
            if before:
                tables.drop(before)
            before = name.replace(" ", "-")
        return materialize(last(spark, docs, data_dir), "corpus")
