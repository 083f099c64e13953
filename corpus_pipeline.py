"""From raw documents to shards for training: five stages, each a job of its own.

Every stage reads what the one before it wrote and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.decontamination import find_benchmark_passages
from pitchside.llm.mixing import draw_mixture, shuffled_copies, source_weight, word_count
from pitchside.llm.near_duplicates import near_duplicates
from pitchside.llm.quality import one_in, quality_score, train_quality
from pitchside.llm.sharding import assign_shards, text_size
from pitchside.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the ``labels`` table, doesn't reject."""
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), one_in(5, F.col("doc_id")))
    return docs.where(quality_score(model, F.col("text")) >= 0.3)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``, as ids may be null or repeated; stored, so that every use reads the same keys."""
    path = scratch_path(spark, "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, one with the smallest id, of each group of near duplicates; rows without an id come last."""
    keyed = with_row_keys(spark, docs)
    groups = near_duplicates(keyed, id_column="row_key").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    keyed = with_row_keys(spark, docs)
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    leaked = find_benchmark_passages(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).selectExpr("doc_id AS row_key").distinct()
    return keyed.join(leaked, "row_key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a mix by source weights takes, twice where it takes two copies."""
    drawn = draw_mixture(docs, F.col("source"), word_count(F.col("text")), F.col("doc_id"), source_weight, 1.5)
    return shuffled_copies(drawn, F.col("doc_id")).select(docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard of near-equal size and its place there; equal texts share a shard."""
    return assign_shards(docs, F.md5(F.coalesce("text", F.lit(""))), text_size(F.col("text")), F.col("doc_id"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored in the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
