"""Reading the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; filters and projections push down to the scan."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def match_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event log: one row per delivered event, at least once."""
    return read_table(spark, folder, "match_events")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw broker messages in the shape of Spark's Kafka source."""
    return read_table(spark, folder, "feed_messages")
