"""Streaming intake of broker messages, restartable without loss or repeats.

Messages are classified (accepted, rejected, dead letter) by a stateless
query into a Parquet file sink, which commits each micro-batch exactly once.
A second query splits the classified stream into the accepted, rejected and
dead-letter tables, each micro-batch into its own ``batch_id=<n>`` folder
written with overwrite. A replayed batch therefore rewrites its folders
instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.plans.ingest import classify_feed, write_feed_batch
from pitchside.streaming.common import run_to_completion


def run_classify(messages: DataFrame, root: str) -> str:
    """Classify a message stream into ``<root>/classified``; returns that path."""
    query = (classify_feed(messages).drop("_doc").writeStream.format("parquet")
             .option("path", f"{root}/classified")
             .option("checkpointLocation", f"{root}/_checkpoints/classify")
             .trigger(availableNow=True).start())
    run_to_completion(query)
    return f"{root}/classified"


def run_split(classified: DataFrame, root: str) -> None:
    """Write accepted events, rejected messages and dead letters per micro-batch."""
    query = (classified.writeStream
             .foreachBatch(lambda df, bid: write_feed_batch(df, bid, root))
             .option("checkpointLocation", f"{root}/_checkpoints/split")
             .trigger(availableNow=True).start())
    run_to_completion(query)


def run_feed_ingest(messages: DataFrame, root: str) -> None:
    """Classify a message stream and write the three intake tables under ``root``."""
    spark = messages.sparkSession
    path = run_classify(messages, root)
    schema = spark.read.parquet(path).schema
    run_split(spark.readStream.schema(schema).parquet(path), root)
