"""Following a message feed without end.

Three queries run side by side: one parses and validates messages, one sets
accepted, rejected and unparseable ones apart, and one counts and scores
accepted events. Each has its own checkpoint, so each goes on where it stopped.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchside.plans.ingest import ACCEPTED_FEED_COLUMNS, classify_feed, write_feed_batch
from pitchside.sources.sinks import path_exists
from pitchside.streaming.live import REPORT, LiveMatches


def message_stream(spark: SparkSession, source: dict[str, str]) -> DataFrame:
    """Messages of a broker topic: ``source`` names a ``format`` (such as ``kafka``) and its options.

    Headers are read too. Where the queries begin is decided by
    ``LiveService``, so a broker is read from its earliest message.
    """
    options = {"includeHeaders": "true", "startingOffsets": "earliest"} | {k: v for k, v in source.items() if k != "format"}
    return spark.readStream.format(source["format"]).options(**options).load()


def accepted_events(classified: DataFrame) -> DataFrame:
    """The events of accepted messages, with the order in which they arrived."""
    return classified.filter(F.col("kind") == "accepted").select(*ACCEPTED_FEED_COLUMNS, "seq")


class LiveService:
    """Statistics, predictions and dead letters of a feed, kept current under ``root`` until ``stop``.

    ``messages`` is a stream with the columns of Spark's Kafka source. It is
    read every ``every``. Without a saved position, ``start`` says whether to
    begin with the ``earliest`` message or with those written from now on
    (``latest``). The tables of ``LiveMatches`` can be read at any time.
    """

    def __init__(self, messages: DataFrame, root: str, partitions: int, every: str = "2 seconds", start: str = "earliest",
                 send_to: dict[str, str] | None = None):
        self.spark, self.root, self.every = messages.sparkSession, root, every
        self.messages = messages if start == "earliest" else messages.filter(F.unix_micros("timestamp") >= self._first_start())
        self.live = LiveMatches(self.spark, root, partitions, send_to=send_to)
        self.queries: list[StreamingQuery] = []

    def _first_start(self) -> int:
        path = f"{self.root}/_state/first_start"
        if not path_exists(self.spark, path):
            self.spark.createDataFrame([(int(time.time() * 1_000_000),)], "at_us long").write.parquet(path)
        return self.spark.read.parquet(path).first()["at_us"]

    def start(self) -> None:
        classified = classify_feed(self.messages)
        path, checkpoints = f"{self.root}/classified", f"{self.root}/_checkpoints"
        trigger = {"processingTime": self.every}
        self.queries = [classified.writeStream.format("parquet").option("path", path)
                        .option("checkpointLocation", f"{checkpoints}/classify").trigger(**trigger).start()]
        self.queries[0].processAllAvailable()  # the others read what it writes
        stream = self.spark.readStream.schema(classified.schema).parquet(path)
        for name, rows, handle in (("split", stream, lambda df, n: write_feed_batch(df, n, self.root)),
                                   ("live", accepted_events(stream), self.live.take)):
            self.queries.append(rows.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoints}/{name}")
                                .trigger(**trigger).start())

    def catch_up(self) -> None:
        """Wait until all messages present now are processed; an error of a query is raised."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries and count what still waits for slower partitions."""
        for query in self.queries:
            query.stop()
        self.live.close()

    def errors(self) -> DataFrame:
        """``stage`` and number of messages that went wrong there so far: in parsing, in validation, or by coming late."""
        def rows(name: str, stage: str, schema: str, n: Column) -> DataFrame:
            path = f"{self.root}/{name}"
            found = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)
            return found.agg(F.lit(stage).alias("stage"), F.coalesce(n, F.lit(0)).alias("n"))
        return (rows("dead_letters", "parse", "original_offset long", F.count("*"))
                .union(rows("rejected", "validate", "reject_reason string", F.count("*")))
                .union(rows("report", "order", REPORT, F.sum("rows_late"))))
