"""Intake jobs: parsing and validating events, IDs, timestamps, publishing, dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import dedupe, ingest
from pitchside.session import materialize, scratch_path
from pitchside.sources import sinks
from pitchside.sources.tables import feed_messages, match_events, read_table

FEED_KEY = ["topic", "partition", "offset"]
ACCEPTED_FEED_COLUMNS = [*FEED_KEY, *ingest.EVENT_FIELDS, "ingest_ts"]


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct arrival of the event log."""
    return dedupe.distinct_arrivals(match_events(spark, folder))


def validated_events(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validate(distinct_events(spark, folder))


def intake(events: DataFrame) -> DataFrame:
    """Accepted events with IDs assigned (from ``seq``) and timestamps filled."""
    accepted = ingest.validate(events).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    with_ids = ingest.assign_event_ids(accepted, F.lit("seq"), F.col("seq").cast("string"))
    return ingest.fill_timestamps(with_ids, F.col("ingest_ts"))


def feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker message decoded into event fields, with a parse flag."""
    parsed = ingest.parse_messages(feed_messages(spark, folder))
    return parsed.select(*FEED_KEY, "parse_ok", *ingest.EVENT_FIELDS)


def feed_dead_letters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Unparseable broker messages appended to the dead-letter table."""
    letters = ingest.dead_letters(ingest.parse_messages(feed_messages(spark, folder)))
    path = output or scratch_path(spark, "dead_letters")
    sinks.write_table(letters, path, mode="append")
    return spark.read.parquet(path)


def trace_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The trace identifier carried in each message's headers."""
    tid = ingest.trace_id(F.col("headers"))
    return feed_messages(spark, folder).select(*FEED_KEY, tid.alias("trace_id"),
                                               tid.isNotNull().alias("has_trace"))


def event_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether intake accepts each logged event, with the first rule it breaks."""
    return validated_events(spark, folder).select("seq", "match_id", "event_id", "reject_reason")


def event_intake(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate, assign IDs, fill timestamps, publish keyed JSON and store accepted events."""
    root = output or scratch_path(spark, "intake")
    checked = materialize(ingest.validate(distinct_events(spark, folder)))
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    sinks.write_table(rejected, f"{root}/rejected")
    accepted = intake(checked.drop("reject_reason"))
    sinks.write_table(accepted, f"{root}/accepted")
    stored = spark.read.parquet(f"{root}/accepted")
    sinks.write_messages(sinks.to_message(stored, F.col("match_id"), ingest.event_json(stored)),
                         f"{root}/published")
    return stored.select("seq", "event_id", "id_generated", "match_id", "minute", "event_type",
                         "team", "player", "x", "y", "detail", "timestamp", "ingest_ts")


def event_log_intake(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Posted JSON event lines accepted or rejected as intake does, with their text kept.

    Stores rejected lines with their reason and accepted events, and publishes
    the latter as JSON keyed by match.
    """
    root = output or scratch_path(spark, "log_intake")
    sinks.write_table(ingest.intake_lines(read_table(spark, folder, "posted_events")), f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    sinks.write_table(lines.filter("reject_reason IS NOT NULL").select("line_id", "line", "reject_reason"), f"{root}/rejected")
    accepted = lines.filter("reject_reason IS NULL")
    sinks.write_table(accepted.drop("line", "reject_reason"), f"{root}/accepted")
    sinks.write_messages(sinks.to_message(accepted, F.col("match_id"), ingest.event_json(accepted)), f"{root}/published")
    return lines


def event_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Generated IDs for ID-less accepted events; supplied IDs unchanged."""
    return intake(distinct_events(spark, folder)).select(
        "seq", "event_id", F.col("id_generated").alias("generated"))


def timestamp_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Empty timestamps replaced by the arrival time; the event time parsed."""
    filled = ingest.fill_timestamps(distinct_events(spark, folder), F.col("ingest_ts"))
    return filled.select("seq", "timestamp", ingest.event_time(F.col("timestamp")).alias("event_ts"))


def event_publish(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accepted events as keyed JSON messages, written to the events sink."""
    accepted = intake(distinct_events(spark, folder))
    messages = materialize(accepted.select("seq", F.col("match_id").alias("key"),
                                           ingest.event_json(accepted).alias("value")))
    path = output or scratch_path(spark, "events_topic")
    sinks.write_messages(messages, path)
    return messages


FEED_SEQ = "decimal(38,0)"


def classify_feed(messages: DataFrame) -> DataFrame:
    """Every broker message with its parsed event and a ``kind``: accepted, rejected or dead.

    Accepted rows get their final ``event_id`` (supplied, or generated from
    the message's topic, partition and offset), their ``timestamp`` (filled
    from the message time when empty), ``ingest_ts`` (the message time) and a
    ``seq`` that orders arrivals by message time, then partition, then offset.
    """
    parsed = ingest.parse_messages(messages)
    checked = ingest.validate(parsed)
    kind = (F.when(~F.col("parse_ok"), F.lit("dead"))
            .when(F.col("reject_reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("accepted")))
    out = checked.withColumn("kind", kind)
    out = ingest.assign_event_ids(out, F.lit("msg"), F.col("topic"),
                                  F.col("partition").cast("string"), F.col("offset").cast("string"))
    out = out.withColumn("event_id", F.when(F.col("kind") == "accepted", F.col("event_id")))
    out = ingest.fill_timestamps(out, F.col("timestamp_msg"))
    # Message time, then partition (below 10^6), then offset (below 10^14), in 38 digits.
    seq = (F.unix_micros("timestamp_msg").cast(FEED_SEQ) * F.lit(str(10 ** 20)).cast(FEED_SEQ)
           + F.col("partition").cast(FEED_SEQ) * F.lit(str(10 ** 14)).cast(FEED_SEQ)
           + F.col("offset").cast(FEED_SEQ)).cast(FEED_SEQ)
    return out.select("*", F.col("timestamp_msg").alias("ingest_ts"), seq.alias("seq"),
                      ingest.trace_id(F.col("headers")).alias("trace_id"))


def write_feed_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of classified messages to the accepted, rejected and dead-letter tables."""
    accepted = batch.filter(F.col("kind") == "accepted").select(*ACCEPTED_FEED_COLUMNS, "seq")
    rejected = batch.filter(F.col("kind") == "rejected").select(
        *FEED_KEY, "value", "reject_reason", *ingest.EVENT_FIELDS)
    letters = batch.filter(F.col("kind") == "dead").select(
        F.col("topic").alias("original_topic"), F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"), F.col("value").alias("payload"),
        "failure_reason", F.lit(1).alias("attempts"), F.current_timestamp().alias("failed_at"),
        "trace_id")
    for name, part in (("accepted", accepted), ("rejected", rejected), ("dead_letters", letters)):
        part.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
