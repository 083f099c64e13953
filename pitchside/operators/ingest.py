"""Intake: parsing broker messages, validating events, filling IDs and timestamps.

Parsing is strict in the way a typed decoder is strict. The value must be a
JSON object (text after the object is ignored; of a repeated key the last value counts). ``minute`` must be a JSON
integer, ``x`` and ``y`` numbers, and the text fields strings. A JSON null
counts as absent, and key names are case-sensitive. The checks read the parsed
value's variant types, so they run in the JVM with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import (generated_event_id, invalid_event_id, is_empty,
                                         parse_rfc3339, utc_text)
from pitchside.session import last_key_wins

TEXT_FIELDS = ["event_id", "match_id", "event_type", "team", "player", "detail", "timestamp"]
EVENT_FIELDS = ["event_id", "match_id", "minute", "event_type", "team", "player", "x", "y",
                "detail", "timestamp"]
EVENT_TYPES = {"event_id": "string", "match_id": "string", "minute": "bigint",
               "event_type": "string", "team": "string", "player": "string", "x": "double",
               "y": "double", "detail": "string", "timestamp": "string"}

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_INTEGER = r"^(BIGINT|INT|SMALLINT|TINYINT)$"


def _field_type(doc: Column, field: str) -> Column:
    """Variant type name of a top-level field; null when absent, VOID for JSON null."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))


def _type_ok(kind: Column, want: str) -> Column:
    allowed = {"string": F.lit("STRING") == kind, "bigint": kind.rlike(_INTEGER),
               "double": kind.rlike(_NUMERIC)}[want]
    return kind.isNull() | (kind == F.lit("VOID")) | allowed


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's JSON value into event fields.

    Adds ``parse_ok``, ``failure_reason`` (null when parsed) and the ten event
    fields: '' and 0 for absent fields when parsed, all null when not. The
    message's own ``timestamp`` column is renamed ``timestamp_msg``.
    """
    last_key_wins(messages.sparkSession)
    if "timestamp" in messages.columns:
        messages = messages.withColumnRenamed("timestamp", "timestamp_msg")
    text = F.col("value").cast("string")
    doc = F.try_parse_json(text)
    staged = messages.select("*", doc.alias("_doc"))
    d = F.col("_doc")
    top = F.schema_of_variant(d)
    bad_fields = [F.when(~_type_ok(_field_type(d, f), t), F.lit(f)) for f, t in EVENT_TYPES.items()]
    wrong = F.concat_ws(", ", *bad_fields)
    reason = (F.when(F.col("value").isNull() | (F.length(text) == 0), F.lit("empty payload"))
              .when(d.isNull(), F.lit("invalid JSON"))
              .when(~top.startswith("OBJECT"), F.concat(F.lit("not a JSON object: "), top))
              .when(wrong != "", F.concat(F.lit("wrong type for field: "), wrong)))
    staged = staged.withColumn("failure_reason", reason)
    ok = F.col("failure_reason").isNull()
    values = []
    for f, t in EVENT_TYPES.items():
        got = F.try_variant_get(d, f"$.{f}", t)
        default = F.lit("") if t == "string" else F.lit(0).cast(t)
        values.append(F.when(ok, F.coalesce(got, default)).alias(f))
    # Filters are not moved below a generator, so they never repeat the parsing in it.
    parsed = F.inline(F.array(F.struct(ok.alias("parse_ok"), F.col("failure_reason"), *values)))
    return staged.select(*messages.columns, parsed)


def trace_id(headers: Column) -> Column:
    """Value (UTF-8) of the first header whose key is exactly 'traceparent', else null."""
    found = F.filter(headers, lambda h: h["key"] == F.lit("traceparent"))
    return F.try_element_at(found, F.lit(1))["value"].cast("string")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Unparseable messages with their origin, exact bytes and reason; attempts is 1."""
    return parsed.filter(~F.col("parse_ok")).select(
        F.col("topic").alias("original_topic"), F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"), F.col("value").alias("payload"),
        F.col("failure_reason"), F.lit(1).alias("attempts"),
        F.current_timestamp().alias("failed_at"), trace_id(F.col("headers")).alias("trace_id"))


def reject_reason(match_id: Column, event_type: Column, event_id: Column) -> Column:
    """The first intake rule an event breaks, or null when it is accepted."""
    return (F.when(match_id == F.lit(""), F.lit("missing_match_id"))
            .when(event_type == F.lit(""), F.lit("missing_event_type"))
            .when(invalid_event_id(event_id), F.lit("invalid_event_id")))


def validate(events: DataFrame) -> DataFrame:
    """Add ``reject_reason``; accepted rows have null."""
    return events.withColumn("reject_reason",
                             reject_reason(F.col("match_id"), F.col("event_type"), F.col("event_id")))


def assign_event_ids(events: DataFrame, *identity: Column) -> DataFrame:
    """Keep supplied IDs; give ID-less rows a stable generated ID from ``identity``.

    Adds ``id_generated``. The generated ID is 'evt-' plus 32 hex digits of an
    MD5 over the row's identity (its source position), so it is the same on
    every rerun and differs between rows with equal content.
    """
    missing = is_empty(F.col("event_id"))
    return (events.withColumn("id_generated", missing)
            .withColumn("event_id", F.when(missing, generated_event_id(*identity))
                        .otherwise(F.col("event_id"))))


def fill_timestamps(events: DataFrame, arrival: Column) -> DataFrame:
    """Replace an empty ``timestamp`` with the arrival time as RFC 3339 UTC text."""
    return events.withColumn("timestamp", F.when(F.col("timestamp") == F.lit(""), utc_text(arrival))
                             .otherwise(F.col("timestamp")))


def intake_lines(lines: DataFrame) -> DataFrame:
    """Accept or reject posted JSON event lines; every line stays, with its text.

    ``lines`` has ``line_id``, ``line`` and ``received_at``. Returns ``line_id``,
    ``line``, ``reject_reason``, ``event_id``, ``id_generated`` and the other event
    fields. The reason is ``invalid_json`` for a line that can't be decoded, else
    the first intake rule it breaks, else null. Rejected lines have null fields.
    """
    messages = lines.select("line_id", "line", "received_at", F.col("line").cast("binary").alias("value"))
    checked = validate(parse_messages(messages)).withColumn(
        "reject_reason", F.when(~F.col("parse_ok"), F.lit("invalid_json")).otherwise(F.col("reject_reason")))
    filled = fill_timestamps(assign_event_ids(checked, F.lit("line"), F.col("line_id").cast("string")), F.col("received_at"))
    fields = ["event_id", "id_generated", *EVENT_FIELDS[1:]]
    return filled.select("line_id", "line", "reject_reason",
                         *[F.when(F.col("reject_reason").isNull(), F.col(c)).alias(c) for c in fields])


def event_time(timestamp: Column) -> Column:
    """The timestamp text read as an RFC 3339 instant, or null."""
    return parse_rfc3339(timestamp)


def event_json(df: DataFrame) -> Column:
    """The event as a JSON object; an empty or null detail is left out, null x/y kept."""
    opts = {"ignoreNullFields": "false"}
    without = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS if c != "detail"]), opts)
    with_detail = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), opts)
    return F.when(is_empty(F.col("detail")), without).otherwise(with_detail)
