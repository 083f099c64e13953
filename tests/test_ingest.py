"""Parsing broker messages, dead letters, intake, IDs and published JSON."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from pitchside.operators import ingest as ops
from pitchside.plans import events, ingest

from .conftest import data_root

# Broker messages made up for the test: one per parsing rule.
MESSAGES = [
    ('{"event_id":"e1","match_id":"m1","minute":10,"event_type":"shot","team":"A","player":"P",'
     '"x":90.5,"y":50,"detail":"on_target","timestamp":"2026-03-01T10:00:00Z"}', True),
    ('{"match_id":"m1","event_type":"foul"}', True),
    ("", False),
    ("null", False),
    ("[1,2]", False),
    ("plain text", False),
    ('{"match_id":"m1","minute":"10"}', False),
    ('{"match_id":"m1","minute":1.5}', False),
    ('{"match_id":5,"event_type":"goal"}', False),
    ('{"MATCH_ID":"m1","event_type":"goal"}', True),
    ('{"match_id":"m1","event_type":"goal"} trailing', True),
    ('{"match_id":"m1","event_type":"goal","extra":1}', True),
    ('{"match_id":null,"event_type":"goal"}', True),
    ('{"match_id":"m1","event_ty', False),
    ('{"match_id":"m1","x":"far"}', False),
    ("42", False),
    ('{"match_id":"m1","team":true}', False),
    ('"a string"', False),
    ('{}', True),
    ('{"match_id":"first","extra":1,"minute":"x","extra":2,"match_id":"m2","minute":3}', True),
    ('{"minute":3,"minute":"x"}', False),
]


def _messages(spark):
    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(b"m1", v.encode(), "match-events", 0, i, ts,
             [("traceparent", b"00-abc-01")] if i % 2 else []) for i, (v, _) in enumerate(MESSAGES)]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    return spark.createDataFrame(rows, schema)


def test_parse_flags_each_rule(spark):
    got = {r["offset"]: r for r in ops.parse_messages(_messages(spark)).collect()}
    for i, (value, ok) in enumerate(MESSAGES):
        assert got[i]["parse_ok"] is ok, value
        if not ok:
            assert got[i]["match_id"] is None and got[i]["minute"] is None, value
    first = got[0]
    assert (first["event_id"], first["minute"], first["x"], first["y"], first["detail"]) == \
        ("e1", 10, 90.5, 50.0, "on_target")
    absent = got[1]
    assert (absent["event_id"], absent["minute"], absent["x"], absent["team"]) == ("", 0, 0.0, "")
    assert got[9]["match_id"] == "" and got[12]["match_id"] == ""
    assert got[10]["event_type"] == "goal"


def test_dead_letters_keep_exact_bytes_and_origin(spark):
    letters = ops.dead_letters(ops.parse_messages(_messages(spark))).collect()
    bad = {i for i, (_, ok) in enumerate(MESSAGES) if not ok}
    assert {r["original_offset"] for r in letters} == bad
    for r in letters:
        assert bytes(r["payload"]) == MESSAGES[r["original_offset"]][0].encode()
        assert r["failure_reason"] and r["attempts"] == 1 and r["failed_at"] is not None
        assert r["trace_id"] == ("00-abc-01" if r["original_offset"] % 2 else None)


def test_dead_letters_equal_unparsed_messages(spark, sf0001):
    parsed = ingest.feed_parse(spark, sf0001)
    letters = ingest.feed_dead_letters(spark, sf0001)
    bad = parsed.filter(~F.col("parse_ok")).select("topic", "partition", "offset")
    got = letters.select(F.col("original_topic").alias("topic"),
                         F.col("original_partition").alias("partition"),
                         F.col("original_offset").alias("offset"))
    assert bad.exceptAll(got).count() == 0 and got.exceptAll(bad).count() == 0


def _intake(spark, folder):
    return ingest.event_intake(spark, folder).toPandas()


def test_intake_ids_are_well_formed_distinct_and_stable(spark):
    folder = f"{data_root()}/odd"
    first, again = _intake(spark, folder), _intake(spark, folder)
    accepted = ingest.event_validation(spark, folder).filter(F.col("reject_reason").isNull())
    assert len(first) == accepted.count()
    generated = first[first.id_generated]
    assert generated.event_id.map(lambda s: bool(re.fullmatch(r"evt-[0-9a-f]{32}", s))).all()
    assert generated.event_id.is_unique
    supplied = set(first[~first.id_generated].event_id)
    assert not supplied & set(generated.event_id)
    merged = first.merge(again, on="seq", suffixes=("", "_2"))
    assert (merged.event_id == merged.event_id_2).all()


def test_intake_fills_only_empty_timestamps(spark):
    folder = f"{data_root()}/odd"
    raw = events.match_events(spark, folder).dropDuplicates(["seq"]).select(
        "seq", F.col("timestamp").alias("raw")).toPandas()
    got = _intake(spark, folder).merge(raw, on="seq")
    kept = got[got.raw != ""]
    assert (kept.timestamp == kept.raw).all()
    filled = got[got.raw == ""]
    assert len(filled) > 0
    want = filled.ingest_ts.dt.strftime("%Y-%m-%dT%H:%M:%SZ")
    assert (filled.timestamp == want).all()


def test_published_json_round_trips(spark):
    folder = f"{data_root()}/odd"
    intake = _intake(spark, folder).set_index("seq")
    published = ingest.event_publish(spark, folder).toPandas()
    assert len(published) == len(intake)
    for row in published.itertuples():
        doc = json.loads(row.value)
        src = intake.loc[row.seq]
        assert row.key == src.match_id
        if src.detail is None or src.detail == "":
            assert "detail" not in doc
        else:
            assert doc["detail"] == src.detail
        for f in ["event_id", "match_id", "minute", "event_type", "team", "player", "timestamp"]:
            assert doc[f] == src[f], f
        for f in ["x", "y"]:
            assert (doc[f] is None) if src[f] != src[f] else doc[f] == src[f]


def test_event_history_is_each_matchs_events_in_order(spark, sf0001):
    kept = events.kept_events(spark, sf0001).toPandas().sort_values("seq")
    got = events.event_history(spark, sf0001).toPandas().set_index("match_id")
    assert set(got.index) == set(kept.match_id)
    for match_id, group in kept.groupby("match_id"):
        hist = got.loc[match_id, "events"]
        assert got.loc[match_id, "n_events"] == len(group) == len(hist)
        assert [e["event_id"] for e in hist] == group.event_id.tolist()
        assert [e["minute"] for e in hist] == group.minute.tolist()


def test_posted_lines_follow_the_parsing_rules_and_keep_their_text(spark):
    """Every made-up message is also posted as a line, with white space around it and twice."""
    at = dt.datetime(2026, 3, 1, 10, 0, 0, 900_000)
    texts = [(f" {text}\t", ok) for text, ok in MESSAGES for _ in range(2)] + [(None, False), ("  ", False)]
    lines = spark.createDataFrame([(i, text, at) for i, (text, _) in enumerate(texts)],
                                  "line_id long, line string, received_at timestamp")
    rows = {r["line_id"]: r for r in ops.intake_lines(lines).collect()}
    assert len(rows) == len(texts)
    generated = []
    for i, (text, ok) in enumerate(texts):
        row = rows[i]
        assert row["line"] == text
        assert (row["reject_reason"] != "invalid_json") == ok
        if row["reject_reason"] is not None:
            assert all(row[c] is None for c in ("id_generated", *ops.EVENT_FIELDS))
        elif row["id_generated"]:
            generated.append(row["event_id"])
            assert re.fullmatch("evt-[0-9a-f]{32}", row["event_id"])
            assert row["timestamp"] == "2026-03-01T10:00:00Z" and row["minute"] == 0
    assert len(generated) == len(set(generated)) > 2


def test_filters_do_not_repeat_the_parsing(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    for df in (ops.dead_letters(ops.parse_messages(messages)), ingest.classify_feed(messages).filter("kind = 'accepted'")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 1
