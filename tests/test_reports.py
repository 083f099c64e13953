"""Reports without reference SQL, checked against the jobs they are built from."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pitchside.plans import audit, events, ingest, monitoring, scoring

from .conftest import data_root


def test_latency_p95_approx_is_within_rank_error(spark, sf001):
    got = monitoring.latency_p95_approx(spark, sf001).toPandas()
    log = pd.read_parquet(f"{sf001}/request_log.parquet").dropna(subset=["duration_ms"])
    log["window_start"] = log.ts.dt.floor("h").dt.tz_localize(None)
    got["window_start"] = pd.to_datetime(got.window_start)
    assert len(got) == log.groupby(["window_start", "service"]).ngroups
    for row in got.itertuples():
        values = np.sort(log[(log.window_start == row.window_start) & (log.service == row.service)]
                         .duration_ms.to_numpy())
        assert row.n == len(values)
        assert row.p95_ms in values
        lo = np.searchsorted(values, row.p95_ms, "left") + 1
        hi = np.searchsorted(values, row.p95_ms, "right")
        target = 0.95 * len(values)
        assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_intake_counters_agree_with_their_jobs(spark):
    folder = f"{data_root()}/odd"
    got = {(r["counter"], r["label"]): r["value"] for r in monitoring.intake_counters(spark, folder).collect()}
    intake = ingest.event_intake(spark, folder)
    validation = ingest.event_validation(spark, folder)
    assert got[("published", "")] == intake.count()
    assert got[("ids_generated", "")] == intake.filter("id_generated").count()
    received = sum(v for (c, _), v in got.items() if c == "received")
    assert received == validation.count()
    rejected = sum(v for (c, _), v in got.items() if c == "rejected")
    assert rejected == validation.filter(F.col("reject_reason").isNotNull()).count()
    assert got[("processed", "")] + got.get(("duplicate", ""), 0) == intake.count()
    assert got[("predictions", "win_probability")] == got[("processed", "")]
    assert got[("unparseable", "")] == ingest.feed_dead_letters(spark, folder).count()
    assert all(v > 0 for v in got.values())


def test_state_training_sample_is_one_stable_row_per_match(spark, sf001):
    table = audit.state_training_table(spark, sf001)
    first = audit.state_training_sample(spark, sf001).toPandas()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = audit.state_training_sample(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first.match_id.is_unique
    assert set(first.match_id) == {r[0] for r in table.select("match_id").distinct().collect()}
    merged = first.merge(again, on="match_id", suffixes=("", "_2"))
    assert (merged.seq == merged.seq_2).all()
    picked = table.join(spark.createDataFrame(first[["match_id", "seq"]]), ["match_id", "seq"])
    assert picked.count() == len(first)


def _flat(df):
    return df.select(*[c for c in df.columns if c != "win_probability"],
                     F.col("win_probability.home_win").alias("p_home"))


def test_latest_prediction_is_each_matchs_last_record(spark, sf001):
    records = _flat(scoring.prediction_records(spark, sf001)).toPandas()
    last = records.sort_values("seq").groupby("match_id").tail(1).set_index("match_id").sort_index()
    latest = _flat(scoring.latest_predictions_upsert(spark, sf001)).toPandas().set_index("match_id").sort_index()
    assert list(latest.index) == list(last.index)
    assert (latest.seq == last.seq).all()
    assert np.allclose(latest.p_home, last.p_home)


def test_prediction_records_agree_with_running_xg_and_timeline(spark, sf001):
    records = _flat(scoring.prediction_records(spark, sf001)).toPandas()
    xg = scoring.running_xg(spark, sf001).toPandas()
    timeline = scoring.win_probability_timeline(spark, sf001).toPandas()
    merged = records.merge(xg, on=["match_id", "seq"]).merge(timeline, on=["match_id", "seq"])
    assert len(merged) == len(records) == len(events.running_stats(spark, sf001).toPandas())
    assert np.allclose(merged.home_xg_x, merged.home_xg_y)
    assert (merged.last_shot_xg.isna() == merged.shot_xg.isna()).all()
    assert np.allclose(merged.p_home, merged.home_win)
    assert (merged.score_x == merged.score_y).all()


def test_a_service_turns_red_and_recovers_also_over_quiet_windows(spark, tmp_path):
    # Requests made up for this test: errors at 10:01, 10:06 and 10:21, and quiet windows between.
    rows = [("a", "10:01", "error"), ("a", "10:02", "ok"), ("a", "10:06", "error"), ("a", "10:21", "error"), ("a", "10:26", "ok"), ("b", "10:00", "ok")]
    (spark.createDataFrame(rows, "service string, at string, outcome string")
     .selectExpr("service", "CAST('2026-01-01 ' || at AS timestamp) AS ts", "outcome").write.parquet(f"{tmp_path}/request_log.parquet"))
    found = monitoring.service_error_status(spark, str(tmp_path)).orderBy("service", "started_at").collect()
    assert [(r[0], f"{r[1]:%H:%M}", f"{r[2]:%H:%M}", *r[3:]) for r in found] == [
        ("a", "10:00", "10:10", "red", 3, 2), ("a", "10:10", "10:20", "green", 0, 0), ("a", "10:20", "10:25", "red", 1, 1),
        ("a", "10:25", "10:30", "green", 1, 0), ("b", "10:00", "10:05", "green", 1, 0)]


def test_a_missing_team_or_player_is_an_empty_one(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 12)
    # Two scored chances made up for the test: team or player is null in one event and '' in the other.
    rows = [("m1", 5, "shot", None, "P", "on_target", 1), ("m1", 5, "goal", "", "P", "open_play", 2),
            ("m1", 9, "shot", "A", "", "on_target", 3), ("m1", 9, "goal", "A", None, "open_play", 4)]
    spark.createDataFrame(
        [(f"e{r[-1]}", *r[:5], 90.0, 50.0, r[5], "", r[6], at) for r in rows],
        "event_id string, match_id string, minute long, event_type string, team string, player string, x double, y double, "
        "detail string, timestamp string, seq long, ingest_ts timestamp").write.parquet(f"{tmp_path}/match_events.parquet")
    folder = str(tmp_path)
    assert [(r["seq"], r["is_goal"]) for r in audit.shot_training_table(spark, folder).orderBy("seq").collect()] == [(1, 1), (3, 1)]
    assert audit.feed_audit(spark, folder).filter("rule = 'goal_without_shot'").count() == 0
    assert scoring.team_xg_goal_once(spark, folder).first()["n_chances"] == 2
