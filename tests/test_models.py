"""Trained models: the laws they must obey, storage round trips and scoring."""

from __future__ import annotations

import json
import re
import threading
from multiprocessing.pool import ThreadPool

import pytest
from pyspark.sql import functions as F

from pitchside import session
from pitchside.operators import boosting
from pitchside.plans import model_review, models, scoring
from pitchside.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def test_xg_model_beats_its_baseline(spark, folder):
    row = models.xg_model_training(spark, folder).first()
    distinct = spark.read.parquet(f"{folder}/shot_samples.parquet").dropDuplicates(["shot_id"]).count()
    assert row["training_rows"] + row["test_rows"] == distinct
    assert row["log_loss"] <= row["baseline_log_loss"]
    assert row["roc_auc"] > 0.5
    assert 0 <= row["brier_score"] <= 1


def test_win_model_beats_its_baseline(spark, folder):
    row = models.win_model_training(spark, folder).first()
    states = spark.read.parquet(f"{folder}/state_samples.parquet").count()
    assert row["training_rows"] + row["test_rows"] == states
    assert row["log_loss"] <= row["baseline_log_loss"]
    assert 0 <= row["brier_score"] <= 2


def test_feature_importance_sums_to_one(spark, folder):
    imp = models.feature_importance(spark, folder).toPandas()
    assert set(imp.model) == {"xg", "win_probability"}
    for model, group in imp.groupby("model"):
        assert (group.importance >= 0).all()
        assert abs(group.importance.sum() - 1) < 1e-6
        assert sorted(group["rank"]) == list(range(1, len(group) + 1))
        top = group.sort_values(["importance", "feature"], ascending=[False, True]).iloc[0]
        assert top["rank"] == 1
    assert len(imp[imp.model == "xg"]) == 10 and len(imp[imp.model == "win_probability"]) == 17


def test_model_metadata_records_each_run(spark, folder):
    meta = models.model_metadata(spark, folder).toPandas().set_index("model_name")
    assert set(meta.index) == {"xg", "win_probability"}
    assert list(meta.loc["xg", "features"])[:4] == ["x", "y", "distance", "angle"]
    assert list(meta.loc["win_probability", "features"])[0] == "minute"
    for name, row in meta.iterrows():
        assert row.random_seed == 42 and row.training_rows > 0 and row.test_rows > 0
        metrics = json.loads(row.metrics)
        assert {"log_loss", "brier_score", "baseline_log_loss", "baseline_brier_score"} <= set(metrics)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", row.trained_at)


def test_stored_model_scores_like_the_trained_one(spark, folder):
    rt = models.model_roundtrip(spark, folder).toPandas()
    assert len(rt) == spark.read.parquet(f"{folder}/shot_samples.parquet").dropDuplicates(["shot_id"]).count()
    assert (rt.xg_trained == rt.xg_loaded).all()


def test_model_scores_are_probabilities(spark, folder):
    xg = models.xg_scoring(spark, folder).toPandas()
    assert len(xg) == scoring.shot_features(spark, folder).count()
    assert xg.xg.between(0, 1).all()
    win = models.win_probability_scoring(spark, folder).toPandas()
    total = win.home_win + win.draw + win.away_win
    assert ((total - 1).abs() <= 0.01).all()


def test_model_prediction_records_obey_their_laws(spark, folder):
    preds = models.model_prediction_records(spark, folder).select(
        "*", F.col("win_probability.home_win").alias("h"), F.col("win_probability.draw").alias("d"),
        F.col("win_probability.away_win").alias("a")).drop("win_probability").toPandas()
    kinds = scoring.running_xg(spark, folder).select("match_id", "seq", "shot_xg").toPandas()
    merged = preds.merge(kinds, on=["match_id", "seq"])
    assert len(merged) == len(preds)
    assert (merged.last_shot_xg.isna() == merged.shot_xg.isna()).all()
    assert merged.last_shot_xg.dropna().between(0, 1).all()
    merged = merged.sort_values(["match_id", "seq"])
    running = merged.groupby("match_id").last_shot_xg.apply(lambda s: s.fillna(0).cumsum())
    diff = (merged.home_xg + merged.away_xg).to_numpy() - running.to_numpy()
    assert (abs(diff) <= 0.002).all()
    assert ((merged.h + merged.d + merged.a - 1).abs() <= 0.01).all()


def test_input_drift_counts_values_outside_the_training_range(spark, sf0001):
    rows = {(r["model"], r["feature"]): r for r in model_review.model_input_drift(spark, sf0001).collect()}
    assert len(rows) == 27
    low, high = scoring.distinct_shots(spark, sf0001).agg(F.min("x"), F.max("x")).first()
    served = [r["x"] for r in scoring.shot_features(spark, sf0001).select("x").collect()]
    row = rows["xg", "x"]
    assert (row["training_min"], row["training_max"], row["n_served"]) == (low, high, len(served))
    assert row["n_outside"] == sum(not low <= x <= high for x in served)
    assert abs(row["served_mean"] - sum(served) / len(served)) < 1e-9


def test_bins_hold_single_values_or_about_equally_many_rows(spark):
    rows = spark.range(6400).selectExpr("CAST(id % 3 AS double) AS few", "CAST(id % 640 AS double) AS many", "0D AS one")
    few, many, one = boosting.thresholds(rows, ["few", "many", "one"])
    assert few == [0.5, 1.5] and one == []
    assert many == [20 * i - 0.5 for i in range(1, 32)]


def test_both_models_are_found_side_by_side(spark, monkeypatch):
    # Each waits until the other has begun, so one after the other would never end.
    begun = threading.Barrier(2, timeout=20)
    for name in ("xg_model", "win_model"):
        monkeypatch.setattr(models, name, lambda *given, name=name: (begun.wait() >= 0 and name, given[1:]))
    assert models.both_models(spark, "folder", False) == [("xg_model", ("folder", False)), ("win_model", ("folder", False))]


def test_threads_that_need_the_library_on_workers_ship_it_once(monkeypatch):
    shipped = []

    class Context:
        applicationId, sparkContext = "made up for this test", None

        def addPyFile(self, path):
            shipped.append(path)

    context = Context()
    context.sparkContext = context
    monkeypatch.setattr(session, "_SHIPPED", set())
    with ThreadPool(4) as pool:
        pool.map(session.ship_library, [context] * 4, chunksize=1)
    assert len(shipped) == 1


def test_feature_importance_trains_both_models_at_once(spark, monkeypatch):
    begun = threading.Barrier(2, timeout=20)

    class Model:
        def importances(self):
            return [("minute", 0.25), ("x", 0.75)]

    for name in ("xg_model", "win_model"):
        monkeypatch.setattr(models, name, lambda *_: (begun.wait() >= 0 and Model(), {}))
    found = models.feature_importance(spark, "folder").collect()
    assert sorted((r["model"], r["rank"], r["feature"]) for r in found) == [
        (m, k, f) for m in ("win_probability", "xg") for k, f in ((1, "x"), (2, "minute"))]
