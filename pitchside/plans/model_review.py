"""Jobs that judge the trained models on real match events, and decide which one is to serve."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import WIN_FEATURES, XG_FEATURES
from pitchside.operators import evaluation, training
from pitchside.plans import models, scoring
from pitchside.plans.audit import shot_training_rows, state_training_rows
from pitchside.plans.events import kept_events
from pitchside.session import materialize
from pitchside.sources.tables import read_table


def _by_feature(rows: DataFrame, names: list[str], prefix: str = "") -> DataFrame:
    """One row per value of each feature."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(prefix + c).cast("double").alias("value")) for c in names])
    return rows.select(F.inline(values))


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How the features that the models are asked to score differ from those they were trained on.

    ``n_outside`` counts served values beyond the smallest and largest that the
    model has seen.
    """
    shots = training.prepare_shots(scoring.distinct_shots(spark, folder))
    states = training.prepare_states(read_table(spark, folder, "state_samples"))
    result = None
    for model, names, learned, served in ((models.XG_MODEL, XG_FEATURES, shots, scoring.shot_features(spark, folder)),
                                          (models.WIN_MODEL, WIN_FEATURES, states, scoring.state_features(spark, folder))):
        known = _by_feature(learned, names, "_f_").groupBy("feature").agg(
            F.min("value").alias("training_min"), F.max("value").alias("training_max"), F.avg("value").alias("training_mean"))
        # One row per feature, so this side has a fixed size.
        found = _by_feature(served, names).join(F.broadcast(known), "feature").groupBy(
            "feature", "training_min", "training_max", "training_mean").agg(
            F.avg("value").alias("served_mean"), F.count("*").alias("n_served"),
            F.count_if((F.col("value") < F.col("training_min")) | (F.col("value") > F.col("training_max"))).alias("n_outside"))
        found = found.select(F.lit(model).alias("model"), "*", (F.col("n_outside") / F.col("n_served")).alias("share_outside"))
        result = found if result is None else result.union(found)
    return result


def real_match_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Both trained models judged on real match events, beside the goal rate and class shares they learned from."""
    (xg, _), (win, _) = models.both_models(spark, folder)
    learned = models.split_shots(spark, folder).filter("split = 'train'")
    shots = materialize(training.prepare_shots(shot_training_rows(kept_events(spark, folder))))
    of_xg = training.evaluate_xg(xg, learned, shots)
    learned = read_table(spark, folder, "state_samples").filter(training.split_column(F.col("match_id")) == "train")
    states = materialize(training.prepare_states(state_training_rows(spark, folder)))
    of_win = training.evaluate_win(win, learned, states)
    measures = ["log_loss", "brier_score", "baseline_log_loss", "baseline_brier_score"]
    rows = [(name, n, *(found[c] for c in measures)) for name, n, found in (
        (models.XG_MODEL, shots.count(), of_xg), (models.WIN_MODEL, states.count(), of_win))]
    return spark.createDataFrame(rows, "model string, n_rows long, " + ", ".join(f"{c} double" for c in measures))


def xg_model_promotion(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Train a challenger on real shots and let it serve only if it beats the current xG model on unseen matches.

    The challenger is stored with its feature order and metadata. Beside it,
    ``<name>-serving`` records which model is to serve. ``params`` replaces the
    training settings. Without shots in test matches the current model serves.
    """
    current, meta = models.xg_model(spark, folder)
    shots = materialize(training.prepare_shots(shot_training_rows(kept_events(spark, folder)))
                        .withColumn("split", training.split_column(F.col("match_id"))))
    learned, test = shots.filter("split = 'train'"), shots.filter("split = 'test'")
    challenger = training.train_xg(learned, params=params)
    n_learned, n_test = learned.count(), test.count()
    ours, theirs = (evaluation.binary_metrics(m.score(test, "_p"), "_p", "is_goal").first() for m in (current, challenger))
    promoted = n_test > 0 and theirs["log_loss"] < ours["log_loss"]

    store, name = models.model_store(spark), models._name("xg_challenger", folder)
    store.save(name, challenger, training.metadata_record(
        "xg_challenger", meta["model_type"], "shot_training_table", n_learned, n_test,
        {"log_loss": theirs["log_loss"], "brier_score": theirs["brier_score"]}))
    serving = name if promoted else models._name(models.XG_MODEL, folder)
    spark.createDataFrame([(json.dumps({"serving": serving}),)], "value string").write.mode("overwrite").text(store.path(f"{name}-serving"))
    return spark.createDataFrame(
        [("current", int(meta["training_rows"]), n_test, ours["log_loss"], ours["brier_score"], not promoted),
         ("challenger", n_learned, n_test, theirs["log_loss"], theirs["brier_score"], promoted)],
        "model string, training_rows long, test_rows long, log_loss double, brier_score double, serving boolean")
