"""Model jobs: splits, baselines, training, stored models, scoring and metrics.

Training jobs store their model under the session's checkpoint root, in a
folder named from the data folder and the training settings. Scoring jobs
load the stored model and train it first only when none is stored yet, the
way a serving process loads the model a training run left behind.
"""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import XG_FEATURES
from pitchside.operators import evaluation, scoring, stats, training
from pitchside.plans.events import kept_events
from pitchside.plans.scoring import distinct_shots, formula_states, geometric_xg_table
from pitchside.plans.scoring import state_features_of
from pitchside.session import checkpoint_root, scratch_path
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

XG_MODEL = "xg"
WIN_MODEL = "win_probability"
SHOT_SCHEMA = ("shot_id bigint, match_id string, x double, y double, distance double, "
               "angle double, shot_type_foot int, shot_type_header int, shot_type_freekick int, "
               "shot_type_penalty int, defenders int, is_strong_foot int, is_goal int")


def model_store(spark: SparkSession) -> training.ModelStore:
    return training.ModelStore(spark, f"{checkpoint_root(spark)}/pitchside/models")


def _name(kind: str, folder: str) -> str:
    return f"{kind}-{training.model_key(kind, folder, training.GBT_PARAMS, training.SEED)}"


def split_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled shots with their train/test split by match."""
    return distinct_shots(spark, folder).withColumn("split", training.split_column(F.col("match_id")))


def match_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled shots split into training and test sets by match, about 80 to 20."""
    return split_shots(spark, folder).select("shot_id", "match_id", "split")


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every test shot predicted with the training goal rate."""
    shots = split_shots(spark, folder)
    rate = training.mean_of(shots.filter(F.col("split") == "train"), F.col("is_goal").cast("double"))
    return shots.filter(F.col("split") == "test").select(
        "shot_id", "is_goal", F.lit(rate).alias("baseline_p"))


def training_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct labelled shots by shot_id (a top-n, not a sample)."""
    return distinct_shots(spark, folder).orderBy("shot_id").limit(n)


def goal_rate_by_shot_type(spark: SparkSession, folder: str) -> DataFrame:
    """Goal rate and shot count per shot type and overall."""
    shots = distinct_shots(spark, folder).withColumn("shot_type", scoring.shot_type_from_flags())
    rolled = shots.rollup("shot_type").agg(F.count(F.lit(1)).alias("n_shots"),
                                           F.avg(F.col("is_goal").cast("double")).alias("goal_rate"))
    return rolled.select(F.coalesce(F.col("shot_type"), F.lit("all")).alias("shot_type"),
                         F.col("n_shots").cast("long"), "goal_rate")


def result_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each result class among labelled match states."""
    states = read_table(spark, folder, "state_samples")
    counts = states.groupBy("result").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("result", F.col("n").cast("long"),
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def read_training_shots(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV training table of shots, read with an explicit schema."""
    return spark.read.schema(SHOT_SCHEMA).option("header", "true").csv(path)


def _train_xg(spark: SparkSession, folder: str) -> tuple[training.XgModel, dict]:
    """Train and store the xG model (read back through its CSV training table)."""
    store = model_store(spark)
    name = _name(XG_MODEL, folder)
    csv_path = scratch_path(spark, "xg_training_table")
    sinks.write_csv_with_header(distinct_shots(spark, folder).select(*SHOT_SCHEMA_COLUMNS), csv_path)
    shots = training.prepare_shots(read_training_shots(spark, csv_path)) \
        .withColumn("split", training.split_column(F.col("match_id")))
    train = shots.filter(F.col("split") == "train")
    test = shots.filter(F.col("split") == "test")
    model = training.train_xg(train)
    metrics = training.evaluate_xg(model, train, test)
    n_train, n_test = train.count(), test.count()
    meta = training.metadata_record(XG_MODEL, "GBTClassifier (binary, 200 rounds, depth 4)",
                                    "shot_samples", n_train, n_test, metrics)
    store.save(name, model, meta)
    return model, store.metadata(name)


SHOT_SCHEMA_COLUMNS = [c.split()[0] for c in SHOT_SCHEMA.split(", ")]


def _train_win(spark: SparkSession, folder: str) -> tuple[training.WinModel, dict]:
    store = model_store(spark)
    name = _name(WIN_MODEL, folder)
    states = training.prepare_states(read_table(spark, folder, "state_samples")) \
        .withColumn("split", training.split_column(F.col("match_id")))
    train = states.filter(F.col("split") == "train")
    test = states.filter(F.col("split") == "test")
    model = training.train_win(train)
    metrics = training.evaluate_win(model, train, test)
    meta = training.metadata_record(WIN_MODEL, "GBTClassifier (three one-against-rest, 200 rounds, depth 4)",
                                    "state_samples", train.count(), test.count(), metrics)
    store.save(name, model, meta)
    return model, store.metadata(name)


def xg_model(spark: SparkSession, folder: str, train_if_missing: bool = True):
    """The stored xG model and its metadata, training it when none is stored."""
    store = model_store(spark)
    name = _name(XG_MODEL, folder)
    model = store.load_xg(name)
    if model is None and train_if_missing:
        return _train_xg(spark, folder)
    return model, store.metadata(name)


def win_model(spark: SparkSession, folder: str, train_if_missing: bool = True):
    """The stored win-probability model and its metadata, training it when none is stored."""
    store = model_store(spark)
    name = _name(WIN_MODEL, folder)
    model = store.load_win(name)
    if model is None and train_if_missing:
        return _train_win(spark, folder)
    return model, store.metadata(name)


def both_models(spark: SparkSession, folder: str, train_if_missing: bool = True) -> list[tuple]:
    """The xG and the win-probability model with their metadata, trained side by side when missing.

    Training is a long row of short Spark jobs, so one model fills the pauses of the other.
    """
    def stored(find):
        return find(spark, folder, train_if_missing)

    with ThreadPool(2) as pool:
        return pool.map(inheritable_thread_target(spark)(stored), (xg_model, win_model))


def _metrics_row(spark: SparkSession, meta: dict, keys: list[str]) -> DataFrame:
    m = meta["metrics"]
    row = [int(meta["training_rows"]), int(meta["test_rows"]), *[float(m[k]) for k in keys]]
    schema = "training_rows bigint, test_rows bigint, " + ", ".join(f"{k} double" for k in keys)
    return spark.createDataFrame([tuple(row)], schema)


def xg_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the xG model, store it with its feature order and metadata, report test metrics."""
    _, meta = _train_xg(spark, folder)
    return _metrics_row(spark, meta, ["roc_auc", "log_loss", "brier_score", "baseline_log_loss",
                                      "baseline_brier_score"])


def win_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the three-class win model, store it with metadata, report test metrics."""
    _, meta = _train_win(spark, folder)
    return _metrics_row(spark, meta, ["log_loss", "brier_score", "baseline_log_loss",
                                      "baseline_brier_score"])


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' features by descending importance (mean over class models for win)."""
    rows = []
    for kind, (model, _) in zip((XG_MODEL, WIN_MODEL), both_models(spark, folder), strict=True):
        rows += [(kind, f, float(v)) for f, v in model.importances()]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata record per training run, as stored beside each model."""
    metas = [meta for _, meta in both_models(spark, folder)]
    rows = [(m["model_name"], m["model_type"], m["data_source"], int(m["training_rows"]),
             int(m["test_rows"]), int(m["random_seed"]), list(m["features"]),
             json.dumps(m["metrics"], sort_keys=True), m["trained_at"]) for m in metas]
    return spark.createDataFrame(rows, "model_name string, model_type string, data_source string, "
                                 "training_rows bigint, test_rows bigint, random_seed bigint, "
                                 "features array<string>, metrics string, trained_at string")


def shot_rows_with_features(kept: DataFrame) -> DataFrame:
    feats = scoring.shot_features(kept)
    return feats.select("match_id", "seq", *[F.col(f).cast("double").alias(f"_f_{f}")
                                             for f in XG_FEATURES])


def xg_scoring(spark: SparkSession, folder: str, train_if_missing: bool = True) -> DataFrame:
    """Every counted shot and goal scored with the trained xG model; null without one."""
    model, _ = xg_model(spark, folder, train_if_missing)
    shots = shot_rows_with_features(kept_events(spark, folder))
    if model is None:
        return shots.select("match_id", "seq", F.lit(None).cast("double").alias("xg"))
    return model.score(shots, "_p").select("match_id", "seq", F.round("_p", 4).alias("xg"))


def win_probability_scoring(spark: SparkSession, folder: str, train_if_missing: bool = True) -> DataFrame:
    """Every statistics snapshot scored with the trained win-probability model; null without one."""
    model, _ = win_model(spark, folder, train_if_missing)
    snaps = state_features_of(stats.running_stats(
        kept_events(spark, folder), sizes_from=read_table(spark, folder, "match_events")))
    if model is None:
        return snaps.select("match_id", "seq", *[F.lit(None).cast("double").alias(c)
                                                 for c in ("home_win", "draw", "away_win")])
    prepared = training.prepare_states(snaps)
    return model.score(prepared).select("match_id", "seq",
                                        F.round("p_home_win", 4).alias("home_win"),
                                        F.round("p_draw", 4).alias("draw"),
                                        F.round("p_away_win", 4).alias("away_win"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The trained xG model and the same model stored and loaded again, side by side."""
    trained, _ = _train_xg(spark, folder)
    loaded = model_store(spark).load_xg(_name(XG_MODEL, folder))
    shots = training.prepare_shots(distinct_shots(spark, folder))
    a = trained.score(shots, "xg_trained")
    b = loaded.score(a, "xg_loaded")
    return b.select("shot_id", "xg_trained", "xg_loaded")


def model_prediction_records(spark: SparkSession, folder: str, train_if_missing: bool = True) -> DataFrame:
    """Served predictions with the trained models instead of the formulas.

    The xG model scores every event row in place (no shuffle); its value is
    kept for shots and goals only and carried by the same snapshot scan. Without
    ``train_if_missing``, a model that isn't stored leaves its own values null.
    """
    (xg, _), (win, _) = both_models(spark, folder, train_if_missing)
    kept = kept_events(spark, folder)
    x = F.coalesce(F.col("x"), F.lit(scoring.SERVING_X))
    y = F.coalesce(F.col("y"), F.lit(scoring.SERVING_Y))
    feats = scoring.shot_feature_columns(x, y, F.col("detail"))
    by_name = {f: c for f, c in zip(["x", "y", "distance", "angle", "shot_type", *[
        f"shot_type_{t}" for t in ("foot", "header", "freekick", "penalty")], "defenders",
        "is_strong_foot"], feats)}
    with_feats = kept.select("*", *[by_name[f].cast("double").alias(f"_f_{f}") for f in XG_FEATURES])
    if xg is None:
        events = with_feats.withColumn("_model_xg", F.lit(None).cast("double"))
    else:
        events = xg.score(with_feats, "_model_xg")
    events = events.withColumn("_model_xg", F.when(scoring.is_shot(F.col("event_type")),
                                                   F.round("_model_xg", 4)))
    events = events.drop(*[f"_f_{f}" for f in XG_FEATURES])
    running = stats.running_stats(events, shot_xg=F.col("_model_xg"),
                                  sizes_from=read_table(spark, folder, "match_events"))
    if win is None:
        wp = F.lit(None).cast("struct<away_win:double,draw:double,home_win:double>")
        preds = scoring.prediction_records(running, wp)
    else:
        scored = win.score(training.prepare_states(
            running.withColumn("goal_diff", F.col("home_goals") - F.col("away_goals"))
            .withColumn("shot_diff", F.col("home_shots") - F.col("away_shots"))
            .withColumn("home_yellow", F.col("home_yellow_cards"))
            .withColumn("away_yellow", F.col("away_yellow_cards"))
            .withColumn("home_red", F.col("home_red_cards"))
            .withColumn("away_red", F.col("away_red_cards"))))
        preds = scoring.prediction_records(scored, scoring.win_probability_struct())
    preds = preds.select(*scoring.PREDICTION_COLUMNS)
    path = scratch_path(spark, "model_predictions")
    sinks.write_table(preds, f"{path}/records")
    stored = spark.read.parquet(f"{path}/records")
    sinks.LatestTable(spark, f"{path}/latest", "match_id", "seq").upsert(stored)
    return stored


def xg_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the geometric xG against actual goals."""
    return evaluation.roc_auc(geometric_xg_table(spark, folder), "xg", "is_goal")


def xg_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss of the geometric xG against actual goals."""
    return evaluation.binary_metrics(geometric_xg_table(spark, folder), "xg", "is_goal").select(
        "log_loss", F.col("n").cast("long"))


def xg_brier(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score of the geometric xG against actual goals."""
    return evaluation.binary_metrics(geometric_xg_table(spark, folder), "xg", "is_goal").select(
        "brier_score", F.col("n").cast("long"))


def win_probs() -> dict:
    """Probability column of each result class in formula-scored states."""
    return {"home_win": F.col("p_home_win"), "draw": F.col("p_draw"), "away_win": F.col("p_away_win")}


def win_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Three-class log loss of the formula win probabilities against actual results."""
    return evaluation.multiclass_metrics(formula_states(spark, folder), win_probs()).select(
        "log_loss", F.col("n").cast("long"))


def win_brier(spark: SparkSession, folder: str) -> DataFrame:
    """Three-class Brier score (summed over classes) of the formula win probabilities."""
    return evaluation.multiclass_metrics(formula_states(spark, folder), win_probs()).select(
        "brier_score", F.col("n").cast("long"))


def formula_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The formula scorers against constant baselines on the labelled tables.

    Each metric is one aggregate over its whole table; the four numbers per
    model are assembled into a two-row report.
    """
    shots = geometric_xg_table(spark, folder)
    rate = training.mean_of(shots, F.col("is_goal").cast("double"))
    xm = evaluation.binary_metrics(shots, "xg", "is_goal")
    xb = evaluation.binary_metrics(shots.withColumn("_b", F.lit(rate)), "_b", "is_goal")
    states = formula_states(spark, folder)
    shares = training.class_shares(states)
    wm = evaluation.multiclass_metrics(states, win_probs())
    wb = evaluation.multiclass_metrics(states, {c: F.lit(v) for c, v in shares.items()})

    rows = []
    for name, m, b in (("xg", xm, xb), ("win_probability", wm, wb)):
        mr, br = m.first(), b.first()
        rows.append((name, float(mr["log_loss"]), float(mr["brier_score"]),
                     float(br["log_loss"]), float(br["brier_score"])))
    out = spark.createDataFrame(rows, "model string, log_loss double, brier_score double, "
                                "baseline_log_loss double, baseline_brier_score double")
    return out.withColumn("beats_baseline", F.col("log_loss") < F.col("baseline_log_loss"))
