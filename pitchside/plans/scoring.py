"""Scoring jobs: features, formula scorers, running xG, predictions and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import (band, distance_to_goal, geometric_xg, same_text, shot_type,
                                         with_win_probability)
from pitchside.operators import scoring, stats
from pitchside.operators.scan import KeyedScan
from pitchside.plans.events import EVENT_KEY, STATS_INPUT, kept_events
from pitchside.session import materialize, scratch_path
from pitchside.sources import sinks
from pitchside.sources.tables import read_table

STATE_FEATURE_COLUMNS = ["match_id", "seq", "minute", "home_goals", "away_goals", "goal_diff",
                         "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target",
                         "shot_diff", "home_corners", "away_corners", "home_fouls", "away_fouls",
                         "home_yellow", "away_yellow", "home_red", "away_red"]

#: All that the features of a shot need of an event.
SHOT_INPUT = [*EVENT_KEY, "event_type", "detail", "x", "y"]


def distinct_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled shots, one row per shot_id (whole repeats collapse map-side)."""
    return read_table(spark, folder, "shot_samples").dropDuplicates(["shot_id"])


def running_with_xg(spark: SparkSession, folder: str, chunk_rows: int | None = None,
                    mirror: bool = False) -> DataFrame:
    """Snapshots after every counted event, carrying formula xG per shot and running totals."""
    return stats.running_stats(kept_events(spark, folder), chunk_rows, scoring.event_xg(mirror),
                               sizes_from=read_table(spark, folder, "match_events"))


def state_features_of(snapshots: DataFrame) -> DataFrame:
    """The seventeen win-probability features of each snapshot; missing values are 0."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    return snapshots.select(
        "match_id", "seq", z("minute").alias("minute"), z("home_goals").alias("home_goals"),
        z("away_goals").alias("away_goals"), (z("home_goals") - z("away_goals")).alias("goal_diff"),
        z("home_shots").alias("home_shots"), z("away_shots").alias("away_shots"),
        z("home_shots_on_target").alias("home_shots_on_target"),
        z("away_shots_on_target").alias("away_shots_on_target"),
        (z("home_shots") - z("away_shots")).alias("shot_diff"),
        z("home_corners").alias("home_corners"), z("away_corners").alias("away_corners"),
        z("home_fouls").alias("home_fouls"), z("away_fouls").alias("away_fouls"),
        z("home_yellow_cards").alias("home_yellow"), z("away_yellow_cards").alias("away_yellow"),
        z("home_red_cards").alias("home_red"), z("away_red_cards").alias("away_red"))


def shot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Counted shots and goals with the ten serving xG features."""
    return scoring.shot_features(kept_events(spark, folder, SHOT_INPUT))


def shot_features_mirrored(spark: SparkSession, folder: str) -> DataFrame:
    """Shot features measured toward the nearer goal line, with their formula xG."""
    feats = scoring.shot_features(kept_events(spark, folder, SHOT_INPUT), mirror=True)
    return feats.select("match_id", "seq", "x", "y", "distance", "angle", "shot_type",
                        geometric_xg(F.col("distance"), F.col("shot_type"), F.col("defenders"))
                        .alias("xg"))


def state_features(spark: SparkSession, folder: str) -> DataFrame:
    """Win-probability features of every statistics snapshot."""
    return state_features_of(stats.running_stats(
        kept_events(spark, folder), sizes_from=read_table(spark, folder, "match_events")))


def geometric_xg_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled shot scored with the geometric formula."""
    return scoring.labelled_shot_xg(distinct_shots(spark, folder)).select("shot_id", "xg", "is_goal")


def formula_states(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled match states with unrounded formula probabilities."""
    states = read_table(spark, folder, "state_samples")
    return with_win_probability(states, "minute", "home_goals", "away_goals", "home_red", "away_red")


def poisson_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled match state scored with the remaining-goals law."""
    return formula_states(spark, folder).select(
        "state_id", F.round("p_home_win", 4).alias("home_win"), F.round("p_draw", 4).alias("draw"),
        F.round("p_away_win", 4).alias("away_win"))


def what_if_xg(spark: SparkSession, folder: str) -> DataFrame:
    """xG of hypothetical shots with serving defaults (x 85, y 50, foot)."""
    q = read_table(spark, folder, "what_if_shots")
    x = F.coalesce(F.col("x"), F.lit(scoring.WHAT_IF_X))
    y = F.coalesce(F.col("y"), F.lit(scoring.WHAT_IF_Y))
    st = F.coalesce(F.col("shot_type"), F.lit("foot"))
    xg = geometric_xg(distance_to_goal(x, y), shot_type(st), F.lit(scoring.SERVING_DEFENDERS))
    return q.select("query_id", x.alias("x"), y.alias("y"), st.alias("shot_type"), xg.alias("xg"))


def running_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative home and away xG through every snapshot, as true running totals."""
    return running_with_xg(spark, folder).select("match_id", "seq", "shot_xg", "home_xg", "away_xg")


def running_xg_reset(spark: SparkSession, folder: str) -> DataFrame:
    """The served xG totals, which restart after every non-shot event."""
    return scoring.reset_xg_totals(running_with_xg(spark, folder))


def team_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Final home and away xG of each match, with its number of shots and goals."""
    return _final_xg(materialize(kept_events(spark, folder)), goal_once=False).withColumnRenamed(
        "n_chances", "n_shots")


def team_xg_goal_once(spark: SparkSession, folder: str) -> DataFrame:
    """Final xG per side, counting a scored chance once instead of for its shot and goal."""
    return _final_xg(materialize(kept_events(spark, folder)), goal_once=True)


def team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's record over all its matches: results, goals and expected goals, for and against."""
    kept = materialize(kept_events(spark, folder))
    final = stats.match_stats(kept).filter("match_id <> '' AND home_team <> '' AND away_team <> ''")
    both = final.join(_side_xg(kept, goal_once=False), "match_id")

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team").alias("team"),
                        F.col(f"{own}_goals").alias("scored"), F.col(f"{other}_goals").alias("conceded"),
                        F.col(f"{own}_xg").alias("xg"), F.col(f"{other}_xg").alias("other_xg"))

    played = both.select(F.inline(F.array(side("home", "away"), side("away", "home"))))
    return played.groupBy("team").agg(
        F.count("*").alias("played"), F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
        F.sum("xg").cast("double").alias("xg_for"), F.sum("other_xg").cast("double").alias("xg_against"))


def _final_xg(kept: DataFrame, goal_once: bool) -> DataFrame:
    """Final xG per match and side to three places."""
    return _side_xg(kept, goal_once).select(
        "match_id", F.round("home_xg", 3).cast("double").alias("home_xg"),
        F.round("away_xg", 3).cast("double").alias("away_xg"), "n_chances")


def _side_xg(kept: DataFrame, goal_once: bool) -> DataFrame:
    """Sum shot xG per match and side, sides as known when each shot happened; ``kept`` is read several times.

    The side rule needs only each match's home team and its first seq, which
    come from the per-team aggregation; no ordered scan of the whole match.
    """
    teams = stats.infer_teams(kept).select("match_id", "home_team", "home_first_seq")
    shots = kept.filter(scoring.is_shot(F.col("event_type")))
    if goal_once:
        shots = _paired_goals_removed(kept)
    shots = shots.withColumn("shot_xg", scoring.event_xg())
    sided = shots.join(teams, "match_id", "left")
    known = F.col("home_first_seq").isNotNull() & (F.col("seq") >= F.col("home_first_seq"))
    home_then = F.when(known, F.col("home_team")).otherwise(F.lit(""))
    to_home = F.coalesce(F.col("team") == home_then, F.lit(False))
    xg = F.col("shot_xg").cast("decimal(18,4)")
    per_match = sided.groupBy("match_id").agg(
        F.sum(F.when(to_home, xg)).alias("_h"), F.sum(F.when(~to_home, xg)).alias("_a"),
        F.count(F.lit(1)).alias("n_chances"))
    matches = kept.select("match_id").distinct()
    out = matches.join(per_match, "match_id", "left")
    return out.select("match_id",
                      F.coalesce(F.col("_h"), F.lit(0)).alias("home_xg"),
                      F.coalesce(F.col("_a"), F.lit(0)).alias("away_xg"),
                      F.coalesce(F.col("n_chances"), F.lit(0)).cast("long").alias("n_chances"))


def _paired_goals_removed(kept: DataFrame) -> DataFrame:
    """Shots and goals, minus each goal that directly follows its own shot."""
    scan = KeyedScan(kept, "match_id", ["seq"])
    prev = scan.scan(prev={"_p_type": F.col("event_type"), "_p_team": F.col("team"),
                           "_p_player": F.col("player"), "_p_minute": F.col("minute")})
    paired = ((F.col("event_type") == "goal") & (F.col("_p_type") == "shot")
              & same_text(F.col("_p_team"), F.col("team")) & same_text(F.col("_p_player"), F.col("player"))
              & F.col("_p_minute").eqNullSafe(F.col("minute")))
    out = prev.filter(scoring.is_shot(F.col("event_type")) & ~F.coalesce(paired, F.lit(False)))
    return KeyedScan.finish(out).select(*kept.columns)


def prediction_records_of(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.prediction_records(running_with_xg(spark, folder))


def prediction_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One served prediction per snapshot, upserted into the latest-predictions table."""
    preds = prediction_records_of(spark, folder).select(*scoring.PREDICTION_COLUMNS)
    path = f"{output or scratch_path(spark, 'predictions')}"
    sinks.write_table(preds, f"{path}/records")
    stored = spark.read.parquet(f"{path}/records")
    sinks.LatestTable(spark, f"{path}/latest", "match_id", "seq").upsert(stored)
    return stored


def latest_predictions_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The newest prediction per match, written as a new latest-predictions version."""
    table = sinks.LatestTable(spark, output or scratch_path(spark, "latest_predictions"),
                              "match_id", "seq")
    return table.upsert(prediction_records_of(spark, folder).select(*scoring.PREDICTION_COLUMNS))


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.latest_per_key(prediction_records_of(spark, folder)
                                .select(*scoring.PREDICTION_COLUMNS), "match_id", "seq")


def prediction_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Requested match IDs answered with their latest prediction or a placeholder."""
    lookups = read_table(spark, folder, "match_lookups")
    preds = latest_predictions(spark, folder).select(
        F.col("match_id").alias("_pid"), "score", "home_xg", "away_xg",
        F.col("win_probability.home_win").alias("home_win"))
    joined = lookups.join(preds, lookups["match_id"] == preds["_pid"], "left")
    missing = F.col("match_id").isNull() | (F.col("match_id") == "")
    status = (F.when(missing, "match_id required").when(F.col("_pid").isNotNull(), "ok")
              .otherwise("no predictions yet"))
    ok = status == F.lit("ok")
    return joined.select("lookup_id", "match_id", status.alias("status"),
                         *[F.when(ok, F.col(c)).alias(c) for c in ("score", "home_xg", "away_xg",
                                                                    "home_win")])


def match_stats_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Requested match IDs answered with their latest statistics or a status."""
    lookups = read_table(spark, folder, "match_lookups")
    final = stats.match_stats(kept_events(spark, folder, STATS_INPUT)).select(
        F.col("match_id").alias("_sid"), "home_team", "away_team", "home_goals", "away_goals",
        "minute")
    joined = lookups.join(final, lookups["match_id"] == final["_sid"], "left")
    missing = F.col("match_id").isNull() | (F.col("match_id") == "")
    status = (F.when(missing, "match_id required").when(F.col("_sid").isNotNull(), "ok")
              .otherwise("match not found"))
    ok = status == F.lit("ok")
    return joined.select("lookup_id", "match_id", status.alias("status"),
                         *[F.when(ok, F.col(c)).alias(c) for c in
                           ("home_team", "away_team", "home_goals", "away_goals", "minute")])


def prediction_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Served home-win probability and shot xG banded by the dashboard thresholds."""
    preds = prediction_records_of(spark, folder)
    return preds.select("match_id", "seq",
                        band(F.col("win_probability.home_win"), [(0.3, "yellow"), (0.6, "red")],
                             "green").alias("win_band"),
                        band(F.col("last_shot_xg"), [(0.15, "yellow"), (0.5, "red")], "green")
                        .alias("xg_band"))


def win_probability_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's formula probabilities through its snapshots, with the home-win swing."""
    preds = prediction_records_of(spark, folder).select(
        "match_id", "seq", "minute", "score", F.col("win_probability.home_win").alias("home_win"),
        F.col("win_probability.draw").alias("draw"),
        F.col("win_probability.away_win").alias("away_win"))
    scan = KeyedScan(preds, "match_id", ["seq"])
    out = scan.scan(prev={"_prev_home_win": F.col("home_win")})
    return KeyedScan.finish(out).select(
        "match_id", "seq", "minute", "score", "home_win", "draw", "away_win",
        F.abs(F.col("home_win") - F.col("_prev_home_win")).alias("swing"))


def latest_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Latest xG and home-win probability across all matches, and the active count.

    Global ``max_by`` aggregates: partial per task, one small final merge.
    """
    running = running_with_xg(spark, folder)
    preds = scoring.formula_win_probability(running)
    order = F.struct(F.col("ingest_ts"), F.col("seq"), F.col("match_id"))
    g = preds.agg(
        F.max_by(F.col("shot_xg"), F.when(F.col("shot_xg").isNotNull(), order)).alias("latest_xg"),
        F.max_by(F.round(F.col("p_home_win"), 4), order).alias("latest_home_win"),
        F.count_distinct("match_id").alias("active_matches"))
    return g.select("latest_xg", "latest_home_win", F.col("active_matches").cast("long"))


def match_xg_vs_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's goals beside its expected goals, per side."""
    kept = materialize(kept_events(spark, folder, [*STATS_INPUT, "x", "y"]))
    final = stats.match_stats(kept).select("match_id", "home_goals", "away_goals")
    xg = _final_xg(kept, goal_once=False).select("match_id", "home_xg", "away_xg")
    both = final.join(xg, "match_id", "left")
    return both.select("match_id", "home_goals", "away_goals", "home_xg", "away_xg",
                       (F.col("home_goals") - F.col("home_xg")).alias("home_diff"),
                       (F.col("away_goals") - F.col("away_xg")).alias("away_diff"))


def player_shot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shots, shots on target, goals and xG per team and player across all matches."""
    shots = kept_events(spark, folder).filter(scoring.is_shot(F.col("event_type")))
    shots = shots.withColumn("shot_xg", scoring.event_xg())
    g = shots.groupBy(F.coalesce(F.col("team"), F.lit("")).alias("team"),
                      F.coalesce(F.col("player"), F.lit("")).alias("player"))
    return g.agg(
        F.count_if(F.col("event_type") == "shot").cast("long").alias("shots"),
        F.count_if((F.col("event_type") == "shot") & (F.col("detail") == "on_target")).cast("long")
        .alias("on_target"),
        F.count_if(F.col("event_type") == "goal").cast("long").alias("goals"),
        F.round(F.sum(F.col("shot_xg").cast("decimal(18,4)")), 3).cast("double").alias("xg"),
        F.count_distinct("match_id").cast("long").alias("matches"))


def win_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted home-win probability against observed home-win share, by tenth."""
    states = formula_states(spark, folder).withColumn("hw", F.round("p_home_win", 4))
    b = F.least(F.floor(F.col("hw").cast("decimal(10,4)") * 10), F.lit(9)).cast("int")
    return states.groupBy(b.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("hw").alias("mean_predicted"),
        F.avg((F.col("result") == "home_win").cast("double")).alias("observed"))


def xg_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric xG against observed goal rate, by twentieth."""
    scored = geometric_xg_table(spark, folder)
    b = F.floor(F.col("xg").cast("decimal(10,4)") * 20).cast("int")
    return scored.groupBy(b.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("xg").alias("mean_xg"),
        F.avg(F.col("is_goal").cast("double")).alias("goal_rate"))
