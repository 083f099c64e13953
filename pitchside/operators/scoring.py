"""Features and scores: expected goals per shot, win probability per snapshot.

Scorers are column expressions (the fixed formulas) or fitted MLlib pipelines;
every operator that scores accepts either kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import (SHOT_TYPES, distance_to_goal, geometric_xg, shot_angle,
                                         shot_type, with_win_probability)

SHOT_EVENT_TYPES = ["shot", "goal"]
# Serving defaults for a shot with no coordinates.
SERVING_X, SERVING_Y = 80.0, 50.0
# Defaults of the what-if scorer.
WHAT_IF_X, WHAT_IF_Y = 85.0, 50.0
SERVING_DEFENDERS = 2


def is_shot(event_type: Column) -> Column:
    """Shots and goals both get an xG value."""
    return event_type.isin(*SHOT_EVENT_TYPES)


def shot_feature_columns(x: Column, y: Column, detail: Column, mirror: bool = False) -> list[Column]:
    """The serving feature columns for a shot at (x, y) with the given detail text.

    ``mirror`` measures toward the nearer goal line (x becomes max(x, 100 - x)).
    """
    xs = F.greatest(x, F.lit(100.0) - x) if mirror else x
    dist = distance_to_goal(xs, y)
    stype = shot_type(detail)
    flags = [(stype == F.lit(t)).cast("int").alias(f"shot_type_{t}") for t in SHOT_TYPES]
    return [xs.alias("x"), y.alias("y"), dist.alias("distance"), shot_angle(dist).alias("angle"),
            stype.alias("shot_type"), *flags, F.lit(SERVING_DEFENDERS).alias("defenders"),
            (stype == F.lit("foot")).cast("int").alias("is_strong_foot")]


def shot_features(events: DataFrame, mirror: bool = False) -> DataFrame:
    """Shots and goals with the ten xG features; null x is 80 and null y is 50."""
    shots = events.filter(is_shot(F.col("event_type")))
    x = F.coalesce(F.col("x"), F.lit(SERVING_X))
    y = F.coalesce(F.col("y"), F.lit(SERVING_Y))
    return shots.select("match_id", "seq", "event_type",
                        *shot_feature_columns(x, y, F.col("detail"), mirror))


def event_xg(mirror: bool = False) -> Column:
    """Formula xG of an event row when it is a shot or goal, else null."""
    x = F.coalesce(F.col("x"), F.lit(SERVING_X))
    y = F.coalesce(F.col("y"), F.lit(SERVING_Y))
    xs = F.greatest(x, F.lit(100.0) - x) if mirror else x
    xg = geometric_xg(distance_to_goal(xs, y), shot_type(F.col("detail")), F.lit(SERVING_DEFENDERS))
    return F.when(is_shot(F.col("event_type")), xg)


def shot_type_from_flags() -> Column:
    """The shot type whose flag is 1 in a labelled shot row."""
    out = F.lit(None).cast("string")
    for t in reversed(SHOT_TYPES):
        out = F.when(F.col(f"shot_type_{t}") == 1, F.lit(t)).otherwise(out)
    return out


def labelled_shot_xg(shots: DataFrame) -> DataFrame:
    """Formula xG of labelled shots, from their stored distance, type and defenders."""
    return shots.withColumn("xg", geometric_xg(F.col("distance"), shot_type_from_flags(),
                                               F.col("defenders")))




def win_probability_struct(rounded: bool = True) -> Column:
    """The three class probabilities as a struct, rounded to 4 places."""
    def r(c):
        return F.round(F.col(c), 4) if rounded else F.col(c)
    return F.struct(r("p_away_win").alias("away_win"), r("p_draw").alias("draw"),
                    r("p_home_win").alias("home_win"))


def formula_win_probability(snapshots: DataFrame) -> DataFrame:
    """Snapshots with unrounded formula probabilities ``p_home_win``, ``p_draw``, ``p_away_win``."""
    return with_win_probability(snapshots, "minute", "home_goals", "away_goals",
                                "home_red_cards", "away_red_cards")


def score_text(home: Column, away: Column) -> Column:
    """Score text such as '2 - 1'."""
    return F.concat_ws(" - ", home.cast("string"), away.cast("string"))


PREDICTION_COLUMNS = ["match_id", "seq", "minute", "home_team", "away_team", "score", "last_shot_xg",
                      "home_xg", "away_xg", "win_probability"]


def prediction_records(snapshots: DataFrame, win_probability: Column | None = None) -> DataFrame:
    """Served predictions from snapshots that carry ``shot_xg``, ``home_xg`` and ``away_xg``.

    ``win_probability`` defaults to the formula law, rounded to 4 places.
    """
    if win_probability is None:
        snapshots = formula_win_probability(snapshots)
        win_probability = win_probability_struct()
    return snapshots.select(
        F.coalesce(F.col("match_id"), F.lit("unknown")).alias("match_id"), "seq", "minute",
        "home_team", "away_team", score_text(F.col("home_goals"), F.col("away_goals")).alias("score"),
        F.col("shot_xg").alias("last_shot_xg"), "home_xg", "away_xg",
        win_probability.alias("win_probability"))


def reset_xg_totals(running: DataFrame) -> DataFrame:
    """Served xG totals that restart after every non-shot event.

    On a shot or goal row each total is the previous row's total (0 after a
    non-shot row) plus this shot's xG for its side, rounded to 3 places at each
    step; non-shot rows have null totals. ``running`` is the running-statistics
    scan with xG, which carries these totals as ``reset_home_xg`` and
    ``reset_away_xg``.
    """
    return running.select("match_id", "seq", "shot_xg", F.col("reset_home_xg").alias("home_xg"),
                          F.col("reset_away_xg").alias("away_xg"))
