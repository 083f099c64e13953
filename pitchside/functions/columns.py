"""Column expressions shared by the batch and streaming operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Per-side counters of a match: (counter name, event type, required detail or None).
# Comparisons are exact and case-sensitive; a goal does not add a shot.
COUNTER_RULES = [
    ("goals", "goal", None),
    ("shots", "shot", None),
    ("shots_on_target", "shot", "on_target"),
    ("fouls", "foul", None),
    ("corners", "corner", None),
    ("yellow_cards", "card", "yellow"),
    ("red_cards", "card", "red"),
]
COUNTERS = [name for name, _, _ in COUNTER_RULES]
SIDE_COUNTERS = [f"{side}_{name}" for name in COUNTERS for side in ("home", "away")]

# Column order of a statistics snapshot.
STATS_COLUMNS = ["match_id", "minute", "home_team", "away_team", *SIDE_COUNTERS, "updated_at"]

# The ten expected-goals features in model input order.
XG_FEATURES = ["x", "y", "distance", "angle", "shot_type_foot", "shot_type_header",
               "shot_type_freekick", "shot_type_penalty", "defenders", "is_strong_foot"]

# The seventeen win-probability features in model input order.
WIN_FEATURES = ["minute", "home_goals", "away_goals", "goal_diff", "home_shots", "away_shots",
                "home_shots_on_target", "away_shots_on_target", "shot_diff", "home_corners",
                "away_corners", "home_fouls", "away_fouls", "home_yellow", "away_yellow",
                "home_red", "away_red"]

# Result classes of the win-probability model, in the order of its output struct.

# Shot types, checked in this order as case-sensitive substrings of the detail text.
SHOT_TYPE_ORDER = ["header", "freekick", "penalty"]
SHOT_TYPES = ["foot", "header", "freekick", "penalty"]

# Characters an event ID may not contain, and its longest allowed length in UTF-8 bytes.
EVENT_ID_FORBIDDEN = r"[ \t\r\n:{}]"
EVENT_ID_MAX_BYTES = 128

RFC3339_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
RFC3339_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}"
                   r"(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$")


def counter_flags(event_type: Column, detail: Column) -> dict[str, Column]:
    """One 0/1 integer column per counter rule."""
    flags = {}
    for name, etype, required in COUNTER_RULES:
        cond = event_type == F.lit(etype)
        if required is not None:
            cond = cond & (detail == F.lit(required))
        flags[name] = F.coalesce(cond, F.lit(False)).cast("long")
    return flags


def same_text(a: Column, b: Column) -> Column:
    """Whether two texts are equal, null counting as ''."""
    return F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit(""))


def is_empty(c: Column) -> Column:
    """True for null or the empty string; white space is not trimmed."""
    return c.isNull() | (c == F.lit(""))


def utc_text(ts: Column) -> Column:
    """An instant as RFC 3339 text in UTC to the second, such as 2026-03-01T10:00:00Z."""
    return F.date_format(ts, RFC3339_SECONDS)


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text as a timestamp, or null when it is not a valid RFC 3339 instant."""
    return F.when(text.rlike(RFC3339_PATTERN), F.try_to_timestamp(F.upper(text)))


def invalid_event_id(event_id: Column) -> Column:
    """True for a supplied ID that is too long in bytes or holds a forbidden character."""
    return (~is_empty(event_id)) & (
        (F.octet_length(event_id) > F.lit(EVENT_ID_MAX_BYTES)) | event_id.rlike(EVENT_ID_FORBIDDEN))


def generated_event_id(*identity: Column) -> Column:
    """A stable generated ID: 'evt-' plus 32 lowercase hex digits of the row's identity."""
    return F.concat(F.lit("evt-"), F.md5(F.concat_ws("\u0001", F.lit("pitchside-event"), *identity)))


def shot_type(detail: Column) -> Column:
    """'header', 'freekick' or 'penalty' when found in the detail text, else 'foot'."""
    out = F.lit("foot")
    for name in reversed(SHOT_TYPE_ORDER):
        out = F.when(detail.contains(name), F.lit(name)).otherwise(out)
    return out


def distance_to_goal(x: Column, y: Column) -> Column:
    """Distance from (x, y) to the goal at (100, 50) on a 0-100 pitch."""
    return F.sqrt(F.pow(F.lit(100.0) - x, 2) + F.pow(F.lit(50.0) - y, 2))


def shot_angle(distance: Column) -> Column:
    """Opening angle in degrees, a function of distance alone."""
    return F.degrees(F.atan2(F.lit(7.0), F.lit(1.05) * distance))


def geometric_xg(distance: Column, shot_type_col: Column, defenders: Column) -> Column:
    """Goal probability from shot geometry, rounded to 4 places.

    0.5 * exp(-d/25) * atan2(7.32*100/105, 1.05*d) / (pi/2); x0.7 for a header,
    x0.4 for a free kick, 0.76 for a penalty; clipped to [0.01, 0.95]; then
    x max(0.2, 1 - 0.08 * defenders) with 2 defenders when unknown.
    """
    base = (F.lit(0.5) * F.exp(-distance / F.lit(25.0))
            * F.atan2(F.lit(7.32 * 100 / 105), F.lit(1.05) * distance) / F.lit(math.pi / 2))
    p = (F.when(shot_type_col == "penalty", F.lit(0.76))
         .when(shot_type_col == "header", base * F.lit(0.7))
         .when(shot_type_col == "freekick", base * F.lit(0.4))
         .otherwise(base))
    p = F.least(F.greatest(p, F.lit(0.01)), F.lit(0.95))
    p = p * F.greatest(F.lit(0.2), F.lit(1.0) - F.lit(0.08) * F.coalesce(defenders, F.lit(2)).cast("double"))
    return F.round(p, 4)


# Remaining-goals law of the formula win-probability scorer.
POISSON_HOME_RATE = 1.5
POISSON_AWAY_RATE = 1.3
POISSON_MAX_GOALS = 15
# The remaining goals move the difference by at most 19, so larger differences are settled.
GOAL_DIFF_SETTLED = 20


def win_probability_lookup(spark: SparkSession) -> DataFrame:
    """All outcomes of the remaining-goals law, keyed by the inputs that change them.

    Keys: ``minute_key`` 0..90 (the minute clamped), ``home_red_flag`` and
    ``away_red_flag`` (0/1) and ``goal_diff_key`` (-20..20). Values are the
    unrounded ``p_home_win``, ``p_draw`` and ``p_away_win``. The table has
    91 x 2 x 2 x 41 rows whatever the data size, so it is safe to broadcast.

    Built in two steps: the distribution of the change in goal difference for
    each (minute, red-card flags), from all 16 x 16 remaining-goal outcomes,
    then, for each current difference, the mass that ends above, at or below 0.
    """
    n = POISSON_MAX_GOALS + 1
    states = (spark.range(91 * 4)
              .select((F.col("id") % 91).alias("minute_key"),
                      ((F.col("id") / 91).cast("long") % 2).alias("home_red_flag"),
                      ((F.col("id") / 182).cast("long") % 2).alias("away_red_flag")))
    r = F.least(F.greatest((F.lit(90.0) - F.col("minute_key")) / F.lit(90.0), F.lit(0.0)), F.lit(1.0))
    outcomes = states.select("*", (r * POISSON_HOME_RATE).alias("lh"), (r * POISSON_AWAY_RATE).alias("la"),
                             F.explode(F.sequence(F.lit(0), F.lit(n * n - 1))).alias("i"))
    h = (F.col("i") / n).cast("int")
    a = (F.col("i") % n).cast("int")
    mass = (F.exp(-F.col("lh")) * F.pow(F.col("lh"), h) / F.factorial(h)
            * F.exp(-F.col("la")) * F.pow(F.col("la"), a) / F.factorial(a))
    home_red = F.col("home_red_flag") == 1
    away_red = F.col("away_red_flag") == 1
    h2 = F.when(home_red, F.floor(F.lit(0.6) * h)).otherwise(h)
    a2 = F.when(home_red, F.floor(F.lit(1.3) * a)).otherwise(a)
    h3 = F.when(away_red, F.floor(F.lit(1.3) * h2)).otherwise(h2)
    a3 = F.when(away_red, F.floor(F.lit(0.6) * a2)).otherwise(a2)
    state_keys = ["minute_key", "home_red_flag", "away_red_flag"]
    change = (outcomes.groupBy(*state_keys, (h3 - a3).cast("long").alias("change"))
              .agg(F.sum(mass).alias("mass")))
    diffs = states.select(*state_keys, F.explode(F.sequence(
        F.lit(-GOAL_DIFF_SETTLED).cast("long"), F.lit(GOAL_DIFF_SETTLED).cast("long"))).alias("goal_diff_key"))
    final = F.col("goal_diff_key") + F.col("change")
    sums = diffs.join(change, state_keys).groupBy(*state_keys, "goal_diff_key").agg(
        F.sum(F.when(final > 0, F.col("mass")).otherwise(0.0)).alias("hw"),
        F.sum(F.when(final == 0, F.col("mass")).otherwise(0.0)).alias("dr"),
        F.sum(F.when(final < 0, F.col("mass")).otherwise(0.0)).alias("aw"))
    total = F.col("hw") + F.col("dr") + F.col("aw")
    return sums.select(*state_keys, "goal_diff_key",
                       (F.col("hw") / total).alias("p_home_win"),
                       (F.col("dr") / total).alias("p_draw"),
                       (F.col("aw") / total).alias("p_away_win"))


def with_win_probability(df: DataFrame, minute: str = "minute", home_goals: str = "home_goals",
                         away_goals: str = "away_goals", home_red: str = "home_red",
                         away_red: str = "away_red") -> DataFrame:
    """Add unrounded ``p_home_win``, ``p_draw`` and ``p_away_win`` from the formula law.

    A broadcast join against the fixed-size outcome table; no shuffle of ``df``.
    """
    lookup = F.broadcast(win_probability_lookup(df.sparkSession))
    keyed = df.select(
        "*",
        F.least(F.greatest(F.col(minute).cast("long"), F.lit(0)), F.lit(90)).alias("_wp_minute"),
        (F.coalesce(F.col(home_red), F.lit(0)) > 0).cast("long").alias("_wp_hr"),
        (F.coalesce(F.col(away_red), F.lit(0)) > 0).cast("long").alias("_wp_ar"),
        F.least(F.greatest((F.coalesce(F.col(home_goals), F.lit(0))
                            - F.coalesce(F.col(away_goals), F.lit(0))).cast("long"),
                           F.lit(-GOAL_DIFF_SETTLED)), F.lit(GOAL_DIFF_SETTLED)).alias("_wp_gd"))
    joined = keyed.join(
        lookup,
        (keyed["_wp_minute"] == lookup["minute_key"]) & (keyed["_wp_hr"] == lookup["home_red_flag"])
        & (keyed["_wp_ar"] == lookup["away_red_flag"]) & (keyed["_wp_gd"] == lookup["goal_diff_key"]),
        "left")
    return joined.drop("_wp_minute", "_wp_hr", "_wp_ar", "_wp_gd", "minute_key", "home_red_flag",
                       "away_red_flag", "goal_diff_key")


def band(value: Column, steps: list[tuple[float, str]], base: str) -> Column:
    """Band a value by thresholds; each (lower bound, name) step is inclusive of its bound."""
    out = F.lit(base)
    for bound, name in steps:
        out = F.when(value >= F.lit(bound), F.lit(name)).otherwise(out)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(out)
