"""Feed audits and training tables built from real match events.

Ordered rules (previous or next event of a match, earlier copies of an ID)
use ``KeyedScan``, so a hot match or a hot ID is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import XG_FEATURES, same_text
from pitchside.operators import dedupe, scoring, stats
from pitchside.operators.scan import KeyedScan
from pitchside.plans.events import EVENT_KEY, kept_events, results_of
from pitchside.plans.scoring import state_features_of
from pitchside.session import materialize, scratch_path
from pitchside.sources import sinks
from pitchside.sources.tables import match_events

COUNTED_TYPES = ["goal", "shot", "foul", "corner", "card"]


def same_play(prefix: str) -> Column:
    """Whether the neighbouring event (columns with ``prefix``) has the team, player and minute of this one."""
    return (same_text(F.col(f"{prefix}_team"), F.col("team")) & same_text(F.col(f"{prefix}_player"), F.col("player"))
            & F.col(f"{prefix}_minute").eqNullSafe(F.col("minute")))


def _off(c: str):
    """A coordinate that is missing or outside the 0-100 pitch."""
    return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 100)


def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per logged event and feed-contract rule it breaks."""
    events = materialize(dedupe.distinct_arrivals(match_events(spark, folder)))
    teams = stats.infer_teams(dedupe.dedupe_events(events)).select("match_id", "home_team", "away_team")

    by_match = KeyedScan(events, "match_id", ["seq"])
    prev = by_match.scan(prev={"_p_type": F.col("event_type"), "_p_detail": F.col("detail"),
                               "_p_team": F.col("team"), "_p_player": F.col("player"),
                               "_p_minute": F.col("minute")})
    prev = KeyedScan.finish(prev)

    has_id = F.coalesce(F.col("event_id"), F.lit("")) != ""
    ids = prev.filter(has_id).withColumn("_ts", F.unix_micros("ingest_ts"))
    by_id = KeyedScan(ids, "event_id", ["_ts", "seq"])
    repeated = KeyedScan.finish(by_id.scan(prev={"_p_seq": F.col("seq")})) \
        .filter(F.col("_p_seq").isNotNull()).select("seq", F.lit(True).alias("_repeated"))

    rows = prev.join(teams, "match_id", "left").join(repeated, "seq", "left")
    paired = ((F.col("_p_type") == "shot") & (F.col("_p_detail") == "on_target")
              & same_play("_p"))
    team = F.coalesce(F.col("team"), F.lit(""))
    checks = {
        "goal_without_shot": (F.col("event_type") == "goal") & ~F.coalesce(paired, F.lit(False)),
        "off_pitch": _off("x") | _off("y"),
        "unknown_type": ~F.coalesce(F.col("event_type").isin(*COUNTED_TYPES), F.lit(False)),
        "unknown_detail": ((F.col("event_type") == "shot")
                           & ~F.coalesce(F.col("detail").isin("on_target", "off_target"), F.lit(False)))
        | ((F.col("event_type") == "card")
           & ~F.coalesce(F.col("detail").isin("yellow", "red"), F.lit(False))),
        "third_team": (team != "") & (team != F.coalesce(F.col("home_team"), F.lit("")))
        & (team != F.coalesce(F.col("away_team"), F.lit(""))),
        "missing_player": F.coalesce(F.col("player"), F.lit("")) == "",
        "repeated_id": F.coalesce(F.col("_repeated"), F.lit(False)),
    }
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()]),
                      lambda r: r.isNotNull())
    return rows.select("seq", "match_id", F.explode(broken).alias("rule"))


def feed_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per rule, with the number of matches affected."""
    audit = feed_audit(spark, folder)
    return audit.groupBy("rule").agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                     F.count_distinct("match_id").cast("long").alias("n_matches"))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event IDs delivered more than once: copies, matches, time span and copies dropped."""
    arrivals = dedupe.distinct_arrivals(match_events(spark, folder).select(EVENT_KEY)) \
        .filter(F.coalesce(F.col("event_id"), F.lit("")) != "")
    kept = kept_events(spark, folder, EVENT_KEY).filter(F.coalesce(F.col("event_id"), F.lit("")) != "")
    copies = arrivals.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("match_id").alias("n_matches"),
        F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts"))
    n_kept = kept.groupBy("event_id").agg(F.count(F.lit(1)).alias("_kept"))
    out = copies.filter(F.col("n_copies") >= 2).join(n_kept, "event_id", "left")
    return out.select("event_id", F.col("n_copies").cast("long"), F.col("n_matches").cast("long"),
                      "first_ts", "last_ts",
                      (F.col("n_copies") - F.coalesce(F.col("_kept"), F.lit(0))).cast("long")
                      .alias("n_dropped"))


def dedupe_ttl_sweep(spark: SparkSession, folder: str, hours: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """Redeliveries that dedupe windows of different length drop or let through, to choose the window.

    ``n_other_match`` counts dropped arrivals of another match than the kept
    copy before them: separate events lost to a reused ID. Only IDs that came
    more than once are compared.
    """
    arrivals = dedupe.distinct_arrivals(match_events(spark, folder).select("seq", "event_id", "match_id", "ingest_ts"))
    arrivals = arrivals.filter("event_id <> ''")
    reused = arrivals.groupBy("event_id").count().filter("count > 1").select("event_id")
    copies = materialize(arrivals.join(reused, "event_id", "left_semi").select(arrivals.columns))
    ids = reused.count()
    before = Window.partitionBy("event_id").orderBy("ingest_ts", "seq", "match_id")
    rows = None
    for window in hours:
        kept = dedupe.dedupe_events(copies, window * 3600).select("seq", F.lit(True).alias("kept"))
        marked = copies.join(kept, "seq", "left").withColumn(
            "last_match", F.last(F.when(F.col("kept"), F.struct("match_id")), ignorenulls=True).over(before))
        other = ~F.col("match_id").eqNullSafe(F.col("last_match.match_id"))
        row = marked.agg(F.lit(window).alias("window_hours"), (F.count("kept") - ids).alias("n_kept"),
                         F.count_if(F.col("kept").isNull()).alias("n_dropped"),
                         F.count_if(F.col("kept").isNull() & other).alias("n_other_match"))
        rows = row if rows is None else rows.union(row)
    return rows


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, events that arrived after an event of a later minute, and the largest gap.

    With M the running maximum minute including the current event, an event
    is late exactly when M is larger than its own minute, and M - minute is
    its lag.
    """
    scan = KeyedScan(kept_events(spark, folder, [*EVENT_KEY, "minute"]), "match_id", ["seq"])
    running = KeyedScan.finish(scan.scan(maxes={"_max_minute": F.col("minute")}))
    lag = F.col("_max_minute") - F.col("minute")
    late = running.filter(lag > 0)
    return late.groupBy("match_id").agg(F.count(F.lit(1)).cast("long").alias("n_late"),
                                        F.max(lag).cast("long").alias("max_lag"))


def match_hot_spots(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` matches with the most counted events (a top-k report)."""
    counts = materialize(kept_events(spark, folder, EVENT_KEY).groupBy("match_id").agg(F.count(F.lit(1)).alias("n_events")))
    total = int(counts.agg(F.sum("n_events")).first()[0] or 0)
    top = counts.orderBy(F.col("n_events").desc(), F.col("match_id")).limit(k)
    # The window runs over the k rows of the top-k only.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_events").desc(), F.col("match_id"))).cast("int"))
    return ranked.select("match_id", F.col("n_events").cast("long"),
                         (F.col("n_events") / F.lit(float(total) if total else 1.0)).alias("share"),
                         "rank")


SHOT_TRAINING_COLUMNS = ["match_id", "seq", "x", "y", "distance", "angle", "shot_type_foot",
                         "shot_type_header", "shot_type_freekick", "shot_type_penalty",
                         "defenders", "is_strong_foot", "is_goal"]


def shot_training_rows(kept: DataFrame) -> DataFrame:
    """Labelled xG rows: every shot (positive when its goal follows) and every unpaired goal."""
    scan = KeyedScan(kept, "match_id", ["seq"])
    cols = {"type": F.col("event_type"), "team": F.col("team"), "player": F.col("player"),
            "minute": F.col("minute")}
    around = KeyedScan.finish(scan.scan(prev={f"_p_{k}": v for k, v in cols.items()},
                                        nxt={f"_n_{k}": v for k, v in cols.items()}))

    scored_next = F.coalesce((F.col("_n_type") == "goal") & same_play("_n"), F.lit(False))
    paired_goal = F.coalesce((F.col("_p_type") == "shot") & same_play("_p"), F.lit(False))
    is_shot = F.col("event_type") == "shot"
    is_goal = F.col("event_type") == "goal"
    rows = around.filter(is_shot | (is_goal & ~paired_goal)).withColumn(
        "is_goal", F.when(is_goal, F.lit(1)).otherwise(scored_next.cast("int")))
    x = F.coalesce(F.col("x"), F.lit(scoring.SERVING_X))
    y = F.coalesce(F.col("y"), F.lit(scoring.SERVING_Y))
    feats = dict(zip(["x", "y", "distance", "angle", "shot_type", "shot_type_foot",
                      "shot_type_header", "shot_type_freekick", "shot_type_penalty", "defenders",
                      "is_strong_foot"], scoring.shot_feature_columns(x, y, F.col("detail"))))
    out = rows.select("match_id", "seq", "is_goal", *[feats[f].alias(f) for f in XG_FEATURES])
    for c in ("x", "y", "distance", "angle"):
        out = out.withColumn(c, F.round(c, 2))
    return out.select(*SHOT_TRAINING_COLUMNS)


def shot_training_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Labelled xG training rows from real events, written as a headered CSV table."""
    rows = materialize(shot_training_rows(kept_events(spark, folder)))
    sinks.write_csv_with_header(rows, output or scratch_path(spark, "shot_training_table"))
    return rows


def state_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    kept = materialize(kept_events(spark, folder))
    snaps = stats.running_stats(kept)
    results = results_of(kept).select("match_id", "result")
    return state_features_of(snaps).join(results, "match_id", "left")


def state_training_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every snapshot's win features labelled with its match's final result, written as CSV."""
    rows = materialize(state_training_rows(spark, folder))
    sinks.write_csv_with_header(rows, output or scratch_path(spark, "state_training_table"))
    return rows


def state_training_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One labelled state per match, picked by a hash of (seed, match, seq).

    A partial aggregation (min by hash), so it is skew-safe and independent of
    partitioning; every snapshot of a match can be the one picked.
    """
    rows = state_training_rows(spark, folder)
    keep = ["match_id", "seq", "minute", "home_goals", "away_goals", "goal_diff", "home_shots",
            "away_shots", "shot_diff", "home_red", "away_red", "result"]
    pick = F.xxhash64(F.lit(seed), F.col("match_id"), F.col("seq"))
    chosen = rows.groupBy("match_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in keep if c != "match_id"]),
                 F.struct(pick, F.col("seq"))).alias("_r"))
    return chosen.select("match_id", "_r.*")
