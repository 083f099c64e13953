"""Per-match statistics: teams, counters, latest state, history and running snapshots.

Team rule: home is the team of the earliest counted event (by ``seq``) with a
non-empty team; away is the earliest non-empty team that differs from it; both
are '' until known. An event is home's when its team is non-empty and equals
the home team; anything else (empty, null, a third team) counts for away.

Final statistics never shuffle the event table on ``match_id`` alone. Events
are first aggregated per (match, team) with map-side partial aggregation, so a
match holding a large share of events is pre-aggregated in every task. Home and
away are then picked from that small table: the away team is the one whose
first appearance comes second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import (COUNTERS, SIDE_COUNTERS, counter_flags,
                                         utc_text)
from pitchside.operators.scan import KeyedScan
from pitchside.session import checkpoint_root

TEAM = "_team"


def _team_key() -> Column:
    return F.coalesce(F.col("team"), F.lit(""))


def per_team_summary(events: DataFrame) -> DataFrame:
    """One row per (match_id, team) with first seq, event count, counters and last event."""
    flags = counter_flags(F.col("event_type"), F.col("detail"))
    # Numeric buffers only, so this aggregation over every event stays a hash aggregate.
    return (events.withColumn(TEAM, _team_key())
            .groupBy("match_id", TEAM)
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_events"),
                 *[F.sum(flags[c]).alias(c) for c in COUNTERS],
                 F.max("seq").alias("last_seq"), F.max_by("minute", "seq").alias("last_minute"),
                 F.max_by("ingest_ts", "seq").alias("last_ingest_ts")))


def _with_sides(per_team: DataFrame) -> DataFrame:
    """Attach each match's home and away team (with their first seq) to its per-team rows."""
    w = Window.partitionBy("match_id")
    nonempty = F.col(TEAM) != F.lit("")
    home = F.min(F.when(nonempty, F.struct(F.col("first_seq"), F.col(TEAM).alias("team")))).over(w)
    out = per_team.withColumn("_home", home)
    away = F.min(F.when(nonempty & (F.col(TEAM) != F.col("_home.team")),
                        F.struct(F.col("first_seq"), F.col(TEAM).alias("team")))).over(w)
    return out.withColumn("_away", away)


def infer_teams(events: DataFrame) -> DataFrame:
    """Home and away team per match, with third-team and team-less event counts.

    Columns: match_id, home_team, away_team, home_first_seq, away_first_seq,
    third_team_events, teamless_events.
    """
    sided = _with_sides(per_team_summary(events))
    is_home = F.col(TEAM) == F.col("_home.team")
    is_away = F.col(TEAM) == F.col("_away.team")
    return sided.groupBy("match_id").agg(
        F.coalesce(F.first("_home.team"), F.lit("")).alias("home_team"),
        F.coalesce(F.first("_away.team"), F.lit("")).alias("away_team"),
        F.first("_home.first_seq").alias("home_first_seq"),
        F.first("_away.first_seq").alias("away_first_seq"),
        F.sum(F.when((F.col(TEAM) != "") & ~F.coalesce(is_home, F.lit(False))
                     & ~F.coalesce(is_away, F.lit(False)), F.col("n_events")).otherwise(0))
        .cast("long").alias("third_team_events"),
        F.sum(F.when(F.col(TEAM) == "", F.col("n_events")).otherwise(0)).cast("long")
        .alias("teamless_events"))


def match_stats(events: DataFrame) -> DataFrame:
    """Final statistics per match, in ``STATS_COLUMNS`` order."""
    sided = _with_sides(per_team_summary(events))
    is_home = F.coalesce(F.col(TEAM) == F.col("_home.team"), F.lit(False))
    aggs = []
    for c in COUNTERS:
        aggs.append(F.sum(F.when(is_home, F.col(c)).otherwise(0)).cast("long").alias(f"home_{c}"))
        aggs.append(F.sum(F.when(~is_home, F.col(c)).otherwise(0)).cast("long").alias(f"away_{c}"))
    out = sided.groupBy("match_id").agg(
        F.coalesce(F.first("_home.team"), F.lit("")).alias("home_team"),
        F.coalesce(F.first("_away.team"), F.lit("")).alias("away_team"),
        F.max_by("last_minute", "last_seq").alias("minute"),
        F.max_by("last_ingest_ts", "last_seq").alias("_last_ingest_ts"), *aggs)
    return out.select("match_id", "minute", "home_team", "away_team",
                      *SIDE_COUNTERS, utc_text(F.col("_last_ingest_ts")).alias("updated_at"))


def latest_state(events: DataFrame) -> DataFrame:
    """Minute, last event and update time per match from its largest seq."""
    last = F.max(F.struct(F.col("seq"), F.col("minute"), F.col("ingest_ts"), F.col("event_id"),
                          F.col("event_type"), F.col("team"), F.col("player"))).alias("_last")
    return events.groupBy("match_id").agg(last).select(
        "match_id", F.col("_last.minute").alias("minute"),
        F.col("_last.event_id").alias("last_event_id"),
        F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.team").alias("last_team"), F.col("_last.player").alias("last_player"),
        utc_text(F.col("_last.ingest_ts")).alias("updated_at"))


HISTORY_FIELDS = ["event_id", "minute", "event_type", "team", "player", "x", "y", "detail",
                  "timestamp"]


def event_history(events: DataFrame) -> DataFrame:
    """Every counted event of a match in seq order, as an array of structs.

    The result is one row per match, so a match's whole history is one value;
    this is the on-request history view, not part of any snapshot.
    """
    item = F.struct(F.col("seq"), *[F.col(c) for c in HISTORY_FIELDS])
    return (events.groupBy("match_id")
            .agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select("match_id", F.size("_items").cast("long").alias("n_events"),
                    F.transform("_items", lambda e: F.struct(*[e[c].alias(c) for c in HISTORY_FIELDS]))
                    .alias("events")))


def with_row_count(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its number of rows on every row.

    ``df`` is checkpointed to the session's checkpoint folder, counted, and
    the count added as a literal: one number passes through the driver, and no
    task gathers all rows as a global window would.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint()
    return stored.withColumn(name, F.lit(stored.count()).cast("long"))


def active_matches(events: DataFrame) -> DataFrame:
    """Distinct match IDs with the size of the set on every row."""
    return with_row_count(events.select("match_id").distinct(), "n_active")


def running_stats(events: DataFrame, chunk_rows: int | None = None,
                  shot_xg: Column | None = None, sizes_from: DataFrame | None = None) -> DataFrame:
    """One snapshot per event, from the events of its match with seq up to its own.

    Columns: match_id, seq, minute, event_type, home_team, away_team (as known
    then), the fourteen counters, updated_at, plus ``is_home`` (the event's
    side) and ``team``. The row with the largest seq equals ``match_stats``.

    One shuffle on (match, chunk). A hot match is split into chunks; its teams
    come from the per-team aggregation (bounded by the number of hot matches)
    and its counters carry across chunks.

    With ``shot_xg`` (an expression giving a shot's or goal's xG, null for
    other events) the same scan also carries ``home_xg`` and ``away_xg``: the
    xG goes home when the event's team equals the home team known then (even
    when both are empty). Sums are exact decimals, rounded once to 3 places.
    It also counts ``non_shot_events`` so far, which numbers the runs of
    consecutive shots, and gives the served totals that restart after every
    non-shot event (``reset_home_xg``, ``reset_away_xg``; null on non-shot
    rows). Each served total is the previous one plus the shot's xG rounded to
    3 places, so it equals the running sum of rounded steps minus that sum at
    the last non-shot row; that sum never decreases, so a running maximum over
    the non-shot rows finds it, in a second pass over the same partitions.
    """
    scan = KeyedScan(events, "match_id", ["seq"], chunk_rows, sizes_from)
    # Teams of hot matches from the already partitioned rows; one row per hot match.
    hot_teams = infer_teams(scan.rows.filter(scan.hot).drop(*KeyedScan.HELPERS))
    rows = scan.rows.join(F.broadcast(hot_teams.select(
        "match_id", F.col("home_team").alias("_h_home"), F.col("away_team").alias("_h_away"),
        F.col("home_first_seq").alias("_h_hseq"), F.col("away_first_seq").alias("_h_aseq"))),
        "match_id", "left")

    team = F.nullif(F.col("team"), F.lit(""))
    run, whole = scan.running, scan.whole
    # Single-chunk matches: teams from window passes over the match itself.
    rows = rows.select("*", F.first(team, ignorenulls=True).over(whole).alias("_w_home"),
                       F.first(team, ignorenulls=True).over(run).alias("_r_home"))
    away_cand = F.when(team.isNotNull() & (team != F.col("_w_home")), team)
    rows = rows.select("*", F.first(away_cand, ignorenulls=True).over(run).alias("_r_away"))

    hot = scan.hot
    home_final = F.when(hot, F.col("_h_home")).otherwise(F.coalesce(F.col("_w_home"), F.lit("")))
    home_then = F.when(hot, F.when(F.col("seq") >= F.col("_h_hseq"), F.col("_h_home")))\
        .otherwise(F.col("_r_home"))
    away_then = F.when(hot, F.when(F.col("seq") >= F.col("_h_aseq"), F.col("_h_away")))\
        .otherwise(F.col("_r_away"))
    rows = rows.select("*", (F.coalesce(F.col("team"), F.lit("")) == home_final)
                       .alias("_same"), home_then.alias("_home_then"), away_then.alias("_away_then"))
    is_home = (F.col("_same") & (home_final != F.lit("")))
    rows = rows.withColumn("is_home", is_home)

    flags = counter_flags(F.col("event_type"), F.col("detail"))
    sums = {}
    for c in COUNTERS:
        sums[f"home_{c}"] = F.when(F.col("is_home"), flags[c]).otherwise(F.lit(0).cast("long"))
        sums[f"away_{c}"] = F.when(F.col("is_home"), F.lit(0).cast("long")).otherwise(flags[c])
    extra = []
    if shot_xg is not None:
        rows = rows.withColumn("shot_xg", shot_xg)
        xg = F.col("shot_xg").cast("decimal(18,4)")
        to_home = F.coalesce(F.col("team") == F.coalesce(F.col("_home_then"), F.lit("")), F.lit(False))
        zero = F.lit(0).cast("decimal(18,4)")
        sums["_home_xg"] = F.when(to_home, F.coalesce(xg, zero)).otherwise(zero)
        sums["_away_xg"] = F.when(to_home, zero).otherwise(F.coalesce(xg, zero))
        sums["non_shot_events"] = F.col("shot_xg").isNull().cast("long")
        step = F.round(xg, 3)
        zero3 = F.lit(0).cast("decimal(18,3)")
        sums["_home_steps"] = F.when(to_home, F.coalesce(step, zero3)).otherwise(zero3)
        sums["_away_steps"] = F.when(to_home, zero3).otherwise(F.coalesce(step, zero3))
        shot_row = F.col("shot_xg").isNotNull()
        served = [F.when(shot_row, (F.col(f"_{side}_steps") - F.coalesce(F.col(f"_{side}_base"), zero3))
                         .cast("double")).alias(f"reset_{side}_xg") for side in ("home", "away")]
        extra = ["shot_xg", F.round(F.col("_home_xg"), 3).cast("double").alias("home_xg"),
                 F.round(F.col("_away_xg"), 3).cast("double").alias("away_xg"), "non_shot_events",
                 F.col("_home_xg").alias("exact_home_xg"), F.col("_away_xg").alias("exact_away_xg"),
                 *served]
    scanned = scan.scan(rows, sums=sums)
    if shot_xg is not None:
        not_shot = F.col("shot_xg").isNull()
        scanned = scan.scan(scanned, maxes={
            "_home_base": F.when(not_shot, F.col("_home_steps")),
            "_away_base": F.when(not_shot, F.col("_away_steps"))})
    out = scanned.select(
        "match_id", "seq", "minute", "event_type",
        F.coalesce(F.col("_home_then"), F.lit("")).alias("home_team"),
        F.coalesce(F.col("_away_then"), F.lit("")).alias("away_team"),
        *[F.col(c).cast("long").alias(c) for c in SIDE_COUNTERS],
        utc_text(F.col("ingest_ts")).alias("updated_at"), "is_home", "team", "ingest_ts",
        "event_id", "player", "x", "y", "detail", "timestamp", *extra)
    return out


#: What is carried of a match from one part of its events to the next.
CARRIED_COLUMNS = ["match_id", "seq", "minute", "home_team", "away_team", *SIDE_COUNTERS, "updated_at",
                   "exact_home_xg", "exact_away_xg"]


def continued_stats(events: DataFrame, carried: DataFrame, shot_xg: Column) -> DataFrame:
    """``running_stats`` for the next part of each match's events, on top of what is ``carried``.

    ``carried`` has ``CARRIED_COLUMNS``, a row for each match with earlier events
    (``seq`` may be null). A match's known teams stand before its new events as
    two events that count nothing, so the usual rule finds them.
    """
    seq = events.schema["seq"].dataType
    before = events.groupBy("match_id").agg(F.min("seq").alias("_first")).join(carried, "match_id")
    known = F.filter(F.array(F.struct((F.col("_first") - 2).cast(seq).alias("seq"), F.col("home_team").alias("team")),
                             F.struct((F.col("_first") - 1).cast(seq).alias("seq"), F.col("away_team").alias("team"))),
                     lambda t: t["team"] != "")
    teams = before.select("match_id", F.lit("").alias("event_type"), F.inline(known))
    marked = events.unionByName(teams, allowMissingColumns=True)
    added = carried.select("match_id", *[F.col(c).alias(f"_c_{c}") for c in (*SIDE_COUNTERS, "exact_home_xg", "exact_away_xg")])
    rows = running_stats(marked, shot_xg=shot_xg).filter("ingest_ts IS NOT NULL").join(added, "match_id", "left")

    def total(c: str) -> Column:
        return F.col(c) + F.coalesce(F.col(f"_c_{c}"), F.lit(0))
    xg = {f"{side}_xg": total(f"exact_{side}_xg") for side in ("home", "away")}
    return rows.select(
        "match_id", "seq", "minute", "event_type", "home_team", "away_team", *[total(c).alias(c) for c in SIDE_COUNTERS],
        "updated_at", "shot_xg", *[F.round(x, 3).cast("double").alias(name) for name, x in xg.items()],
        *[x.cast("decimal(28,4)").alias(f"exact_{name}") for name, x in xg.items()])


RUNNING_STATS_COLUMNS = ["match_id", "seq", "minute", "event_type", "home_team", "away_team",
                         *SIDE_COUNTERS, "updated_at"]


def resume_stats(saved: DataFrame, new_events: DataFrame) -> DataFrame:
    """Continue saved statistics with new events, as after a restart.

    ``saved`` has ``STATS_COLUMNS`` (one row per match). Saved non-empty teams
    are kept; a missing one is inferred from the new events, an away team
    having to differ from the home team. Counters add; minute and updated_at
    come from the last new event, else from the snapshot.
    """
    per_team = per_team_summary(new_events)
    saved_teams = saved.select("match_id", F.col("home_team").alias("_s_home"),
                               F.col("away_team").alias("_s_away"))
    pt = per_team.join(saved_teams, "match_id", "left")
    w = Window.partitionBy("match_id")
    nonempty = F.col(TEAM) != F.lit("")
    saved_home = F.nullif(F.col("_s_home"), F.lit(""))
    saved_away = F.nullif(F.col("_s_away"), F.lit(""))
    inferred_home = F.min(F.when(nonempty, F.struct(F.col("first_seq"), F.col(TEAM).alias("t")))).over(w)
    pt = pt.withColumn("_home", F.coalesce(saved_home, inferred_home["t"]))
    inferred_away = F.min(F.when(nonempty & (F.col(TEAM) != F.coalesce(F.col("_home"), F.lit(""))),
                                 F.struct(F.col("first_seq"), F.col(TEAM).alias("t")))).over(w)
    pt = pt.withColumn("_away", F.coalesce(saved_away, inferred_away["t"]))
    is_home = F.coalesce(F.col(TEAM) == F.col("_home"), F.lit(False))
    aggs = []
    for c in COUNTERS:
        aggs.append(F.sum(F.when(is_home, F.col(c)).otherwise(0)).cast("long").alias(f"_n_home_{c}"))
        aggs.append(F.sum(F.when(~is_home, F.col(c)).otherwise(0)).cast("long").alias(f"_n_away_{c}"))
    new = pt.groupBy("match_id").agg(F.first("_home").alias("_n_home"),
                                     F.first("_away").alias("_n_away"),
                                     F.max_by("last_minute", "last_seq").alias("_last_minute"),
                                     F.max_by("last_ingest_ts", "last_seq").alias("_last_ingest_ts"),
                                     *aggs)
    both = saved.join(new, "match_id", "full_outer")
    counters = [(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_n_{c}"), F.lit(0)))
                .cast("long").alias(c) for c in SIDE_COUNTERS]
    return both.select(
        "match_id",
        F.coalesce(F.col("_last_minute"), F.col("minute")).alias("minute"),
        F.coalesce(F.nullif(F.col("home_team"), F.lit("")), F.col("_n_home"), F.lit("")).alias("home_team"),
        F.coalesce(F.nullif(F.col("away_team"), F.lit("")), F.col("_n_away"), F.lit("")).alias("away_team"),
        *counters,
        F.coalesce(utc_text(F.col("_last_ingest_ts")), F.col("updated_at")).alias("updated_at"))
