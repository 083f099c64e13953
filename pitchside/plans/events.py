"""Jobs over the event log: deduplication, statistics, teams, history and snapshots.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Jobs that publish a table write it under ``output`` (by default a
fresh folder under the session's checkpoint root) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import SIDE_COUNTERS, STATS_COLUMNS
from pitchside.operators import dedupe, stats
from pitchside.session import materialize, scratch_path
from pitchside.sources import sinks
from pitchside.sources.snapshots import decode_snapshots
from pitchside.sources.tables import match_events, read_table

EVENT_KEY = ["seq", "event_id", "match_id", "ingest_ts"]
#: All that final statistics need of an event.
STATS_INPUT = [*EVENT_KEY, "event_type", "team", "minute", "detail"]


def kept_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The counted events: the event log after removing redeliveries.

    Removal moves whole rows, so a job that needs few columns names them
    (``EVENT_KEY`` among them) and only those are read and shuffled.
    """
    return dedupe.dedupe_events(match_events(spark, folder).select(columns or "*"))


def saved_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored latest statistics, unreadable snapshots left out."""
    return decode_snapshots(read_table(spark, folder, "saved_snapshots"))


def event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Kept arrivals after removing redeliveries within six hours of the last kept copy."""
    return kept_events(spark, folder, EVENT_KEY)


def match_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score and statistics of every match, published as the latest-stats table."""
    table = sinks.LatestTable(spark, output or scratch_path(spark, "latest_stats"),
                              "match_id", "updated_at")
    return table.replace(stats.match_stats(kept_events(spark, folder, STATS_INPUT)))


def match_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Per-match counters over every distinct arrival, without removing redeliveries."""
    events = dedupe.distinct_arrivals(match_events(spark, folder))
    return stats.match_stats(events).drop("minute", "updated_at")


def team_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away team of each match from the order in which teams appear."""
    return stats.infer_teams(kept_events(spark, folder, STATS_INPUT)).select(
        "match_id", "home_team", "away_team", "third_team_events", "teamless_events")


def event_side_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted event marked as the home side's or not."""
    kept = materialize(kept_events(spark, folder, STATS_INPUT))
    teams = stats.infer_teams(kept).select("match_id", "home_team")
    tagged = kept.select("seq", "match_id", "team").join(teams, "match_id", "left")
    is_home = (F.coalesce(F.col("team"), F.lit("")) != "") & (F.col("team") == F.col("home_team"))
    return tagged.select("seq", "match_id", "team", "home_team",
                         F.coalesce(is_home, F.lit(False)).alias("is_home"))


def latest_match_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current minute, last event and update time of each match."""
    return stats.latest_state(kept_events(spark, folder))


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted event of each match, in arrival order."""
    return stats.event_history(kept_events(spark, folder))


def active_matches(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The set of matches with at least one counted event, written as the active-match table."""
    active = stats.active_matches(kept_events(spark, folder, EVENT_KEY))
    path = output or scratch_path(spark, "active_matches")
    sinks.write_table(active, path)
    return spark.read.parquet(path)


def running_snapshots(spark: SparkSession, folder: str,
                      chunk_rows: int | None = None) -> DataFrame:
    """One statistics snapshot per counted event, with the event's own fields kept."""
    return stats.running_stats(kept_events(spark, folder), chunk_rows,
                               sizes_from=match_events(spark, folder))


def running_stats(spark: SparkSession, folder: str, output: str | None = None,
                  chunk_rows: int | None = None) -> DataFrame:
    """Snapshots after every counted event, published as the JSON stats changelog."""
    snaps = materialize(
        running_snapshots(spark, folder, chunk_rows).select(*stats.RUNNING_STATS_COLUMNS))
    path = output or scratch_path(spark, "stats_changelog")
    value = F.to_json(F.struct(*[F.col(c) for c in STATS_COLUMNS]))
    sinks.write_messages(sinks.to_message(snaps, F.col("match_id"), value), path)
    return snaps


def resume_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Statistics continued from saved snapshots plus new events, as a new table version."""
    resumed = stats.resume_stats(saved_stats(spark, folder), kept_events(spark, folder))
    table = sinks.LatestTable(spark, output or scratch_path(spark, "latest_stats"),
                              "match_id", "updated_at")
    return table.replace(resumed.select(*STATS_COLUMNS))


def latest_stats_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge new snapshots into the stored latest-stats table: newest snapshot per match wins."""
    table = sinks.LatestTable(spark, output or scratch_path(spark, "latest_stats"),
                              "match_id", "seq")
    table.replace(saved_stats(spark, folder))
    snaps = running_snapshots(spark, folder).select(*STATS_COLUMNS, "seq")
    return table.upsert(snaps).select(*STATS_COLUMNS)


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Final score text and result class of each match."""
    return results_of(kept_events(spark, folder, STATS_INPUT))


def results_of(kept: DataFrame) -> DataFrame:
    """Final score text and result class of each match from its counted events."""
    final = stats.match_stats(kept)
    return final.select(
        "match_id", "home_team", "away_team",
        F.concat_ws(" - ", F.col("home_goals").cast("string"), F.col("away_goals").cast("string"))
        .alias("score"),
        F.when(F.col("home_goals") > F.col("away_goals"), "home_win")
        .when(F.col("home_goals") < F.col("away_goals"), "away_win").otherwise("draw").alias("result"))


def match_state_at_minute(spark: SparkSession, folder: str, minute: int = 45) -> DataFrame:
    """Statistics of every match counting only events up to a match minute, for replays and highlights.

    Teams are those of the whole match, so sides never swap between minutes.
    """
    later = F.col("minute") > minute
    by_then = kept_events(spark, folder, STATS_INPUT).withColumn("event_type", F.when(~later, F.col("event_type")))
    return stats.match_stats(by_then).select(
        "match_id", F.lit(minute).cast("long").alias("minute"), "home_team", "away_team", *SIDE_COUNTERS)


def snapshot_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-match snapshots decoded from JSON; unreadable ones skipped."""
    return saved_stats(spark, folder)


def match_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Active matches that have stored statistics, with the number listed."""
    active = kept_events(spark, folder, EVENT_KEY).select("match_id").distinct()
    stored = saved_stats(spark, folder)
    listed = stored.join(active, "match_id", "left_semi").select(
        "match_id", "home_team", "away_team", "home_goals", "away_goals", "minute")
    return stats.with_row_count(listed, "n_listed")


def stats_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Matches whose saved statistics differ from those recomputed from the event log."""
    saved = saved_stats(spark, folder)
    now = stats.match_stats(kept_events(spark, folder, STATS_INPUT))
    fields = ["home_team", "away_team", *SIDE_COUNTERS]
    s = saved.select("match_id", *[F.col(c).alias(f"s_{c}") for c in fields])
    n = now.select("match_id", *[F.col(c).alias(f"n_{c}") for c in fields])
    both = s.join(n, "match_id", "inner")
    n_diff = sum((~F.col(f"s_{c}").eqNullSafe(F.col(f"n_{c}"))).cast("int") for c in fields)
    return (both.select("match_id", n_diff.alias("n_diff"),
                        F.concat_ws(" - ", F.col("s_home_goals").cast("string"),
                                    F.col("s_away_goals").cast("string")).alias("goals_saved"),
                        F.concat_ws(" - ", F.col("n_home_goals").cast("string"),
                                    F.col("n_away_goals").cast("string")).alias("goals_now"))
            .filter(F.col("n_diff") > 0))
