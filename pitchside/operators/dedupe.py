"""Removing redelivered events by global event ID.

Rule: arrivals are taken in order of ``ingest_ts``, then ``seq``, then
``match_id``. An arrival with a non-empty ``event_id`` is dropped when an
earlier *kept* arrival with the same ID (in any match) is less than ``ttl``
older; otherwise it is kept and restarts the window. Dropped copies never
extend the window, so copies at 0, 4 and 8 hours keep the first and the third.
Rows without an ID are always kept. Whole repeated rows (equal ``seq``) are one
arrival.

Plan: one shuffle on the dedupe key (ID-less rows get a key of their own, so
they spread evenly) and one sort. A window per key drops whole repeats and
splits arrivals into sessions (gaps of at least ``ttl``). One aggregation per
session, on the data as the shuffle left it, emits the session's first row
and, for the part of a session more than ``ttl`` after its start, the chain of
kept copies folded in order by a JVM-side ``aggregate``. The chain is
sequential by definition, so all copies of one ID meet in one task; nothing
is joined back, so the log is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import is_empty

DEFAULT_TTL_SECONDS = 6 * 3600


def dedupe_key(event_id: Column, seq: Column) -> Column:
    """The ID for non-empty IDs; a per-arrival key for ID-less rows, which never merge."""
    return F.when(is_empty(event_id), F.concat(F.lit("#"), seq.cast("string"))).otherwise(
        F.concat(F.lit("="), event_id))


def dedupe_events(events: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Keep one row per kept arrival, with the input's columns.

    ``events`` needs ``event_id``, ``seq``, ``match_id`` and ``ingest_ts``.
    """
    cols = events.columns
    ttl_us = int(ttl_seconds) * 1_000_000
    keyed = events.withColumn("_dk", dedupe_key(F.col("event_id"), F.col("seq")))

    w = Window.partitionBy("_dk").orderBy("ingest_ts", "seq", "match_id")
    ts_us = F.unix_micros(F.col("ingest_ts"))
    # Whole repeats sort next to each other; they are one arrival.
    flagged = keyed.select("*", ts_us.alias("_ts"), F.lag("seq").over(w).alias("_prev_seq"),
                           F.lag(ts_us).over(w).alias("_prev_ts"))
    flagged = flagged.filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
    new_session = F.col("_prev_ts").isNull() | ((F.col("_ts") - F.col("_prev_ts")) >= F.lit(ttl_us))
    flagged = flagged.withColumn(
        "_start", F.max(F.when(new_session, F.col("_ts"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_tail = (F.col("_ts") - F.col("_start")) >= F.lit(ttl_us)

    row = F.struct(*[F.col(c) for c in cols])
    arrival = F.struct(F.col("_ts"), F.col("seq"), F.col("match_id"))
    entry = F.struct(arrival.alias("at"), row.alias("row"))
    sessions = flagged.groupBy("_dk", "_start").agg(
        F.min_by(row, arrival).alias("_head"),
        F.collect_list(F.when(in_tail, entry)).alias("_tail"))
    # Tail arrivals in arrival order, then the chain: kept when at least ttl after the last kept.
    ordered = F.array_sort(F.col("_tail"), lambda a, b: F.when(a["at"] < b["at"], -1)
                           .when(a["at"] > b["at"], 1).otherwise(0))
    chain = F.aggregate(
        ordered,
        F.struct(F.col("_start").alias("last"), F.slice(F.col("_tail"), 1, 0).alias("kept")),
        lambda acc, x: F.when(x["at"]["_ts"] >= acc["last"] + F.lit(ttl_us),
                              F.struct(x["at"]["_ts"].alias("last"),
                                       F.concat(acc["kept"], F.array(x)).alias("kept")))
        .otherwise(acc))
    kept = F.concat(F.array(F.col("_head")), F.transform(chain["kept"], lambda x: x["row"]))
    return sessions.select(F.explode(kept).alias("_r")).select("_r.*")


def distinct_arrivals(events: DataFrame) -> DataFrame:
    """One row per distinct ``seq``; whole repeated rows collapse map-side first."""
    return events.dropDuplicates(["seq"])
