"""Feed and service metrics from the request log, the event log and the message table.

These are the dashboard's quantities (request rates, latency percentiles,
pipeline counters) computed as windowed aggregations over tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import band, is_empty
from pitchside.operators import dedupe, ingest
from pitchside.operators.quantiles import exact_quantile
from pitchside.plans.ingest import distinct_events, intake
from pitchside.session import materialize
from pitchside.sources.tables import feed_messages, match_events, read_table

LATENCY_STEPS = [(0.1, "yellow"), (0.5, "red")]


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_log")


def request_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second rates per one-minute window, service, operation, model and outcome."""
    log = request_log(spark, folder)
    g = log.groupBy(F.window("ts", "1 minute").alias("w"), "service", "operation", "model", "outcome")
    return g.agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "service", "operation", "model", "outcome", F.col("n").cast("long"),
        (F.col("n") / F.lit(60.0)).alias("rate"))


def latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p95 of request duration per five-minute window, service, operation and model."""
    log = request_log(spark, folder).withColumn("window_start", F.window("ts", "5 minutes").start)
    keys = ["window_start", "service", "operation", "model"]
    q = exact_quantile(log, keys, "duration_ms", 0.95)
    return q.select(*keys, "n", F.col("quantile").alias("p95_ms"))


def latency_p95_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p95 per hour and service from a mergeable sketch (rank error well under 1%)."""
    log = request_log(spark, folder).filter(F.col("duration_ms").isNotNull())
    g = log.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "service")
    return g.agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.percentile_approx("duration_ms", 0.95, 10000).alias("p95_ms"))


def latency_bands(spark: SparkSession, folder: str) -> DataFrame:
    """p95 latency in seconds banded green, yellow (from 0.1 s) and red (from 0.5 s)."""
    p = latency_p95(spark, folder).withColumn("p95_s", F.col("p95_ms") / 1000.0)
    return p.select("window_start", "service", "operation", "model", "p95_s",
                    band(F.col("p95_s"), LATENCY_STEPS, "green").alias("band"))


def request_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, successes, errors and error rate per UTC day and service."""
    log = request_log(spark, folder)
    g = log.groupBy(F.to_date("ts").alias("day"), "service").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "error").alias("n_error"),
        F.count_if(F.col("outcome") != "ok").alias("n_not_ok"))
    return g.select("day", "service", F.col("n").cast("long"), F.col("n_ok").cast("long"),
                    F.col("n_error").cast("long"), (F.col("n_error") / F.col("n")).alias("error_rate"),
                    F.col("n_not_ok").cast("long"))


def service_error_status(spark: SparkSession, folder: str, red_from: int = 1) -> DataFrame:
    """When each service turned red, with ``red_from`` errors or more in five minutes, and when it recovered.

    Windows without requests are green. One row per unbroken stretch of one band.
    """
    log = request_log(spark, folder)
    seen = log.groupBy("service", F.window("ts", "5 minutes").alias("w")).agg(
        F.count("*").alias("n"), F.count_if(F.col("outcome") == "error").alias("errors"))
    in_order = Window.partitionBy("service").orderBy("start")
    seen = seen.select("service", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "n", "errors")
    quiet = (seen.withColumn("next", F.lead("start").over(in_order)).filter("next > end")
             .selectExpr("service", "end AS start", "next AS end", "0L AS n", "0L AS errors"))
    banded = seen.union(quiet).withColumn("band", F.when(F.col("errors") >= red_from, "red").otherwise("green"))
    turned = banded.withColumn("turned", (~F.col("band").eqNullSafe(F.lag("band").over(in_order))).cast("int"))
    return (turned.withColumn("stretch", F.sum("turned").over(in_order)).groupBy("service", "stretch", "band")
            .agg(F.min("start").alias("started_at"), F.max("end").alias("ended_at"),
                 F.sum("n").alias("n_requests"), F.sum("errors").alias("n_errors"))
            .select("service", "started_at", "ended_at", "band", "n_requests", "n_errors"))


def intake_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Pipeline counters: received, rejected, published, IDs generated, processed,
    duplicates, unparseable and predictions by model.

    The log is read twice, to count arrivals and to count what deduplication
    keeps; duplicates are the published events that it doesn't keep.
    """
    def counter(name: str, label: Column | str = "", value: Column | str = "n", when: Column | None = None) -> Column:
        label = F.lit(label) if isinstance(label, str) else label
        value = F.col(value) if isinstance(value, str) else value
        return F.when(F.lit(True) if when is None else when, F.struct(F.lit(name).alias("counter"), label.alias("label"), value.alias("value")))

    def counted(rows: DataFrame, *counters: Column) -> DataFrame:
        return rows.select(F.inline(F.array_compact(F.array(*counters))))

    events = distinct_events(spark, folder)
    arrivals = ingest.validate(events).groupBy(
        F.coalesce("event_type", F.lit("")).alias("type"), "reject_reason", is_empty(F.col("event_id")).alias("no_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    accepted = F.col("reject_reason").isNull()
    kept = dedupe.dedupe_events(intake(events).select("event_id", "seq", "match_id", "ingest_ts", "event_type")).groupBy(
        F.coalesce(F.col("event_type").isin("shot", "goal"), F.lit(False)).alias("shot")).agg(F.count(F.lit(1)).alias("n"))
    unparseable = ingest.parse_messages(feed_messages(spark, folder)).filter(~F.col("parse_ok")).agg(
        F.count(F.lit(1)).alias("n"))
    parts = (counted(arrivals, counter("received", F.col("type")), counter("rejected", F.col("reject_reason"), when=~accepted),
                     counter("published", when=accepted), counter("duplicate", when=accepted),
                     counter("ids_generated", when=accepted & F.col("no_id")))
             .unionByName(counted(kept, counter("processed"), counter("duplicate", value=-F.col("n")),
                                  counter("predictions", "win_probability"), counter("predictions", "xg", when=F.col("shot"))))
             .unionByName(counted(unparseable, counter("unparseable"))))
    return parts.groupBy("counter", "label").agg(F.sum("value").cast("long").alias("value")).filter(F.col("value") > 0)


def hourly_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals, counted events, distinct matches and duplicates per UTC hour."""
    arrivals = materialize(dedupe.distinct_arrivals(match_events(spark, folder))).withColumn(
        "hour", F.date_trunc("hour", "ingest_ts"))
    kept = dedupe.dedupe_events(arrivals)
    a = arrivals.groupBy("hour").agg(F.count(F.lit(1)).alias("arrivals"))
    m = arrivals.select("hour", "match_id").distinct().groupBy("hour").agg(
        F.count(F.lit(1)).alias("matches"))
    c = kept.groupBy("hour").agg(F.count(F.lit(1)).alias("counted"))
    out = a.join(m, "hour").join(c, "hour", "left")
    return out.select("hour", F.col("arrivals").cast("long"),
                      F.coalesce(F.col("counted"), F.lit(0)).cast("long").alias("counted"),
                      F.col("matches").cast("long"),
                      (F.col("arrivals") - F.coalesce(F.col("counted"), F.lit(0))).cast("long")
                      .alias("duplicates"))
