"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

A running total over ``Window.partitionBy(key).orderBy(seq)`` puts every row of
a key into one task. When one match holds a third of all events, that task
holds a third of the job. ``KeyedScan`` splits each key with more than
``chunk_rows`` rows into contiguous ranges of its order column (chunks), whose
edges are quantiles, so that they hold about equally many rows. Each chunk is scanned in its own task, and a small summary per chunk carries running
sums, maxima, first and last values, and the neighbouring rows across chunk
boundaries.

Both side tables (the hot keys and the per-chunk carries) have at most
``2 * total_rows / chunk_rows`` rows, whatever the number of keys, so they are
broadcast safely. Keys below the threshold form a single chunk, and their scan
is a plain window. When no key is hot (checked once on the bounded hot-key
table) the plan is that window alone; when some are, the partitioned rows are
checkpointed once, because the scan and the carries both read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import checkpoint_root

# Rows above which one key is split across several tasks; the session setting
# CHUNK_ROWS_SETTING overrides it.
DEFAULT_CHUNK_ROWS = 1_000_000
CHUNK_ROWS_SETTING = "pitchside.scan.chunkRows"

#: Most ranges of one key.
MAX_CHUNKS = 1_024

_HELPERS = ["_k", "_chunk"]


class KeyedScan:
    """Partition ``df`` by ``key`` (hot keys split into chunks) and order it by ``order``.

    ``order`` is a list of columns giving a total order within a key; its first
    column must be numeric, and chunks are contiguous ranges of it.
    """

    def __init__(self, df: DataFrame, key: str, order: list[str],
                 chunk_rows: int | None = None, sizes_from: DataFrame | None = None):
        """``sizes_from`` may be a cheaper superset of ``df`` (for example the
        input before deduplication) from which hot keys and their order range
        are measured; it only shapes the chunks, never the results."""
        if chunk_rows is None:
            chunk_rows = int(df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))
        self.key = key
        self.order = list(order)
        first = self.order[0]
        source = df if sizes_from is None else sizes_from
        pieces = F.least(F.ceil(F.col("_n") / F.lit(chunk_rows)), F.lit(MAX_CHUNKS)).cast("int")
        hot = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(chunk_rows)).select(key, pieces.alias("_k"))
        self.hot_keys = hot.select(key)
        # One small job: the hot table has at most total_rows / chunk_rows rows.
        self.has_hot = hot.limit(1).count() > 0
        self.window = Window.partitionBy(key, "_chunk").orderBy(*self.order)
        if not self.has_hot:
            # Every key is one chunk: a plain window, and the carry branches fold away.
            self.rows = df.select("*", F.lit(None).cast("int").alias("_k"), F.lit(0).alias("_chunk")).repartition(key)
            self.hot = F.lit(False)
            return
        # The edges between a key's chunks, from a sketch of its order column: one fewer than chunks.
        steps = F.array(*[F.lit(i / MAX_CHUNKS) for i in range(1, MAX_CHUNKS)])
        edges = F.transform(F.sequence(F.lit(1), F.col("_k") - 1), lambda i: F.get("_q", F.floor(i * MAX_CHUNKS / F.col("_k")).cast("int") - 1))
        sketched = (source.select(key, first).join(F.broadcast(hot), key)
                    .groupBy(key, "_k").agg(F.percentile_approx(first, steps, F.lit(10 * MAX_CHUNKS)).alias("_q"))
                    .select(key, "_k", edges.alias("_edges")))
        passed = F.size(F.filter("_edges", lambda edge: edge < F.col(first)))
        chunk = F.when(F.col("_k").isNull(), F.lit(0)).otherwise(passed)
        # The partitioned rows feed the scan and the per-chunk carries; checkpoint them once
        # (in the session's checkpoint folder) so the input is not computed twice.
        checkpoint_root(df.sparkSession)
        self.rows = (df.join(F.broadcast(sketched), on=key, how="left").withColumn("_chunk", chunk).drop("_edges")
                     .repartition(key, "_chunk").checkpoint())
        self.hot = F.col("_k").isNotNull()

    @property
    def running(self):
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self):
        return self.window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def scan(self, rows: DataFrame | None = None, *, sums: dict[str, Column] | None = None,
             maxes: dict[str, Column] | None = None, firsts: dict[str, Column] | None = None,
             lasts: dict[str, Column] | None = None, prev: dict[str, Column] | None = None,
             nxt: dict[str, Column] | None = None,
             whole_firsts: dict[str, Column] | None = None) -> DataFrame:
        """Add running aggregates per key in order, correct across chunk boundaries.

        - ``sums``: sum of the value over the key's rows up to and including this one.
        - ``maxes``: largest non-null value up to and including this row.
        - ``firsts`` / ``lasts``: first / last non-null value up to and including this row.
        - ``prev`` / ``nxt``: the value on the previous / next row of the key.
        - ``whole_firsts``: first non-null value over all rows of the key.

        ``rows`` defaults to ``self.rows`` and must keep its partitioning (add
        columns with ``select`` / window functions over ``self.window`` only).
        """
        rows = self.rows if rows is None else rows
        groups = {"s": sums or {}, "m": maxes or {}, "f": firsts or {}, "l": lasts or {},
                  "p": prev or {}, "n": nxt or {}, "w": whole_firsts or {}}
        value_cols = []
        names = {}
        for tag, specs in groups.items():
            for i, (out, expr) in enumerate(specs.items()):
                tmp = f"_v{tag}{i}"
                names[(tag, out)] = tmp
                value_cols.append(expr.alias(tmp))
        vals = rows.select("*", *value_cols)

        order_key = F.struct(*[F.col(c) for c in self.order])
        w, run, whole = self.window, self.running, self.whole

        local = [F.row_number().over(w).alias("_rn"), F.lead(F.lit(1)).over(w).alias("_has_next")]
        summary_aggs = []
        for (tag, out), tmp in names.items():
            v = F.col(tmp)
            nonnull_order = F.when(v.isNotNull(), order_key)
            if tag == "s":
                local.append(F.sum(v).over(run).alias(f"{tmp}_l"))
                summary_aggs.append(F.sum(v).alias(f"{tmp}_s"))
            elif tag == "m":
                local.append(F.max(v).over(run).alias(f"{tmp}_l"))
                summary_aggs.append(F.max(v).alias(f"{tmp}_s"))
            elif tag == "f":
                local.append(F.first(v, ignorenulls=True).over(run).alias(f"{tmp}_l"))
                summary_aggs.append(F.min_by(v, nonnull_order).alias(f"{tmp}_s"))
            elif tag == "l":
                local.append(F.last(v, ignorenulls=True).over(run).alias(f"{tmp}_l"))
                summary_aggs.append(F.max_by(v, nonnull_order).alias(f"{tmp}_s"))
            elif tag == "p":
                local.append(F.lag(v).over(w).alias(f"{tmp}_l"))
                summary_aggs.append(F.max_by(v, order_key).alias(f"{tmp}_s"))
            elif tag == "n":
                local.append(F.lead(v).over(w).alias(f"{tmp}_l"))
                summary_aggs.append(F.min_by(v, order_key).alias(f"{tmp}_s"))
            elif tag == "w":
                local.append(F.first(v, ignorenulls=True).over(whole).alias(f"{tmp}_l"))
                summary_aggs.append(F.min_by(v, nonnull_order).alias(f"{tmp}_s"))
        scanned = vals.select("*", *local)

        if not names:
            return scanned.drop("_rn", "_has_next")

        # Carries between chunks of hot keys; at most one row per chunk.
        summary = vals.filter(self.hot).groupBy(self.key, "_chunk").agg(*summary_aggs)
        sw = Window.partitionBy(self.key).orderBy("_chunk")
        before = sw.rowsBetween(Window.unboundedPreceding, -1)
        everything = sw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carry_cols = []
        for (tag, out), tmp in names.items():
            s = F.col(f"{tmp}_s")
            if tag == "s":
                c = F.sum(s).over(before)
            elif tag == "m":
                c = F.max(s).over(before)
            elif tag == "f":
                c = F.first(s, ignorenulls=True).over(before)
            elif tag == "l":
                c = F.last(s, ignorenulls=True).over(before)
            elif tag == "p":
                c = F.lag(s).over(sw)
            elif tag == "n":
                c = F.lead(s).over(sw)
            else:
                c = F.first(s, ignorenulls=True).over(everything)
            carry_cols.append(c.alias(f"{tmp}_c"))
        carries = summary.select(self.key, "_chunk", *carry_cols)
        joined = scanned.join(F.broadcast(carries), on=[self.key, "_chunk"], how="left")

        finals = []
        for (tag, out), tmp in names.items():
            lv, cv = F.col(f"{tmp}_l"), F.col(f"{tmp}_c")
            if tag == "s":
                fin = F.coalesce(cv, F.lit(0)) + F.coalesce(lv, F.lit(0))
            elif tag == "m":
                fin = F.greatest(cv, lv)
            elif tag == "f":
                fin = F.coalesce(cv, lv)
            elif tag == "l":
                fin = F.coalesce(lv, cv)
            elif tag == "p":
                fin = F.when(F.col("_rn") == 1, cv).otherwise(lv)
            elif tag == "n":
                fin = F.when(F.col("_has_next").isNull(), cv).otherwise(lv)
            else:
                fin = F.when(self.hot, cv).otherwise(lv)
            finals.append(fin.alias(out))
        drop = ["_rn", "_has_next"]
        for tmp in names.values():
            drop += [tmp, f"{tmp}_l", f"{tmp}_c"]
        return joined.select("*", *finals).drop(*drop)

    HELPERS = _HELPERS

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Remove the chunking helper columns."""
        return df.drop(*_HELPERS)
