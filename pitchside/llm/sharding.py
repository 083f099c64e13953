"""Shards of near-equal size whose groups stay together.

Longest-processing-time scheduling: groups, largest first, go to the shard
with the least load, which a heap finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.workers import stored

#: Bundles of whole groups that are scheduled one by one. Bounds what reaches
#: the driver: a number and a size for each, at any number of groups.
BUNDLES = 65_536
#: Rows that are numbered in one task, about.
BLOCK_ROWS = 100_000


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each (key, size): largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, placed[key] = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, placed[key]))
    return placed


def assign_shards(rows: DataFrame, group: Column, size: Column, order: Column, shards: int = 8,
                  keep: list[Column] | None = None) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Rows with equal ``group`` share a shard; null is a group like any other.
    Groups are hashed into at most ``BUNDLES`` bundles, whose sizes are summed
    before they are shuffled; with fewer groups than that, nearly every bundle
    is one group. Loads then differ by about one bundle, unless a single group
    is larger than a shard's share: it gets a shard of its own.

    ``order`` should differ between rows; it deals them out for numbering and
    orders the slots. ``keep`` names the columns to return (all if not given;
    columns named like the three new ones are replaced).
    """
    spark = rows.sparkSession
    own = keep if keep is not None else [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("size", "shard", "slot")]
    slim = rows.select(*own, size.cast("long").alias("size"),
                       F.pmod(F.xxhash64(group), F.lit(BUNDLES)).cast("int").alias("__bundle"),
                       F.xxhash64(order).alias("__order"), order.alias("__by"))
    slim = stored(slim, "sized")
    totals = slim.groupBy("__bundle").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    placed = schedule([(r["__bundle"], r["size"]) for r in totals], shards)
    table = spark.createDataFrame(list(placed.items()), "__bundle int, shard int")
    blocks = max(1, sum(r["n"] for r in totals) // BLOCK_ROWS)
    slim = slim.join(F.broadcast(table), "__bundle").withColumn("__block", F.pmod("__order", F.lit(blocks)))

    sizes = slim.groupBy("shard", "__block").count()
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__block").orderBy("__order", "__by")
    return (slim.withColumn("__n", F.row_number().over(within)).join(starts, ["shard", "__block"])
            .withColumn("slot", F.col("__start") + F.col("__n") - 1)
            .drop("__bundle", "__order", "__by", "__block", "__n", "__start")
            .select(*[c for c in slim.columns if not c.startswith("__") and c != "shard"], "shard", "slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_shards(spark, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = assign_shards(docs, F.md5(text), text_size(F.col("text")), F.col("doc_id"),
                           keep=[F.col("doc_id"), F.crc32(text).alias("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
