"""Mixing sources to target weights.

Each source has a quota of blocks in the mix. A splitting tree halves the
output shards again and again; at each node a multivariate hypergeometric draw
decides how many blocks of each source go left, so every shard gets a random
but exact share. Shards then take disjoint runs of each source's permuted
blocks and are shuffled locally.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.text import WORD
from pitchside.llm.workers import stored

#: Blocks that all sources are cut into together, about. Bounds what reaches the driver.
BLOCKS = 32_768
#: Most blocks of one source.
SOURCE_BLOCKS = 1_024


def mix_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Targets by weight that sum to ``share`` of all sizes; none is above ``most`` times its size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    total = share * sum(sizes)
    targets = [0.0] * len(sizes)
    free = [k for k, size in enumerate(sizes) if size > 0]
    while free:
        weight = sum(weights[k] for k in free)
        full = [k for k in free if total * weights[k] / weight >= most * sizes[k]]
        if not full:
            for k in free:
                targets[k] = total * weights[k] / weight
            break
        for k in full:
            targets[k] = float(most * sizes[k])
        total -= sum(targets[k] for k in full)
        free = [k for k in free if k not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, [shard, source]; columns sum to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    take = int(round(quotas.sum() * left / shards))
    drawn = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def draw_mixture(docs: DataFrame, source: Column, size: Column, key: Column,
                 weigh: Callable[[int], float], share: float, most: int = 2, shards: int = 8,
                 seed: int = 42, keep: list[Column] | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``draws``.

    ``draws`` lists the output shard of each copy that the mix takes of a
    document: none, one or up to ``most``. ``weigh`` gives the weight of the
    n-th source by code point, null last. Whole passes over a source take all
    its blocks; the last pass takes permuted blocks up to the target, and of
    the block that would pass it those documents that still fit. ``key``
    should differ between documents; it permutes them, so reruns agree.

    ``keep`` names the columns to return (all if not given, but for columns
    named like the new ones). An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    new = ("size", "source_size", "target", "draws")
    own = keep if keep is not None else [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    slim = stored(docs.select(
        *own, size.cast("long").alias("size"), source.alias("__source"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SOURCE_BLOCKS)).cast("int").alias("__cell"),
        F.xxhash64(F.lit(seed + 1), key).alias("__order")), "measured")
    kept = [c for c in slim.columns if not c.startswith("__")]

    sources = slim.groupBy("__source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["__source"] is None, (r["__source"] or "").encode("utf-8", "surrogatepass")))
    if not sources:
        return slim.select(*kept, F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                           F.array().cast("array<int>").alias("draws"))
    sizes = [int(r["size"]) for r in sources]
    targets = mix_targets(sizes, [weigh(k) for k in range(len(sources))], share, most)
    cells = max(1, min(SOURCE_BLOCKS, BLOCKS // len(sources)))
    facts = spark.createDataFrame(
        [(r["__source"], k, sizes[k], targets[k], max(1, min(cells, r["n"] // 64))) for k, r in enumerate(sources)],
        "__source string, __k int, source_size long, target double, __cells int")
    slim = slim.join(F.broadcast(facts), slim["__source"].eqNullSafe(facts["__source"])).withColumn(
        "__block", F.pmod("__cell", "__cells"))

    blocks: list[list[int]] = [[0] * max(1, min(cells, r["n"] // 64)) for r in sources]
    for r in slim.groupBy("__k", "__block").agg(F.sum("size").alias("size")).collect():
        blocks[r["__k"]][r["__block"]] = int(r["size"])
    rng = np.random.default_rng(seed)
    taken = []  # of each source: (block, pass) in permuted order; the last may be taken in part
    rest = []  # words that are left for that one
    for k, own_blocks in enumerate(blocks):
        passes = int(targets[k] // sizes[k]) if sizes[k] else 0
        left, part = targets[k] - passes * sizes[k], []
        for block in rng.permutation(len(own_blocks)).tolist() if left > 0 else []:
            part.append((block, passes))
            if own_blocks[block] > left:
                break
            left -= own_blocks[block]
        else:
            left = None
        whole = [(b, p) for p in range(passes) for b in range(len(own_blocks))]
        taken.append(whole + part if sizes[k] else [])
        rest.append((k, part[-1][0], left) if left is not None and sizes[k] else None)
    counts = split_quotas(np.array([len(x) for x in taken], np.int64), shards, rng)
    draws: dict[tuple[int, int], list[int]] = {}
    for k, own_taken in enumerate(taken):
        dealt = np.repeat(np.arange(shards), counts[:, k])
        for (block, _), shard in zip(own_taken, rng.permutation(dealt).tolist(), strict=True):
            draws.setdefault((k, block), []).append(shard)
    plan = spark.createDataFrame([(k, b, s) for (k, b), s in draws.items()] or [(-1, 0, [])],
                                 "__k int, __block int, __shards array<int>")
    cuts = [(k, b, min(left, blocks[k][b] - left), left > blocks[k][b] / 2) for k, b, left in filter(None, rest)]
    edge = spark.createDataFrame(cuts or [(-1, 0, 0.0, False)], "__k int, __block int, __left double, __out boolean")
    slim = slim.join(F.broadcast(plan), ["__k", "__block"], "left")

    # Documents to take of a part-taken block, or to leave out if those are fewer words: in permuted
    # order while they fit, then the largest that still fits.
    cut = slim.join(F.broadcast(edge), ["__k", "__block"])
    running = Window.partitionBy("__k").orderBy("__order").rowsBetween(Window.unboundedPreceding, 0)
    by_source = Window.partitionBy("__k")
    cut = cut.withColumn("__fits", F.sum("size").over(running) <= F.col("__left"))
    for _ in range(3):
        gap = F.col("__left") - F.coalesce(F.sum(F.when(F.col("__fits"), F.col("size"))).over(by_source), F.lit(0))
        cut = cut.withColumn("__gap", gap)
        best = F.max(F.when(~F.col("__fits") & (F.col("size") <= F.col("__gap")), F.struct("size", "__order"))).over(by_source)
        cut = cut.withColumn("__best", best).withColumn(
            "__fits", F.col("__fits") | F.coalesce(F.struct("size", "__order") == F.col("__best"), F.lit(False)))
    cut = cut.withColumn("__shards", F.when(F.col("__fits") != F.col("__out"), F.col("__shards")).otherwise(
        F.expr("slice(__shards, 1, size(__shards) - 1)")))
    whole = slim.join(F.broadcast(edge), ["__k", "__block"], "left_anti")
    columns = [*kept, "source_size", "target", F.coalesce("__shards", F.array().cast("array<int>")).alias("draws")]
    return whole.select(*columns).unionByName(cut.select(*columns))


def shuffled_copies(drawn: DataFrame, key: Column, seed: int = 42) -> DataFrame:
    """One row for each copy in ``draws``, with its ``shard``, in random order within each shard's parts."""
    copies = drawn.select("*", F.posexplode("draws").alias("__copy", "shard")).drop("draws")
    order = F.xxhash64(F.lit(seed + 2), key, F.col("__copy"))
    return copies.withColumn("__order", order).repartition("shard", F.pmod("__order", F.lit(64))).sortWithinPartitions(
        "shard", "__order").drop("__copy", "__order")


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_weight(position: int) -> float:
    """Weights of the sources in order: 5, 2, 1, and again."""
    return (5.0, 2.0, 1.0)[position % 3]


def document_mixture(spark, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes of each document, sources weighing 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    drawn = draw_mixture(docs, F.col("source"), word_count(F.col("text")), F.col("doc_id"), source_weight, 1.5,
                         keep=[F.col("doc_id"), F.col("source")])
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                        "source", "draws")
