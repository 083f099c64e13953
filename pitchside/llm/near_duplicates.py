"""Near-duplicate texts by b-bit MinHash.

Each text keeps the minima of 128 hash functions over its word shingles.
Bands of five whole minima find candidates; only the lowest four bits of each
minimum are kept for comparing them: the share of equal 4-bit values, less
what equals by chance, estimates the similarity. Links are confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.graph import components
from pitchside.llm.text import flat_bytes, mixed, shingles, text_slices, word_hashes, word_spans
from pitchside.llm.workers import prepare_workers
from pitchside.session import materialize

MINIMA = 128
BAND_ROWS = 5  # 25 bands: a pair of similarity 0.8 is missed once in 20,000 times
BITS = 4
#: An estimate may fall this far short of the wanted similarity; five standard errors.
MARGIN = 0.2
#: Shingles that are compared in one task.
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(11).integers(0, 2**32, (2, MINIMA), dtype=np.uint64).astype(np.uint32)
_FACTORS[0] |= 1


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    return shingles(word_hashes(data, starts, ends), firsts, words)


def signatures(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The minima of each set, one row a set; empty sets must be left out."""
    folded = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    out = np.empty((len(at) - 1, MINIMA), np.uint32)
    for k in range(MINIMA):
        x = folded * _FACTORS[0, k] + _FACTORS[1, k]
        out[:, k] = np.minimum.reduceat(x, at[:-1])
    return out


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest four bits of each minimum, two to a byte."""
    low = (minima & 15).astype(np.uint8)
    return low[:, ::2] | (low[:, 1::2] << 4)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for chance agreement."""
    x = one.view(np.uint64) ^ others.view(np.uint64)
    x = x | (x >> np.uint64(2))
    x = (x | (x >> np.uint64(1))) & np.uint64(0x1111111111111111)
    same = 1 - np.bitwise_count(x).sum(axis=1, dtype=np.int64) / MINIMA
    chance = 2.0**-BITS
    return (same - chance) / (1 - chance)


_SKETCH = "id long, n long, set_a long, set_b long, bits binary, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        values, at = _shingle_sets(batch["text"], words)
        sizes = np.diff(at)
        some = np.flatnonzero(sizes)
        set_a, set_b = np.zeros((2, len(sizes)), np.uint64)
        bits = np.zeros((len(sizes), MINIMA // 2), np.uint8)
        bands = np.zeros((len(sizes), MINIMA // BAND_ROWS), np.uint64)
        if len(some):
            starts = at[:-1][some]
            set_a[some] = np.add.reduceat(values, starts)
            set_b[some] = np.add.reduceat(mixed(values), starts)
            minima = signatures(values, np.append(starts, len(values)))
            bits[some] = packed_bits(minima)
            for band in range(bands.shape[1]):
                key = np.full(len(some), np.uint64(band))
                for row in range(BAND_ROWS):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + minima[:, band * BAND_ROWS + row])
                bands[some, band] = key
        flat = pa.array(bands.view(np.int64).ravel())
        yield pa.record_batch({
            "id": batch["id"], "n": pa.array(sizes.astype(np.int64)),
            "set_a": pa.array(set_a.view(np.int64)), "set_b": pa.array(set_b.view(np.int64)),
            "bits": pa.array([x.tobytes() for x in bits], pa.binary()),
            "bands": pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * bands.shape[1], flat)})


def _with_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        values, at = _shingle_sets(batch["text"], words)
        sets = [values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.record_batch([*(batch[c] for c in ("id", "bits", "cluster", "parts")), pa.array(sets, pa.binary())],
                              ["id", "bits", "cluster", "parts", "shingles"])


def linked(ids: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that each set reaches over pairs of at least ``percent`` % similarity.

    Walks each component from its smallest member and compares only with sets
    that no component has yet, so a large group of like texts takes few passes.
    """
    root, sizes = ids.copy(), np.array([len(x) for x in sets])
    left = np.argsort(ids, kind="stable")
    while len(left):
        seed, left = left[0], left[1:]
        queue = [seed]
        while queue and len(left):
            one = queue.pop()
            small, large = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
            close = left[(100 * small >= percent * large)
                         & (estimated_similarity(bits[one], bits[left]) >= percent / 100 - MARGIN)]
            if not len(close):
                continue
            flat = np.concatenate([sets[k] for k in close])
            found = np.searchsorted(sets[one], flat)
            found[found == sizes[one]] = 0
            begin = np.cumsum(sizes[close]) - sizes[close]
            shared = np.add.reduceat((sets[one][found] == flat).astype(np.int64), begin)
            close = close[100 * shared >= percent * (sizes[one] + sizes[close] - shared)]
            root[close] = ids[seed]
            queue.extend(close)
            left = left[~np.isin(left, close)]
    return root


def _confirm(table: pa.Table, percent: int) -> pa.Table:
    frame = table.select(["cluster", "pair", "id"]).to_pandas()
    nodes, roots = [], []
    for rows in frame.groupby(["cluster", "pair"]).indices.values():
        part = table.take(pa.array(rows))
        ids = part["id"].to_numpy()
        bits = np.frombuffer(b"".join(part["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
        root = linked(ids, bits, [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()], percent)
        nodes.append(ids)
        roots.append(root)
    return pa.table({"a": np.concatenate(nodes), "b": np.concatenate(roots)})


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that share most of their word shingles.

    Two documents are linked when their distinct ``words``-word shingles have
    a Jaccard similarity of ``percent`` % or more. Returns a row for each
    document: its id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept``, true for that one.

    Documents with equal sets stand for each other from the start, so copies
    are never paired. Candidates of the bands form clusters; a cluster too
    large for one task is cut into parts, and each pair of parts is compared
    in a task of its own. Texts without words, null ones included, link with
    nothing. Rows without an id take no part and are left out. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    sketches = materialize(texts.mapInArrow(partial(_sketch, words=words), _SKETCH))
    sets = materialize(sketches.where("n > 0").groupBy("n", "set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("bands").alias("bands")))

    keys = sets.select("id", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    edges = keys.join(leaders, "band").selectExpr("id AS a", "leader AS b")
    found = components(edges)
    clusters = found.selectExpr("node AS id", "component AS cluster").union(
        found.selectExpr("component AS id", "component AS cluster").distinct())

    members = materialize(clusters.join(sets.select("id", "n", "bits"), "id"))
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    members = members.join(parts, "cluster")
    load = members.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, 2 * load // BLOCK_SHINGLES)

    def confirm(table: pa.Table) -> pa.Table:
        return _confirm(table, percent)

    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    compared = (
        texts.join(members.select("id", "bits", "cluster", "parts"), "id")
        .mapInArrow(partial(_with_sets, words=words), "id long, bits binary, cluster long, parts int, shingles binary")
        .withColumn("part", own)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .where("parts = 1 OR part <> other")
        .withColumn("pair", F.expr("least(part, other) * CAST(parts AS long) + greatest(part, other)"))
        .withColumn("task", F.pmod(F.xxhash64("cluster", "pair"), F.lit(tasks)))
        .groupBy("task").applyInArrow(confirm, "a long, b long"))
    joined = components(compared).selectExpr("node AS first_id", "component")

    named = sets.select("n", "set_a", "set_b", F.col("id").alias("first_id")).join(joined, "first_id", "left")
    component = F.coalesce("component", "first_id", "id")
    return (sketches.select("id", "n", "set_a", "set_b").join(named, ["n", "set_a", "set_b"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
