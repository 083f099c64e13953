"""Approximate nearest neighbours with randomly rotated one-bit codes.

Unit vectors are rotated at random and only the signs of their coordinates are
kept, packed into bits, with one correction scalar. From these, inner products
with a query are estimated without bias. The error bound of each estimate says
which vectors may be among the nearest; only those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.workers import prepare_workers
from pitchside.session import materialize

#: Standard errors that an estimate may be off; a true neighbour is missed about once in 1,000.
BOUND = 3.3
#: Vectors in a pack, which is coded and searched as one row, and queries in a block.
PACK, QUERIES = 4_096, 512


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same for each seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of each rotated unit vector, and its inner product with the direction that they stand for."""
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bits: np.ndarray,
            corrections: np.ndarray, turn: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
    """(query id, vector id, cosine) of the ``count`` nearest vectors of a pack to each query.

    ``queries`` and ``vectors`` are unit vectors in double precision.
    """
    size = vectors.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    estimates = (queries @ turn).astype(np.float32) @ signs.T / np.sqrt(size) / corrections
    errors = BOUND * np.sqrt((1 - corrections**2).clip(0) / corrections**2 / max(1, size - 1))
    for query_id, query, estimate in zip(query_ids, queries, estimates, strict=True):
        lower = np.where(ids == query_id, -np.inf, estimate - errors)
        floor = np.partition(lower, -count)[-count] if len(lower) > count else -np.inf
        near = np.flatnonzero((estimate + errors >= floor) & (ids != query_id))
        cosines = np.einsum("ij,j->i", vectors[near], query)
        for k in np.lexsort((ids[near], -cosines))[:count]:
            yield int(query_id), int(ids[near[k]]), float(cosines[k])


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest vectors, by cosine, to each vector for which ``is_query`` holds.

    Every other vector is a candidate. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact cosine of the original vectors; ties go
    to the smaller id. Fewer candidates give fewer rows. Null or zero vectors,
    vectors with null or non-finite components and rows without an id take no
    part. All vectors must be of one length; others than the most common
    length are left out.

    Vectors are packed into rows of bounded size; each pack meets each block
    of queries once and gives at most ``count`` candidates a query.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sound = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                            is_query.alias("asks"))
             .where("id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
             .withColumn("norm", norm).where(F.col("norm") > 0))
    lengths = sound.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    size, turn = common["size"], rotation(common["size"])
    sound = sound.where(F.size("v") == size)

    def packed(rows: DataFrame, each: int, total: int) -> DataFrame:
        parts = -(-total // each) or 1

        def pack(table: pa.Table) -> pa.Table:
            flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            largest = np.abs(flat).max(axis=1, keepdims=True)
            unit = flat / largest
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            bits, corrections = encode(unit, turn)
            blobs = [table["id"].to_numpy(), unit, bits, corrections.astype(np.float32)]
            return pa.table({k: pa.array([x.tobytes()], pa.binary()) for k, x in zip(("ids", "unit", "bits", "corrections"), blobs, strict=True)})

        return rows.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy("pack").applyInArrow(
            pack, "ids binary, unit binary, bits binary, corrections binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def values(blob: pa.Scalar, kind: type, wide: int) -> np.ndarray:
            return np.frombuffer(blob.as_py(), kind).reshape(-1, wide)

        for batch in batches:
            for q_ids, q_unit, ids, unit, bits, corrections in zip(*(batch[c] for c in columns), strict=True):
                found = list(nearest(values(q_unit, np.float64, size), values(q_ids, np.int64, 1)[:, 0],
                                     values(unit, np.float64, size), values(ids, np.int64, 1)[:, 0],
                                     values(bits, np.uint8, -(-size // 8)), values(corrections, np.float32, 1)[:, 0], turn, count))
                q, v, s = zip(*found, strict=True) if found else ((), (), ())
                yield pa.record_batch({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    columns = ("q_ids", "q_unit", "ids", "unit", "bits", "corrections")
    packs = materialize(packed(sound, PACK, common["n"]))
    blocks = materialize(packed(sound.where("asks"), QUERIES, common["asking"]).selectExpr("ids AS q_ids", "unit AS q_unit"))
    pairs = packs.crossJoin(blocks).repartition(max(spark.sparkContext.defaultParallelism, common["n"] // PACK))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
