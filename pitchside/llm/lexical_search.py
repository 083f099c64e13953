"""The documents that fit each item's words best, found without random access (NRA).

Documents are cut into blocks. For every term that some item asks for, a block
has a posting list: the documents that hold the term, those first whose score
gains most by it. A task reads the lists of an item from the front, a little
further in each round. What it has read of a document is the lower end of the
document's score; with what the unread rest of each list can add at most, it is
the upper end. Reading goes on until every document that can still be among the
best, ties included, has a final score. The best of earlier blocks count as
well, so that most blocks are left early.

A term in very many documents is spread over all blocks like any other, and no
task holds more than a block.

The weight of a term is floor(1000 * ln((2 * N + 2) / (2 * df + 1))), for N
documents with any term, df of them with this one. A document where it stands tf
times gains weight * (1000000000 * tf div (1000 * tf + 8 * m)), with
m = 10 + 90 * n * N div L for its own n of all L terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.text import flat_bytes, pieces, text_slices, word_spans
from pitchside.llm.workers import prepare_workers
from pitchside.session import scratch_path

#: A term is a longest run of letters, digits and characters outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms of items that are searched in one pass over the documents, about. Bounds what each task is sent.
TERMS_AT_ONCE = 1_000_000
#: A block is closed once it has so many postings.
BLOCK_POSTINGS = 2_000_000
#: Postings read from each list in the first round; every further round goes four times as far.
FIRST_READ = 16

#: Bytes of terms as they are compared, A-Z in lower case; a space for all others.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20

_BLOCK = ("n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, "
          "terms array<int>, sizes array<long>, places array<int>, counts array<long>")
_FOUND = "item int, doc_id long, score long"


class Postings(NamedTuple):
    """Documents and the terms in them that items ask for, by term and document."""

    terms: np.ndarray
    places: np.ndarray  # of the document in its block
    counts: np.ndarray


def _summed(parts: list[Postings], n_docs: int) -> Postings:
    """One posting for each term and document."""
    keys = np.concatenate([x.terms * n_docs + x.places for x in parts])
    keys, index = np.unique(keys, return_inverse=True)
    counts = np.bincount(index, np.concatenate([x.counts for x in parts]), len(keys)).astype(np.int64)
    return Postings(keys // n_docs, keys % n_docs, counts)


def _read_terms(data: np.ndarray, offsets: np.ndarray, wanted: pa.Array) -> tuple[np.ndarray, Postings]:
    """Number of terms of each text, and a posting for each place of a wanted one."""
    data = _BYTES[data]
    starts, ends, firsts = word_spans(data, offsets)
    edges = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[data != 0x20])])
    terms = pc.fill_null(pc.index_in(words, wanted), -1).to_numpy()
    hits = np.flatnonzero(terms >= 0)
    places = np.searchsorted(firsts, hits, side="right") - 1
    return np.diff(firsts), Postings(terms[hits].astype(np.int64), places, np.ones(len(hits), np.int64))


def _blocks(batches: Iterator[pa.RecordBatch], wanted: pa.Array) -> Iterator[pa.RecordBatch]:
    """The posting lists of a task's documents; lists are in the order of their terms."""
    ids, lengths, parts, held = [], [], [], 0

    def block() -> pa.RecordBatch:
        sizes = np.concatenate(lengths)
        found = Postings(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        terms, counts = np.unique(found.terms, return_counts=True)
        row = {"n_docs": int((sizes > 0).sum()), "n_terms": int(sizes.sum()), "doc_ids": np.concatenate(ids), "lengths": sizes,
               "terms": terms.astype(np.int32), "sizes": counts, "places": found.places.astype(np.int32), "counts": found.counts}
        order = np.argsort(found.terms, kind="stable")
        row |= {k: row[k][order] for k in ("places", "counts")}
        return pa.record_batch({k: pa.array([v]) for k, v in row.items()})

    for batch in text_slices(batches):
        data, offsets = flat_bytes(batch["text"])
        if len(batch) > 1:
            sizes, found = _read_terms(data, offsets, wanted)
            found = _summed([found], len(batch))
        else:  # perhaps a very long text
            read = [_read_terms(data[a:b], np.array([0, b - a]), wanted) for a, b in pieces(data)]
            sizes, found = sum(x for x, _ in read), _summed([x for _, x in read], 1)
        parts.append(found._replace(places=found.places + sum(map(len, ids))))
        ids.append(batch["doc_id"].to_numpy())
        lengths.append(sizes)
        held += len(found.terms)
        if held >= BLOCK_POSTINGS:
            yield block()
            ids, lengths, parts, held = [], [], [], 0
    if ids:
        yield block()


def best_of_lists(lists: np.ndarray, docs: np.ndarray, gains: np.ndarray, n_docs: int, most: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``most`` best, and their final scores.

    Posting k says that list ``lists[k]`` adds ``gains[k]`` to document
    ``docs[k]``. Postings are sorted by list, largest gains first. ``known`` are
    scores that documents elsewhere have reached. All documents that tie with
    the last of the best are returned; none with a score of 0.
    """
    sizes = np.bincount(lists)
    firsts = np.cumsum(sizes) - sizes
    depth = np.arange(len(lists)) - firsts[lists]
    by_depth = np.argsort(depth, kind="stable")
    depth = depth[by_depth]
    lower, at, reach = np.zeros(n_docs), 0, FIRST_READ
    while True:
        to = int(np.searchsorted(depth, reach))
        new, seen = by_depth[at:to], by_depth[:to]
        lower += np.bincount(docs[new], gains[new], n_docs)
        # What the next posting of each list adds at most; nothing once a list has ended.
        rest = np.where(sizes > reach, gains[firsts + np.minimum(reach, sizes) - 1], 0)
        upper = lower + rest.sum() - np.bincount(docs[seen], rest[lists[seen]], n_docs)
        reached = np.concatenate([known, lower])
        bar = np.partition(reached, -most)[-most] if len(reached) >= most else 0
        able = np.flatnonzero(upper >= max(bar, 1))
        if (upper[able] == lower[able]).all():
            return able, lower[able].astype(np.int64)
        at, reach = to, 4 * reach


def _search(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
            most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of all blocks of a task, for each item."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)  # scores and ids
    for block in (row for batch in batches for row in (batch.slice(k, 1) for k in range(len(batch)))):
        ids, lengths, terms, sizes, places, counts = (block[k].flatten().to_numpy() for k in ("doc_ids", "lengths", "terms", "sizes", "places", "counts"))
        damping = np.array([8 * (10 + 90 * n * n_docs // n_terms) for n in lengths.tolist()], np.int64)
        owner = np.repeat(np.arange(len(terms)), sizes)
        gains = weights[terms][owner] * (1_000_000_000 * counts // (1_000 * counts + damping[places]))
        order = np.lexsort((-gains, owner))
        places, gains, firsts = places[order], gains[order], np.append(0, np.cumsum(sizes))
        for k, item in enumerate(items):
            own = np.flatnonzero(np.isin(terms, item, assume_unique=True))
            if not len(own):
                continue
            spans = [np.arange(firsts[x], firsts[x + 1]) for x in own]
            read, scores = np.concatenate(spans), best[k][0]
            docs, index = np.unique(places[read], return_inverse=True)
            found, new = best_of_lists(np.repeat(np.arange(len(own)), sizes[own]), index, gains[read], len(docs), most, scores)
            scores, named = np.append(scores, new), np.append(best[k][1], ids[docs[found]])
            first = np.lexsort((named, -scores))[:most]
            best[k] = scores[first], named[first]
    yield pa.record_batch({
        "item": pa.array(np.repeat(np.arange(len(items)), [len(x) for x, _ in best]), pa.int32()),
        "doc_id": pa.array(np.concatenate([x for _, x in best]), pa.int64()), "score": pa.array(np.concatenate([x for x, _ in best]), pa.int64())})


def _best_documents(texts: DataFrame, rows: list, most: int) -> DataFrame:
    """``item`` (place in ``rows``), ``doc_id``, ``score`` and ``rank`` of the best documents for the ``terms`` of each row."""
    spark = texts.sparkSession
    names = sorted({t for r in rows for t in r["terms"]})
    number = {t: k for k, t in enumerate(names)}
    items = [np.array([number[t] for t in r["terms"]], np.int64) for r in rows]
    path = scratch_path(spark, "postings")
    wanted = pa.array([t.encode("utf-8", "replace") for t in names], pa.binary())
    texts.mapInArrow(partial(_blocks, wanted=wanted), _BLOCK).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    n_docs, n_terms = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    holding = np.zeros(len(names), np.int64)
    for term, size in blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes")).collect():
        holding[term] = size
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    found = blocks.mapInArrow(partial(_search, items=items, weights=weights, n_docs=n_docs, n_terms=n_terms, most=most), _FOUND)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def search(docs: DataFrame, items: DataFrame, most: int = 10, id_column: str = "doc_id", item_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each item; equal scores by ascending document id.

    Returns the item's id, ``rank`` (from 1), the document's id and ``score``.
    A term of an item counts once. Rows of items with equal ids, null included,
    are one item with the terms of all. Null texts and texts without terms find
    nothing and are never found. Rows of documents without an id take no part.
    Repeated rows of documents have a rank each. Other columns are ignored.
    Empty tables give an empty result. A very large table of items is searched
    in several passes.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id IS NOT NULL")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.regexp_extract_all(F.translate(text_column, upper, upper.lower()), F.lit(TERM), F.lit(0))
    asked = items.select(F.col(item_column).alias("id"), F.explode(terms).alias("term")).distinct()
    passes = 1 + asked.count() // TERMS_AT_ONCE
    result = spark.createDataFrame([], f"`{item_column}` {items.schema[item_column].dataType.simpleString()}, rank int, `{id_column}` long, score long")
    for k in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).groupBy("id").agg(F.sort_array(F.collect_list("term")).alias("terms")).collect()
        if rows:
            ids = spark.createDataFrame([(n, r["id"]) for n, r in enumerate(rows)], f"item int, id {items.schema[item_column].dataType.simpleString()}")
            result = result.union(_best_documents(texts, rows, most).join(F.broadcast(ids), "item").select("id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
