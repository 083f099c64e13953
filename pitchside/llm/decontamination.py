"""Benchmark passages in documents, found by an embedding of edit distance.

A random walk over a window's words writes the current word at each step and
then, by a random bit of that word, moves on or stays. Windows at a small edit
distance write sequences that mostly agree place by place. So sampled places
serve as hash keys: a window that agrees with an item in one of many repeated
samples is a candidate, and its edit distance is then computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.text import flat_bytes, text_slices, word_hashes, word_spans
from pitchside.llm.workers import prepare_workers

#: Items that are looked for in one pass over the documents.
ITEMS = 5_000
#: Share of passages at the largest allowed distance that the samples should find, and most samples.
RECALL, REPEATS = 0.995, 96
#: Places of a walk that are sampled together.
PLACES = 2
#: Longest walk.
STEPS = 128


class Items(NamedTuple):
    """Benchmark items as word numbers, and the random bits and places of each repetition."""

    ids: np.ndarray
    words: list[np.ndarray]
    vocabulary: np.ndarray  # sorted word hashes
    bits: np.ndarray  # [repetition, 64-step part, word]
    repeats: int


def allowed_edits(length: int, similarity: float) -> int:
    """Most word edits at which an item of ``length`` words is still found."""
    return int(math.floor((1 - similarity) * length + 1e-9))


def _steps(length: int) -> int:
    """Steps of the walk for items of a length; the same for all up to twice as long."""
    return min(STEPS, 1 << int(length).bit_length())


def _places(repeat: int, steps: int) -> np.ndarray:
    return np.sort(np.random.default_rng((17, repeat, steps)).choice(steps, PLACES, replace=False))


def walk_keys(words: np.ndarray, starts: np.ndarray, bits: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The words that walks from ``starts`` write at ``places``, as one number each."""
    at, key = starts.copy(), np.zeros(len(starts), np.int64)
    for step in range(int(places[-1]) + 1):
        here = words[at]
        if step in places:
            key = key * (size + 1) + here
        at += ((bits[step // 64][here] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    return key


def edit_distances(item: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits from ``item`` to a beginning of each region, and that beginning's length."""
    steps = np.arange(regions.shape[1] + 1)
    row = np.tile(steps, (len(regions), 1))
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = k
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (regions != word))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1), row.argmin(axis=1)


def _padded(words: np.ndarray, unknown: int) -> np.ndarray:
    return np.append(words, np.full(2 * STEPS, unknown, words.dtype))


def _end_to_end(texts: list[np.ndarray], unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, far enough apart for a walk from each, and where each starts."""
    return (np.concatenate([_padded(x, unknown) for x in texts]),
            np.cumsum([0, *(len(x) + 2 * STEPS for x in texts[:-1])]))


def prepare_items(rows: list[tuple[int, str | None]], least_words: int, similarity: float) -> Items:
    """Number the items' words and find how many samples reach the wanted recall on edited copies of them."""
    data, offsets = flat_bytes(pa.array([x[1] for x in rows], pa.string()))
    starts, ends, firsts = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    held = [k for k, n in enumerate(np.diff(firsts)) if n >= least_words]
    words = [numbers[firsts[k]:firsts[k + 1]].astype(np.int64) for k in held]
    ids = np.array([rows[k][0] for k in held], np.int64)
    size, rng = len(vocabulary), np.random.default_rng(19)
    bits = rng.integers(0, 2**64, (REPEATS, STEPS // 64, size + 1), dtype=np.uint64)
    if not words:
        return Items(ids, words, vocabulary, bits[:0], 0)
    picked = [words[k] for k in rng.integers(len(words), size=min(1_000, 20 * len(words)))]
    copies = []
    for item in picked:
        copy = item.tolist()
        for _ in range(min(allowed_edits(len(item), similarity), len(item) - 2)):
            at, kind = rng.integers(1, len(copy)), rng.integers(3)
            copy[at:at + (kind != 0)] = [size] if kind != 1 else []
        copies.append(np.array(copy, np.int64))
    found = np.zeros((len(picked), REPEATS), bool)
    steps = np.array([_steps(len(x)) for x in picked])
    (one, one_at), (other, other_at) = _end_to_end(picked, size), _end_to_end(copies, size)
    for group in np.unique(steps):
        own = steps == group
        for repeat in range(REPEATS):
            drawn = bits[repeat], _places(repeat, int(group)), size
            found[own, repeat] = walk_keys(one, one_at[own], *drawn) == walk_keys(other, other_at[own], *drawn)
    reached = np.logical_or.accumulate(found, axis=1).mean(axis=0) >= RECALL
    repeats = int(reached.argmax()) + 1 if reached.any() else REPEATS
    return Items(ids, words, vocabulary, bits[:repeats], repeats)


def passages(words: np.ndarray, items: Items, similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """(item number, first word, end word, edits) of item-sized windows that hold an item.

    A window can only hold an item if enough of its words occur in some item,
    so walks start at such windows alone.
    """
    size = len(items.vocabulary)
    known = np.append(0, np.cumsum(words < size))
    last = len(words) - 1
    padded = _padded(words, size)
    lengths = np.array([len(x) for x in items.words])
    for steps in np.unique([_steps(n) for n in lengths]):
        own = np.array([k for k, n in enumerate(lengths) if _steps(n) == steps])
        begins = np.zeros(len(words), bool)
        for n in np.unique(lengths[own]):
            held = known[np.minimum(np.arange(len(words)) + n, last + 1)] - known[:-1]
            begins |= held >= n - allowed_edits(n, similarity)
        starts = np.flatnonzero(begins & (words < size))
        if not len(starts):
            continue
        flat, item_starts = _end_to_end([items.words[k] for k in own], size)
        pairs = []
        for repeat in range(items.repeats):
            places = _places(repeat, int(steps))
            keys = walk_keys(flat, item_starts, items.bits[repeat], places, size)
            order = np.argsort(keys, kind="stable")
            mine = walk_keys(padded, starts, items.bits[repeat], places, size)
            low, high = np.searchsorted(keys[order], mine), np.searchsorted(keys[order], mine, side="right")
            count = high - low
            which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.repeat(starts, count) * len(lengths) + own[order[which]])
        pairs = np.unique(np.concatenate(pairs))
        begin, which = np.divmod(pairs, len(lengths))
        for k in np.unique(which):
            item, at = items.words[k], begin[which == k]
            edits = allowed_edits(len(item), similarity)
            inside = np.append(np.isin(np.arange(size), item), False)
            for part in np.array_split(at, len(at) // 4_096 + 1):
                regions = padded[part[:, None] + np.arange(len(item) + edits)]
                close = inside[regions].sum(axis=1) >= len(item) - edits
                part, regions = part[close], regions[close]
                distance, long = edit_distances(item, regions)
                for j in np.flatnonzero(distance <= edits):
                    yield int(k), int(part[j]), int(part[j] + long[j]), int(distance[j])


_FOUND = "doc_id long, item_id long, edits int, first_word long, end_word long"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                            least_words: int = 5) -> DataFrame:
    """Documents that hold a benchmark item, or a passage at a small edit distance from one.

    Words are compared in lower case; a passage counts if at most a share of
    1 - ``similarity`` of the item's words is edited. Returns the best passage
    of each pair: ``doc_id``, ``item_id``, its ``edits`` and its place in
    words (``end_word`` is exclusive). Clean documents have no row.

    Items of fewer than ``least_words`` words, null ones included, occur by
    chance and are not looked for; nor are items without an id. Null texts
    hold nothing. A repeated id gives a row for each of its rows. The items
    are sent to the tasks in blocks of bounded size, each a pass over the
    documents; documents are never shuffled.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    asked = benchmark.selectExpr("CAST(item_id AS long) AS item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = -(-asked.count() // ITEMS)
    found = spark.createDataFrame([], _FOUND)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = prepare_items(sorted(map(tuple, rows)), least_words, similarity)
        if items.words:
            found = found.union(texts.mapInArrow(_searcher(items, similarity), _FOUND))
    return found


def _searcher(items: Items, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(items.vocabulary)
        gap = 2 * max(map(len, items.words))  # unknown words between texts, so that no window spans two
        for batch in text_slices(batches):
            data, offsets = flat_bytes(batch["text"])
            starts, ends, firsts = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends)
            at = np.searchsorted(items.vocabulary, hashes)
            at[at == size] = 0
            text = np.repeat(np.arange(len(batch)), np.diff(firsts))
            words = np.full(len(hashes) + gap * len(batch), size, np.int64)
            words[np.arange(len(hashes)) + gap * text] = np.where(items.vocabulary[at] == hashes, at, size)
            begin = firsts[:-1] + gap * np.arange(len(batch))
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for item, first, end, edits in passages(words, items, similarity):
                k = int(np.searchsorted(begin, first, side="right")) - 1
                found = (edits, int(first - begin[k]), int(end - begin[k]))
                best[k, item] = min(found, best.get((k, item), found))
            order = sorted(best)
            yield pa.record_batch([
                batch["doc_id"].take(pa.array([k for k, _ in order], pa.int64())),
                pa.array([int(items.ids[item]) for _, item in order], pa.int64()),
                *(pa.array([best[x][c] for x in order], kind) for c, kind in enumerate((pa.int32(), pa.int64(), pa.int64())))],
                ["doc_id", "item_id", "edits", "first_word", "end_word"])

    return run


def leaked_items(spark, folder: str) -> DataFrame:
    """Benchmark items that all documents hold, whole or with up to a fifth of their words edited."""
    return find_benchmark_passages(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
