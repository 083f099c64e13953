"""Text quality by a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so has each chosen pair of
features. Boosting visits the features in turn and adds a shallow tree of one
feature at a time, so a table is the sum of its trees. A score adds up the
entries of a text's bins.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.text import flat_bytes, shingles, text_slices, word_hashes, word_spans
from pitchside.llm.workers import prepare_workers

#: Most labelled rows that a model is fitted on; those with the smallest hash of their id.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAST_ROWS = 120, 0.15, 10

#: Bytes of each kind; the order of the share features.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n", bytes(range(128, 256)))


def text_features(texts: pa.Array) -> np.ndarray:
    """Language-free features of each text, one row a text: length, kinds of characters and repetition."""
    data, offsets = flat_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    words, size = np.diff(firsts), np.maximum(np.diff(offsets), 1)
    letters = np.append(0, np.cumsum(ends - starts))
    columns = [np.log1p(words), (letters[firsts[1:]] - letters[firsts[:-1]]) / np.maximum(words, 1)]
    for kind in KINDS:
        table = np.zeros(256, np.int64)
        table[list(kind)] = 1
        total = np.append(0, np.cumsum(table[data]))
        columns.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    for n in (1, 3):
        _, at = shingles(hashes, firsts, n)
        columns.append(np.diff(at) / np.maximum(words - n + 1, 1))
    return np.column_stack(columns)


class QualityModel(NamedTuple):
    """Lookup tables; ``pair_tables`` holds one for each pair of features in ``pairs``."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of the better label for each row."""
        bins = _bins(features, self.edges)
        total = np.full(len(features), self.start)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_pair_bins(bins, a, b)]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)])


def _pair_bins(bins: np.ndarray, a: int, b: int) -> np.ndarray:
    return bins[:, a] * PAIR_BINS // BINS * PAIR_BINS + bins[:, b] * PAIR_BINS // BINS


def _gains(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _stump(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    g, w, n = (np.cumsum(x)[:-1] for x in (gradient, weight, rows))
    gain = _gains(g, w) + _gains(gradient.sum() - g, weight.sum() - w) - _gains(gradient.sum(), weight.sum())
    gain[(n < LEAST_ROWS) | (rows.sum() - n < LEAST_ROWS)] = 0
    return float(gain.max(initial=0)), int(gain.argmax()) + 1 if len(gain) else 0


def _tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, cuts: int = 2) -> np.ndarray:
    """Step of each bin by a tree with up to ``cuts`` cuts."""
    parts = [(0, len(rows))]
    for _ in range(cuts):
        best = max(((*_stump(gradient[a:b], weight[a:b], rows[a:b]), a, b) for a, b in parts), default=(0, 0, 0, 0))
        if best[0] <= 0:
            break
        _, cut, a, b = best
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    step = np.zeros(len(rows))
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return step


def fit_quality(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit on rows of features and labels 0 and 1. Without both labels the score is nearly constant."""
    width = features.shape[1]
    start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    edges = [np.unique(np.quantile(features[:, k], np.arange(1, BINS) / BINS)) if len(labels) else np.empty(0) for k in range(width)]
    tables, bins = np.zeros((width, BINS)), _bins(features, edges)
    if not 0 < labels.sum() < len(labels):
        return QualityModel(start, edges, tables, [], np.zeros((0, PAIR_BINS**2)))
    total = np.full(len(labels), start)

    def sums(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(keys, labels - p, size), np.bincount(keys, p * (1 - p), size), np.bincount(keys, minlength=size)

    for _ in range(ROUNDS):
        for k in range(width):
            step = RATE * _tree(*sums(bins[:, k], BINS))
            tables[k] += step
            total += step[bins[:, k]]

    def pair_gain(pair: tuple[int, int]) -> float:
        gradient, weight, _ = sums(_pair_bins(bins, *pair), PAIR_BINS**2)
        return float(_gains(gradient, weight).sum())

    pairs = sorted(combinations(range(width), 2), key=pair_gain, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS**2))
    for _ in range(ROUNDS // 4):
        for k, pair in enumerate(pairs):
            keys = _pair_bins(bins, *pair)
            grid = [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(keys, PAIR_BINS**2)]
            _, cut = _stump(*(x.sum(axis=1) for x in grid))  # first by one feature, then each side by the other
            step = np.zeros((PAIR_BINS, PAIR_BINS))
            for side in (slice(0, cut), slice(cut, PAIR_BINS)):
                step[side] = _tree(*(x[side].sum(axis=0) for x in grid), cuts=1)
            pair_tables[k] += RATE * step.ravel()
            total += RATE * step.ravel()[keys]
    return QualityModel(start, edges, tables, pairs, pair_tables)


def train_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> QualityModel:
    """Fit on the labelled documents for which ``held_out`` (of ``doc_id``) does not hold.

    At most ``TRAINING_ROWS`` labels are used, so they and their features fit
    the driver. Null texts are empty; rows without id or label are not used.
    """
    prepare_workers(docs.sparkSession)
    picked = (labels.where(~held_out & F.col("quality").isin(0, 1)).selectExpr("CAST(doc_id AS long) AS doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_ROWS))

    def run(batches):
        for batch in text_slices(batches):
            flat = pa.array(text_features(batch["text"]).ravel())
            ends = np.linspace(0, len(flat), len(batch) + 1).astype(np.int32)
            yield pa.record_batch([batch["quality"], pa.ListArray.from_arrays(ends, flat)], ["quality", "features"])

    rows = (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").join(F.broadcast(picked), "doc_id")
            .selectExpr("CAST(quality AS int) AS quality", "text").mapInArrow(run, "quality int, features array<double>").collect())
    width = text_features(pa.array([""])).shape[1]
    features = np.array([r["features"] for r in rows], float).reshape(-1, width)
    order = np.lexsort(features.T)  # the same model however the rows arrive
    return fit_quality(features[order], np.array([r["quality"] for r in rows], float)[order])


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of each whole text, 0 to 1; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(text_features(x["text"])) for x in text_slices([pa.record_batch({"text": texts})])]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def one_in(count: int, key: Column) -> Column:
    """Whether a row is in a fixed share of one in ``count`` by the checksum of its key."""
    return F.crc32(key.cast("string").cast("binary")) % count == 0


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of the labels is held out. Scores from 0.3 on predict good quality."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = one_in(5, F.col("doc_id"))
    model = train_quality(docs, labels, held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
