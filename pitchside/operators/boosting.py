"""Boosted trees learned from large tables of counts.

Trees only ask in which of 32 bins a value lies, so rows are packed into blocks
of bin numbers, which stay where they are. Each level of a round's trees is one
pass over them: every part counts its rows and adds up their errors by node,
feature and bin. Only these sums, whose size doesn't depend on the number of
rows, are brought together to choose the splits. The models of all classes, one
against the rest, learn in the same passes.

Two things keep a pass short. Features with few bins are counted together, by
the combination of their bins. And of the two nodes below a split only the one
with fewer rows is counted; the other has what is left.

The method is that of MLlib's boosted classifier: log loss, a first tree of full
weight, and leaves that hold the mean error.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import ship_library

BINS = 32
#: Most combinations of bins for features that are counted together.
CELLS = 2048
#: Rows of a block, about.
BLOCK_ROWS = 60_000
#: Rounds after which the rows' scores are computed from all trees again, so that a lost block never needs a long chain of steps.
FRESH_ROUNDS = 20

#: Bin numbers [feature, row], their combinations [group, row], each row's class and how many it stands for (None: one), and scores [class, row].
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]


@dataclass
class Trees:
    """One tree for each class. Inner nodes are numbered by level; rows in bins above ``cut`` go right."""
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def places(self, bins: np.ndarray, k: int, depth: int) -> np.ndarray:
        """The node that each row reaches at ``depth`` in the tree of class ``k``, counted from the left."""
        def below(node: int, levels: int) -> np.ndarray:
            right = (bins[self.feature[k, node]] > self.cut[k, node]).view(np.uint8)
            if levels == 1:
                return right
            low, high = below(2 * node + 1, levels - 1), below(2 * node + 2, levels - 1)
            # Takes ``high`` where ``right`` is 1, several times faster than np.where on bytes.
            return (low ^ ((low ^ high) & -right)) + (right << (levels - 1))
        return below(0, depth) if depth else np.zeros(bins.shape[1], np.uint8)


def _raised(scores: np.ndarray, bins: np.ndarray, rounds: list[Trees]) -> np.ndarray:
    """Scores with the values of further trees added."""
    scores = scores.copy()
    for trees in rounds:
        depth = trees.value.shape[1].bit_length() - 1
        for k in range(len(scores)):
            scores[k] += trees.value[k][trees.places(bins, k, depth)]
    return scores


def _grown(block: Block, rounds: list[Trees]) -> Block:
    bins, cells, answer, weight, scores = block
    return bins, cells, answer, weight, _raised(scores, bins, rounds)


def _groups(sizes: list[int]) -> list[list[int]]:
    """Features to count together, given their numbers of bins."""
    groups: list[list[int]] = []
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        fitting = [g for g in groups if prod(sizes[i] for i in g) * sizes[f] <= CELLS]
        if fitting:
            fitting[0].append(f)
        else:
            groups.append([f])
    return groups


def _sums(blocks: Iterable[Block], trees: Trees, fewer: np.ndarray | None, depth: int, first: bool, sizes: list[int]) -> Iterator[np.ndarray]:
    """Rows and summed errors of a part's blocks, [2, class, feature, node, bin].

    These are the root's or, further down, those of one node below each split:
    the right one where ``fewer`` [class, split] is 1, else the left one.
    """
    groups, nodes, total = _groups(sizes), 1 << max(depth - 1, 0), None
    for bins, cells, answer, weight, scores in blocks:
        if total is None:
            total = np.zeros((2, len(scores), len(groups), nodes * CELLS))
        for k, score in enumerate(scores):
            truth, start, own, many = np.where(answer == k, 1.0, -1.0), np.int64(0), cells, weight
            if fewer is not None:
                place = trees.places(bins, k, depth)
                counted = np.stack([1 - fewer[k], fewer[k]], 1).ravel().astype(bool)
                rows = np.flatnonzero(counted[place])
                truth, score, own = truth[rows], score[rows], (c[rows] for c in cells)
                many = None if weight is None else weight[rows]
                start = (place[rows] >> 1).astype(np.int64) * CELLS
            error = truth if first else 4 * truth / (1 + np.exp(2 * truth * score))
            if many is not None:
                error = error * many
            for g, cell in enumerate(own):
                at = start + cell
                total[0, k, g] += np.bincount(at, many, minlength=nodes * CELLS)
                total[1, k, g] += np.bincount(at, error, minlength=nodes * CELLS)
    if total is None:
        return
    sums = np.zeros((2, total.shape[1], len(sizes), nodes, BINS))
    for g, group in enumerate(groups):
        shape = [sizes[f] for f in group]
        found = total[:, :, g].reshape(2, -1, nodes, CELLS)[..., :prod(shape)].reshape(2, -1, nodes, *shape)
        for i, f in enumerate(group):
            sums[:, :, f, :, :sizes[f]] = found.sum(tuple(3 + j for j in range(len(group)) if j != i))
    yield sums


def _both_sides(above: np.ndarray, counted: np.ndarray, fewer: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level, from those of the level above and of the counted node below each split."""
    right = fewer[None, :, None, :, None] == 1
    rest = above - counted
    both = np.stack([np.where(right, rest, counted), np.where(right, counted, rest)], 4)
    return both.reshape(*above.shape[:3], -1, BINS)


def _split(trees: Trees, sums: np.ndarray, depth: int, least: int, step: float, gains: np.ndarray) -> np.ndarray:
    """Choose the best split of every node at ``depth``; the last level also gets its leaves' values.

    A node without a split that leaves ``least`` rows on both sides sends all rows left.
    Returns 1 for each split, [class, node], that sends fewer rows right than left, else 0.
    """
    classes = sums.shape[1]
    rows, errors = sums.swapaxes(2, 3)
    fewer = np.zeros((classes, 1 << depth), np.uint8)
    upto_rows, upto_errors = rows.cumsum(-1), errors.cumsum(-1)
    all_rows, all_errors = upto_rows[..., -1:], upto_errors[..., -1:]
    left, right = upto_rows[..., :-1], all_rows - upto_rows[..., :-1]
    left_error, right_error = upto_errors[..., :-1], all_errors - upto_errors[..., :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_error ** 2 / left + right_error ** 2 / right - all_errors ** 2 / all_rows
    gain = np.where((left >= max(least, 1)) & (right >= max(least, 1)), gain, 0.0)
    for k in range(classes):
        for node in range(1 << depth):
            # Of splits that part the rows alike, the first counts, however their sums were rounded.
            best = gain[k, node] >= gain[k, node].max() * (1 - 1e-9)
            f, cut = divmod(int(best.argmax()), BINS - 1)
            if gain[k, node, f, cut] <= 0:
                f, cut = 0, BINS - 1
            else:
                gains[k, f] += gain[k, node, f, cut]
            at = (1 << depth) - 1 + node
            trees.feature[k, at], trees.cut[k, at] = f, cut
            fewer[k, node] = 2 * upto_rows[k, node, f, cut] > all_rows[k, node, f, 0]
            if 2 << depth == trees.value.shape[1]:
                n, error = upto_rows[k, node, f], upto_errors[k, node, f]
                sides = ((n[cut], error[cut]), (n[-1] - n[cut], error[-1] - error[cut]))
                trees.value[k, 2 * node:2 * node + 2] = [step * e / m if m else 0.0 for m, e in sides]
    return fewer


def thresholds(rows: DataFrame, features: list[str]) -> list[list[float]]:
    """Values between the bins of each feature: a bin for every distinct value, or else bins of about equally many rows.

    Made for counts: the distinct values of a feature are put in order in one task.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).alias("value")) for i, c in enumerate(features)])
    values = rows.select(F.inline(pairs)).groupBy("feature", "value").count()
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = (F.sum("count").over(upto) - F.col("count") / 2) / F.sum("count").over(whole)
    place = F.when(F.count("*").over(whole) <= BINS, F.count("*").over(upto)).otherwise(F.floor(share * BINS))
    spans = values.withColumn("bin", place).groupBy("feature", "bin").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    found: list[list[tuple[float, float]]] = [[] for _ in features]
    for r in spans.orderBy("feature", "bin").collect():
        found[r["feature"]].append((r["low"], r["high"]))
    return [[(a[1] + b[0]) / 2 for a, b in zip(bins, bins[1:], strict=False)] for bins in found]


def _bins(columns: list[pa.Array], limits: list[list[float]]) -> np.ndarray:
    """Bin numbers, [feature, row]."""
    return np.stack([np.searchsorted(limit, c.to_numpy(zero_copy_only=False)) for c, limit in zip(columns, limits, strict=True)]).astype(np.uint8)


def _pack(batches: Iterator[pa.RecordBatch], limits: list[list[float]]) -> Iterator[pa.RecordBatch]:
    def packed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        joined = [np.concatenate(own, -1).tobytes() for own in zip(*parts, strict=True)]
        return pa.RecordBatch.from_pydict({name: [own] for name, own in zip(("bins", "answer", "weight"), joined, strict=True)})

    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        *columns, answer, weight = batch.columns
        if batch.num_rows:
            parts.append((_bins(columns, limits), answer.to_numpy(zero_copy_only=False).astype(np.uint8), weight.to_numpy(zero_copy_only=False)))
        if sum(len(own[1]) for own in parts) >= BLOCK_ROWS:
            yield packed(parts)
            parts = []
    if parts:
        yield packed(parts)


def _unpacked(row, classes: int, sizes: list[int], weighted: bool) -> Block:
    answer = np.frombuffer(row["answer"], np.uint8)
    bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(answer))
    cells = [np.ravel_multi_index(bins[group], [sizes[f] for f in group]).astype(np.uint16) for group in _groups(sizes)]
    return bins, np.stack(cells), answer, np.frombuffer(row["weight"]) if weighted else None, np.zeros((classes, len(answer)))


@dataclass
class BoostedTrees:
    """Models of several classes, one against the rest, over the same features."""
    limits: list[list[float]]
    feature: list
    cut: list
    value: list
    gains: list

    def probabilities(self, columns: list[Column], names: list[str]) -> Column:
        """A struct with each class's own probability, not yet made to add up to one."""
        limits = self.limits
        rounds = [Trees(np.array(f), np.array(c, np.uint8), np.array(v)) for f, c, v in zip(self.feature, self.cut, self.value, strict=True)]

        def score(*values: pa.Array) -> pa.Array:
            bins = _bins(list(values), limits)
            scores = _raised(np.zeros((len(names), bins.shape[1])), bins, rounds)
            return pa.StructArray.from_arrays([pa.array(1 / (1 + np.exp(-2 * s))) for s in scores], names)

        return F.arrow_udf(score, ", ".join(f"{c} double" for c in names))(*columns)

    def importances(self) -> list[list[float]]:
        """Share of each feature in the gain of all splits, by class."""
        return [[g / (sum(own) or 1.0) for g in own] for own in self.gains]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        return cls(**json.loads(text))


def learn(rows: DataFrame, features: list[str], label: str, classes: list, params: dict,
          limits: list[list[float]] | None = None, weight: str | None = None) -> BoostedTrees:
    """Learn to tell each of ``classes`` from the rest. ``params`` are named as in MLlib's classifier.

    ``limits`` are the values between the bins of each feature, at most 31. Without them, all features are taken for counts.
    ``weight`` names a column with the number of equal rows that a row stands for.
    """
    ship_library(rows.sparkSession)
    limits = limits or thresholds(rows, features)
    sizes = [len(limit) + 1 for limit in limits]
    answer = F.coalesce(F.array_position(F.lit(classes), F.col(label)) - 1, F.lit(-1)).cast("int")
    many = (F.col(weight) if weight else F.lit(1)).cast("double")
    packed = rows.select(*features, answer.alias("answer"), many.alias("weight")).mapInArrow(
        partial(_pack, limits=limits), "bins binary, answer binary, weight binary")
    start: RDD = packed.rdd.map(partial(_unpacked, classes=len(classes), sizes=sizes, weighted=weight is not None)).persist(StorageLevel.MEMORY_AND_DISK)
    depth, gains = params["maxDepth"], np.zeros((len(classes), len(features)))
    rounds: list[Trees] = []
    blocks = before = start
    for number in range(params["maxIter"]):
        trees = Trees(np.zeros((len(classes), (1 << depth) - 1), np.int64), np.zeros((len(classes), (1 << depth) - 1), np.uint8),
                      np.zeros((len(classes), 1 << depth)))
        sums = fewer = None
        for level in range(depth):
            counted = blocks.mapPartitions(partial(_sums, trees=trees, fewer=fewer, depth=level, first=number == 0, sizes=sizes)).reduce(np.add)
            sums = _both_sides(sums, counted, fewer) if level else counted
            fewer = _split(trees, sums, level, params.get("minInstancesPerNode", 1), params.get("stepSize", 0.1) if number else 1.0, gains)
        if before is not start:
            before.unpersist()
        rounds.append(trees)
        before = blocks
        fresh = len(rounds) % FRESH_ROUNDS == 0
        blocks = (start if fresh else blocks).map(partial(_grown, rounds=rounds[:] if fresh else [trees])).persist(StorageLevel.MEMORY_AND_DISK)
    for kept in (before, start):
        kept.unpersist()
    return BoostedTrees(limits, *[[getattr(t, name).tolist() for t in rounds] for name in ("feature", "cut", "value")], gains.tolist())
