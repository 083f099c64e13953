"""A small causal self-attention model over words made of subwords, in numpy.

Every subword has vectors of its own; a word's are the mean of its subwords'.
What begins the next word is one of a fixed number of classes, drawn from the
counts of class pairs, shifted by what one attention head gathers from the
words before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CLASSES, WIDTH = 128, 16
#: Words that a window scores, and as many before them that it only attends to.
NEW = 32
#: Windows in a batch; keeps its arrays in the processor's cache.
BATCH = 64
#: Words whose vectors are summed at a time.
SUMMED = 2048


def summed(rows: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of each group; one pass over all numbers is much faster than one for each group."""
    width = rows.shape[1]
    return np.bincount((groups[:, None] * width + np.arange(width)).ravel(), rows.ravel(), count * width).reshape(count, width).astype(np.float32)


class Weights(NamedTuple):
    """What training changes: each subword's query, key and value side by side, the way out, and a weight per distance."""

    vectors: np.ndarray
    out: np.ndarray
    distance: np.ndarray


class Words(NamedTuple):
    """Distinct words: their distinct subwords, one word after another, and where each word's begin."""

    subwords: np.ndarray
    begin: np.ndarray

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Mean of each word's rows of a table by subword."""
        means = np.empty((len(self.begin) - 1, table.shape[1]), np.float32)
        for at in range(0, len(means), SUMMED):
            begin = self.begin[at:at + SUMMED + 1]
            counts = np.diff(begin)
            rows = table[self.subwords[begin[0]:begin[-1]]]
            means[at:at + SUMMED] = summed(rows, np.repeat(np.arange(len(counts)), counts), len(counts)) / counts[:, None]
        return means

    def take(self, chosen: np.ndarray) -> Words:
        counts = np.diff(self.begin)[chosen]
        begin = np.append(0, np.cumsum(counts))
        return Words(self.subwords[np.repeat(self.begin[chosen] - begin[:-1], counts) + np.arange(begin[-1])], begin)


class Run(NamedTuple):
    """Words in a row, each with its text, its class, and the class of the word that follows."""

    words: np.ndarray
    texts: np.ndarray
    classes: np.ndarray
    following: np.ndarray

    def batches(self) -> list[tuple[Run, int]]:
        """Whole windows at a time, led by the words that the first only attends to, and how many of their words are real.

        Words of no text, -1 before and -2 after all others, fill up the first and the last batch.
        """
        found = []
        for at in range(0, len(self.words), BATCH * NEW):
            count = min(BATCH * NEW, len(self.words) - at)
            before, after = NEW * (not at), -count % NEW
            parts = (np.pad(x[max(0, at - NEW):at + count], (before, after), constant_values=fill)
                     for x, fill in zip(self, (0, (-1, -2), 0, 0), strict=True))
            found.append((Run(*parts), count))
        return found


def first_weights(subwords: int, seed: int = 3) -> Weights:
    """Weights whose attention adds nothing yet."""
    vectors = np.random.default_rng(seed).normal(0, 0.3, (subwords, 3 * WIDTH)).astype(np.float32)
    return Weights(vectors, np.zeros((WIDTH, CLASSES), np.float32), np.zeros(2 * NEW, np.float32))


_AHEAD = np.arange(2 * NEW)[None, :] - np.arange(NEW, 2 * NEW)[:, None]  # of a key before a query
_BACK, _CAUSAL = np.clip(-_AHEAD, 0, 2 * NEW - 1), (_AHEAD <= 0).astype(np.float32)
_ROOT = np.float32(WIDTH**0.5)
_ONES, _SPAN = np.ones(CLASSES, np.float32), np.ones((2 * NEW, 1), np.float32)  # products with ones are faster than sums


def _windows(rows: np.ndarray) -> np.ndarray:
    """Overlapping windows over rows: each block of new ones with the block before it."""
    blocks = rows.reshape(-1, NEW, *rows.shape[1:])
    return np.concatenate([blocks[:-1], blocks[1:]], axis=1)


def forward(weights: Weights, pairs: np.ndarray, vectors: np.ndarray, run: Run) -> tuple:
    """Probabilities of the class that follows each new word of a batch, and what a training step needs besides."""
    query = vectors[NEW:, :WIDTH].reshape(-1, NEW, WIDTH)
    key, value = _windows(vectors[:, WIDTH:2 * WIDTH]), _windows(vectors[:, 2 * WIDTH:])
    attention = query @ key.transpose(0, 2, 1)
    attention /= _ROOT
    attention += weights.distance[_BACK]
    np.exp(attention, out=attention)
    attention *= _CAUSAL
    texts = _windows(run.texts)
    two = np.flatnonzero(texts[:, 0] != texts[:, -1])  # windows with more than one text
    attention[two] *= texts[two, None, :] == texts[two, NEW:, None]
    attention /= attention @ _SPAN
    seen = (attention @ value).reshape(-1, WIDTH)
    chances = seen @ weights.out
    chances += pairs[run.classes[NEW:]]
    np.exp(chances, out=chances)
    chances /= (chances @ _ONES)[:, None]
    return chances, (query, key, value, attention, seen)


def log_probabilities(weights: Weights, pairs: np.ndarray, words: Words, run: Run) -> np.ndarray:
    """Natural log probability of the class that follows each word, given that word and those before it in its text."""
    vectors, result = words.vectors(weights.vectors), [np.empty(0)]
    for part, count in run.batches():
        chances, _ = forward(weights, pairs, vectors[part.words], part)
        result.append(np.log(chances[np.arange(count), part.following[NEW:NEW + count]].astype(float)))
    return np.concatenate(result)


def gradients(weights: Weights, pairs: np.ndarray, vectors: np.ndarray, run: Run, count: int) -> Weights:
    """Gradient of the mean log loss over a batch, by the vectors of its words in a row."""
    error, (query, key, value, attention, seen) = forward(weights, pairs, vectors, run)
    error[np.arange(count), run.following[NEW:NEW + count]] -= 1
    error[count:] = 0
    error /= np.float32(count)
    back = (error @ weights.out.T).reshape(-1, NEW, WIDTH)
    by_score = back @ value.transpose(0, 2, 1)
    by_score -= (back * seen.reshape(back.shape)).sum(axis=2, keepdims=True)
    by_score *= attention
    slope = np.zeros((len(query) + 1, NEW, 3 * WIDTH), np.float32)
    slope[1:, :, :WIDTH] = by_score @ key / _ROOT
    for at, part in ((WIDTH, by_score.transpose(0, 2, 1) @ query / _ROOT), (2 * WIDTH, attention.transpose(0, 2, 1) @ back)):
        slope[:-1, :, at:at + WIDTH] += part[:, :NEW]
        slope[1:, :, at:at + WIDTH] += part[:, NEW:]
    distance = np.bincount(_BACK.ravel(), by_score.sum(axis=0).ravel(), 2 * NEW)
    return Weights(slope.reshape(-1, 3 * WIDTH), seen.T @ error, distance.astype(np.float32))


def train(weights: Weights, pairs: np.ndarray, words: Words, run: Run, rate: float, passes: int = 1) -> Weights:
    """Weights after passes over a run in batches, by Adam; a batch moves the vectors of its own subwords only."""
    weights = Weights(*(w.copy() for w in weights))
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    batches = run.batches()
    for _ in range(passes):
        for at in np.random.default_rng(len(batches)).permutation(len(batches)):
            (part, count), step = batches[at], step + 1
            distinct, place = np.unique(part.words, return_inverse=True)
            own = words.take(distinct)
            used, local = np.unique(own.subwords, return_inverse=True)
            own = Words(local, own.begin)
            slope = gradients(weights, pairs, own.vectors(weights.vectors[used])[place], part, count)
            sizes = np.diff(own.begin)
            by_word = summed(slope.vectors, place, len(distinct)) / sizes[:, None].astype(np.float32)
            slope = slope._replace(vectors=summed(np.repeat(by_word, sizes, axis=0), local, len(used)))
            for w, one, two, k, g in zip(weights, first, second, (used, slice(None), slice(None)), slope, strict=True):
                one[k] = mean = np.float32(0.9) * one[k] + np.float32(0.1) * g
                two[k] = square = np.float32(0.98) * two[k] + np.float32(0.02) * g * g
                w[k] -= np.float32(rate / (1 - 0.9**step)) * mean / (np.sqrt(square / np.float32(1 - 0.98**step)) + np.float32(1e-6))
    return weights
