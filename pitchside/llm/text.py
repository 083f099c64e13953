"""Fast word-level views of Arrow text columns, shared by the text operators.

A word is a run of bytes other than space and the controls 0x09-0x0D; letters
A-Z count as lower case. Null texts are empty. Everything works on the UTF-8
bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that are worked on at a time; bounds the memory of a task.
SLICE_BYTES = 4 << 20

_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that no part holds more than ``limit`` bytes of text, or else one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    solid = _SOLID[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    letters = data[within + np.repeat(starts, lengths)]
    return mixed(np.add.reduceat(_CODES[letters] * powers[within], at))


def shingles(hashes: np.ndarray, firsts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and where each text's begin.

    A shingle is ``words`` words in a row. A text with fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    counts = np.diff(firsts)
    sizes = np.where(counts >= words, counts - words + 1, (counts > 0).astype(counts.dtype))
    text = np.repeat(np.arange(len(counts)), sizes)
    begin = np.cumsum(sizes) - sizes
    start = np.arange(len(text)) - begin[text] + firsts[:-1][text]
    held = np.minimum(counts, words)[text]
    values = np.full(len(text), np.uint64(words))
    for k in range(words):
        there = held > k
        step = np.zeros(len(text), np.uint64)
        step[there] = hashes[start[there] + k] + np.uint64(1)
        values = mixed(values * _STEP + step)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def pieces(data: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Where to cut one text into parts of about ``limit`` bytes that end after a word; an empty text is one part."""
    at = 0
    while at < len(data) or not at:
        to = min(len(data), at + limit)
        while to < len(data) and _SOLID[data[to]]:
            to += 1
        yield at, to
        at = max(to, 1)
