"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitchside.llm import lexical_search, text
from pitchside.llm.lexical_search import TERM, best_of_lists, search

RNG = random.Random(9)
WORDS = [f"w{k}" for k in range(60)] + ["é", "É", "漢字", "Stone", "STONE"]


def made_up_text(n: int) -> str:
    return "".join(RNG.choices(WORDS, [1 / (k + 1) for k in range(len(WORDS))])[0] + RNG.choice([" ", ", ", "-", "\n"]) for _ in range(n))


def terms(x: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))


def scored(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    held = [(k, Counter(terms(t))) for k, t in docs if k is not None and terms(t)]
    size, total = len(held), sum(sum(c.values()) for _, c in held)
    asked: dict = {}
    for item, t in items:
        asked.setdefault(item, set()).update(terms(t))
    found = []
    for item, own in asked.items():
        scores = []
        for k, counts in held:
            m = 10 + 90 * sum(counts.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * sum(t in c for _, c in held) + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in own if t in counts)
            scores += [(-score, k)] if score else []
        found += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most], 1)]
    return found


@pytest.mark.parametrize("block", [50, 2_000_000])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    docs = [(k, made_up_text(RNG.randint(0, 60))) for k in range(150)]
    docs += [(200 + k, docs[k][1]) for k in range(40)] + docs[:3] + [(300, None), (301, ""), (302, "- !"), (None, "w1 w2"), (303, made_up_text(3_000))]
    items = [(k, made_up_text(RNG.randint(1, 12))) for k in range(12)] + [(3, "w59 é"), (None, "stone W0"), (90, None), (91, "..."), (92, "unknown")]
    RNG.shuffle(docs)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item string").repartition(3)
    found = [tuple(r) for r in search(table, spark.createDataFrame(items, "item_id long, text string"), most=5).collect()]
    assert sorted(found, key=repr) == sorted(scored(docs, items, 5), key=repr)


def test_very_long_texts_are_cut_after_words():
    data = np.frombuffer(b"one two\n" * 90 + b"x" * 300, np.uint8)
    parts = list(text.pieces(data, 100))
    assert [a for a, _ in parts[1:]] == [b for _, b in parts[:-1]] and parts[-1][1] == len(data)
    assert all(data[b] in b" \n" for _, b in parts[:-1]) and list(text.pieces(data[:0])) == [(0, 0)]


def test_passes_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(k, made_up_text(20)) for k in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{k}", made_up_text(5)) for k in range(9)], "item_id string, text string")
    once = search(docs, items).collect()
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 10)
    assert sorted(search(docs, items).collect()) == sorted(once) and once
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def test_reading_stops_before_the_end_of_long_lists():
    # One document leads both lists, so that the long tails can't change the best.
    gains = np.concatenate([[1000], np.arange(500, 0, -1), [900], np.arange(400, 0, -1)])
    docs = np.concatenate([[7], np.arange(10, 510), [7], np.arange(10, 410)])

    class Counted(np.ndarray):
        """Counts the postings whose gains are read."""

        read = 0

        def __getitem__(self, key):
            Counted.read += np.size(key) if isinstance(key, np.ndarray) else 0
            return np.asarray(super().__getitem__(key))

    found, scores = best_of_lists(np.repeat([0, 1], [501, 401]), docs, gains.view(Counted), 600, 1, np.empty(0))
    assert (found.tolist(), scores.tolist()) == ([7], [1900]) and Counted.read < 100
