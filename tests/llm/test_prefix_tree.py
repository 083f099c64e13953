"""Prefix trees and list ranking against plain walks."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pitchside.llm import list_ranking, prefix_tree
from pitchside.llm.list_ranking import sums_to_end
from pitchside.llm.prefix_tree import number_turns

RNG = random.Random(12)


@pytest.fixture
def small_steps(monkeypatch):
    """Make small tables take the way of large ones."""
    monkeypatch.setattr(list_ranking, "FOLLOWED", 20)
    monkeypatch.setattr(list_ranking, "SPACING", 4)
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", 4)
    monkeypatch.setattr(prefix_tree, "PACKED_IDS", 3)


def test_sums_along_lists(spark, small_steps):
    ids = RNG.sample(range(10**6), 300)
    lists = [ids[:250], ids[250:299], ids[299:]]
    rows, wanted = [], {}
    for own in lists:
        values = [RNG.randint(-5, 9) for _ in own]
        for k, link in enumerate(own):
            rows.append((link, own[k + 1] if k + 1 < len(own) else None, values[k], 1))
            wanted[link] = (sum(values[k:]), len(own) - k)
    links = spark.createDataFrame(rows, "id long, next long, value long, one long")
    found = sums_to_end(links, ["value", "one"]).collect()
    assert len(found) == 300 and {r["id"]: (r["value"], r["one"]) for r in found} == wanted
    assert sums_to_end(links.limit(0), ["one"]).count() == 0


def walked(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node of the tree, from all beginnings of all conversations."""
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = {x for x in below if len(x) == len(node) + 1}
        leaves = sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_tree_equals_a_walk_of_all_beginnings(spark, small_steps):
    # Made-up turns; many conversations share their beginnings, some are equal, one is long.
    options = [("user", "hi there"), ("bot", "hi there"), ("user", "a b c"), ("", ""), ("us", "er:x"), ("use", "r:x")]
    talks = {k: RNG.choices(options, [9, 3, 2, 1, 1, 1], k=RNG.randint(0, 6)) for k in range(60)}
    talks |= {100 + k: [options[0], options[1]] for k in range(12)} | {200: RNG.choices(options, k=40)}
    rows = [(k, n if n else None, *(x or None for x in turn), 1) for k, turns in talks.items() for n, turn in enumerate(turns)]
    RNG.shuffle(rows)
    turns = number_turns(spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int"))
    ids = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    found = prefix_tree.prefix_tree(turns, ids).collect()
    assert sorted((tuple(r)[:8] for r in found), key=repr) == walked(talks)
    arcs = sorted(x for r in found for x in (r["enters"], r["leaves"]))
    assert arcs == list(range(2 * len(found)))
    root = next(r for r in found if r["depth"] == 0)
    assert (root["enters"], root["leaves"]) == (0, 2 * len(found) - 1)


def test_no_turns_and_no_conversations(spark):
    turns = number_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert [tuple(r)[:7] for r in prefix_tree.prefix_tree(turns, ids).collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert prefix_tree.prefix_tree(turns, ids.limit(0)).count() == 0
