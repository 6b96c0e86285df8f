"""Nodes of the conversation tree against a plain count of all openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from contact_quality.llm import conversation_trie
from contact_quality.llm.conversation_trie import medians, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, path string, name int"  # clashing names


def _expected(rows, others=()):
    talks = {conv_id: [] for conv_id in others}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        turns = tuple(x[2:] for x in sorted(turns))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    found = set()
    for node, convs in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = [x for x in below[node] if len(below[x]) == 1]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x)
        ends = ",".join(str(x) for x, size in sorted(convs) if size == len(node))
        found.add((
            min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs), len(children),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def _nodes(spark, rows, others=None):
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    if others is not None:
        others = spark.createDataFrame([(x,) for x in others], "conv_id long")
    rows = [tuple(row) for row in prefix_nodes(turns, others).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_nodes_equal_plain_counts(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    chance = random.Random(shard_turns)
    says = [None, "", "a", "é😀", "long " * 50]
    rows = [
        (conv_id, turn, chance.choice([None, "user", "assistant"]), chance.choice(says))
        for conv_id in range(150)
        for turn in range(chance.randint(1, 5))
    ]
    rows += [(1000 + i, turn, "user", "again") for i in range(300) for turn in range(3)]  # copies
    rows += [(2000, turn, "user", "on") for turn in range(400)] + [(2001, turn, "user", "on") for turn in range(390)]
    rows += [(3000, None, "user", "first"), (3000, 0, "user", "second"), (None, 1, "user", "no id")]
    rows += [(3001, 1, "user", "twice")] * 2 + [(-5, 1, "user", "twice")]
    assert _nodes(spark, rows, [3000, 4000, 4001]) == _expected(rows, [3000, 4000, 4001])


def test_few_conversations(spark):
    assert _nodes(spark, []) == set()
    assert _nodes(spark, [], [7]) == _expected([], [7])
    one = [(1, 1, "user", "a")]
    assert _nodes(spark, one) == _expected(one)


def test_medians_are_all_numbers():
    assert list(medians(7)) == [3, 1, 5, 0, 2, 4, 6]
    assert all(sorted(medians(n)) == list(range(n)) for n in range(20))
