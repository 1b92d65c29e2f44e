"""The prefix tree against one that is built in memory; all conversations are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from strongroom.llm.conversation_trie import build_trie, prefix_nodes, turn_lists

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key string"


def expected(conversations):
    members = {}
    for conv, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv, len(path)))
    out = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under)]
        ends = sorted(c for c, length in convs if length == len(node))
        out.append((min(c for c, _ in convs), len(node), min(c for c, _ in members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in under), len(leaves), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                    sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(n, seed=3):
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "user", None]), pick.choice(["hi", "hi", "é" * 5, "", None, "a longer text"]))
    rows = [(pick.randint(-50, 10_000) * 1000 + i, [("user", "hi")] * pick.choice([0, 1, 3]) + [turn() for _ in range(pick.randint(0, 6))]) for i in range(n)]
    return rows + [(5 + i, [("user", "the same"), ("assistant", "answer")]) for i in range(60)] + [(77, None), (78, []), (78, [("user", "hi")])]


@pytest.mark.parametrize("partitions", [40, 2])
def test_nodes(spark, partitions):
    rows = made_up(150)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        convs = spark.createDataFrame([(*r, "x") for r in rows] + [(None, [("user", "no id")], "x")], SCHEMA)
        assert sorted(map(tuple, prefix_nodes(convs).collect()), key=str) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_without_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert sorted(map(tuple, prefix_nodes(spark.createDataFrame([(4, None, "x")], SCHEMA)).collect())) == expected([(4, None)])


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", None), (1, 1, None, "b"), (1, 1, "a", "b"), (2, 0, "user", "x")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", ""), ("", "b"), ("a", "b"), ("user", "c")], 2: [("user", "x")]}


def test_arrays_lead_to_every_conversation():
    pick = random.Random(2)
    convs = sorted([pick.choice(range(40)) for _ in range(pick.randint(0, 7))] for _ in range(3000))
    starts = np.cumsum([0, *map(len, convs)])
    base, check, turns = build_trie(np.array(sum(convs, [])), starts)
    nodes = {(): 0}
    for conv, start in zip(convs, starts):
        slot = 0
        for depth in range(len(conv)):
            below = base[slot] + turns[start + depth]
            assert check[below] == slot and nodes.setdefault(tuple(conv[:depth + 1]), below) == below
            slot = below
    assert len(set(nodes.values())) == len(nodes) == np.count_nonzero(check >= 0) and len(base) < 2 * len(nodes)
