"""The prefix tree of conversations against a plain tree of dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from bookline.llm import conversation_tree as T

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        tree = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in tree),
                 sum(not any(m[:-1] == n and m for m in tree) for n in tree),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in tree if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _tree(spark, conversations) -> set[tuple]:
    rows = [(c, turns, "x") for c, turns in conversations.items()]
    found = [tuple(r) for r in T.conversation_tree(spark.createDataFrame(rows, TURNS)).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_a_plain_tree(spark):
    rng = random.Random(4)
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("user", "a b"), ("user a", "b")]
    conversations = {c * 9000: [rng.choice(turns[:2 + c % 5]) for _ in range(rng.randrange(7))] for c in range(90)}
    conversations[5] = []
    assert _tree(spark, conversations) == plain_tree(conversations)


def test_many_copies_and_a_long_conversation(spark):
    conversations = {c: [("user", "hello"), ("assistant", "x" * 100_000)] for c in range(300)}
    conversations[1000] = [("user", str(i)) for i in range(40)]
    conversations |= {c: conversations[1000][:c % 100] + [("user", "x" * (c % 3))] * (c % 7) for c in range(2001, 2040)}
    conversations |= {c + 1000: turns for c, turns in conversations.items() if 2010 < c < 2030}
    conversations[20_000] = conversations[0]
    assert _tree(spark, conversations) == plain_tree(conversations)


def test_no_conversations(spark):
    assert T.conversation_tree(spark.createDataFrame([], TURNS)).collect() == []


def test_conversations_without_turns(spark):
    assert _tree(spark, {3: [], 2: None}) == plain_tree({3: [], 2: []})


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "user", "z")]
    found = T.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(1)))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("user", "z")]}
