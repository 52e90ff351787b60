"""The conversation trie against a plain version that lists every prefix. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bibstats.llm import conversation_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), *totals[node], digest))
    return sorted(out, key=str)


def in_order(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("block_turns", [2, 4, 256])
def test_nodes_equal_the_plain_version(spark, block_turns):
    rng = random.Random(block_turns)
    words = ["hi", "grüß dich", "", "no", "yes"]
    conversations = {c: [(rng.choice("ua"), rng.choice(words)) for _ in range(rng.choice([0, 1, 3, 9]))] for c in range(60)}
    conversations[70] = conversations[71] = [("u", "again")] * 21
    conversations[72] = [("u", "again")] * 17
    conversations[1000] = []
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = trie.hashed_turns(spark.createDataFrame(rows, COLUMNS))
    conv_ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert in_order(trie.trie_nodes(turns, conv_ids, block_turns)) == plain_nodes(conversations)


def test_nulls_ties_and_repeated_turns_have_a_place(spark):
    rows = [
        (1, None, None, None),
        (1, 5, "b", "y"),
        (1, 5, "a", "z"),
        (1, 5, "a", "z"),
        (2, -3, "", ""),
        (2, 0, "a", "z"),
        (None, 1, "a", "left out"),
    ]
    df = spark.createDataFrame(rows, COLUMNS).withColumn("depth", F.lit("other"))
    expected = {1: [("", ""), ("a", "z"), ("a", "z"), ("b", "y")], 2: [("", ""), ("a", "z")]}
    assert in_order(trie.conversation_trie(df)) == plain_nodes(expected)


def test_an_empty_table_gives_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], COLUMNS)).count() == 0
