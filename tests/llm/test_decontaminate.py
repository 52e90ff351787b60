"""Leaked benchmark items against a plain search by the distance matrix."""

from __future__ import annotations

import re

import numpy as np

from bibstats.llm.decontaminate import find_leaks, item_blocks, without_leaks


def plain_leaks(docs, items):
    found = {}
    for d, text in docs.items():
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        for i, item in items.items():
            pattern = re.findall("[0-9a-z\x80-\U0010ffff]+", (item or "").lower())
            if not pattern:
                continue
            row = [0] * (len(words) + 1)
            for n, x in enumerate(pattern, 1):
                new = [n]
                for j, y in enumerate(words, 1):
                    new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
                row = new
            if min(row) <= int(0.2 * len(pattern)):
                found[d, i] = min(row)
    return found


def test_matches_plain_search(spark):
    rng = np.random.RandomState(7)
    vocabulary = np.array([f"w{i}" for i in range(40)])
    items = {i: " ".join(rng.choice(vocabulary, rng.randint(3, 40))) for i in range(12)} | {90: None, 91: "", 92: "few words", 93: "w3 w5", 94: "W7, w7 w1", 95: "?!"}
    docs = {-1: None, -2: "", -3: "?!"}
    for d in range(150):
        words = list(rng.choice(vocabulary, rng.randint(0, 60)))
        for i in rng.choice(12, rng.randint(0, 3)):
            leak = items[i].split()
            for _ in range(rng.randint(0, len(leak) // 3 + 1)):
                leak[rng.randint(len(leak))] = rng.choice(["new", "two words", "", "w1"])
            at = rng.randint(len(words) + 1)
            words[at:at] = leak
        docs[d] = ", ".join(words).title()
    table = spark.createDataFrame([(d, t, 0) for d, t in docs.items()], "doc_id long, text string, n_edits int")
    benchmark = spark.createDataFrame([*items.items(), (90, None)], "item_id long, text string")
    want = plain_leaks(docs, items)
    assert len(want) > 50
    for block in (2000, 1 << 20):
        assert {(r.doc_id, r.item_id): r.n_edits for r in find_leaks(table, benchmark, block).collect()} == want
        assert {r.doc_id for r in without_leaks(table, benchmark, block).collect()} == set(docs) - {d for d, _ in want}
    assert find_leaks(table.limit(0), benchmark).count() == 0
    assert find_leaks(table, benchmark.limit(0)).count() == 0 and without_leaks(table, benchmark.limit(0)).count() == len(docs)


def test_short_items_are_found_unchanged_in_repeated_and_very_long_texts(spark):
    long = "some filler words " * 100_000 + "the red\nfox, ran " + "and more filler " * 1000
    docs = [(1, long), (2, "The red fox!"), (2, "The red fox!"), (3, "the red dog"), (4, "the redfox"), (5, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "the red fox"), (8, "... ")], "item_id long, text string")
    found = sorted(map(tuple, find_leaks(table, benchmark).collect()))
    assert found == [(1, 7, 0, 300_000, 3), (2, 7, 0, 0, 3), (2, 7, 0, 0, 3)]
    assert sorted(r.doc_id for r in without_leaks(table, benchmark).collect()) == [3, 4, 5]


def test_blocks_are_bounded_by_bytes_and_hold_every_item(spark):
    items = [(i, f"item {i} " * (1 + 40 * (i % 7))) for i in range(500)]
    blocks = list(item_blocks(spark.createDataFrame(items, "item_id long, text string"), 40_000))
    assert len(blocks) > 10 and sorted(tuple(r) for b in blocks for r in b) == items
    assert max(sum(len(r.text) for r in b) for b in blocks) < 40_000
