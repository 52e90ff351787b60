"""Mixing sources: shares, limits and the order of the mix."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bibstats.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), limit=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] >= limit * sizes[s]}
        if not above or above == set(names) - full:
            return target
        full |= above


def rows():
    out = [(i, " ".join(["w"] * (i % 37)), ["b", "a", "ä", "\U0001f600", "z"][min(i % 11, 4)]) for i in range(600)]
    out += [(1000 + i, "one two\tthree four\n", None) for i in range(5)]
    out += [(2000, None, "empty"), (2001, "", "empty"), (2002, "x " * 5000, "b"), (2002, "x " * 5000, "b"), (None, "no id", "a")]
    return out


@pytest.mark.parametrize("block_words", [7, 256, 100_000])
def test_sources_give_their_targets_and_documents_at_most_three_times_their_words(spark, block_words):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string").withColumn("size", F.lit("other"))
    got = mixing.mix_report(docs, block_words=block_words).collect()
    assert len(got) == len(rows())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    expected = plain_targets(sizes)
    assert {r.source: r.source_size for r in got} == dict(sizes)
    assert sizes[None] == 15
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert taken[s] == pytest.approx(target[s], abs=1.001)
    again = mixing.mix_report(docs.repartition(5), block_words=block_words).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_every_stretch_of_the_mix_keeps_the_shares(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(["w"] * 50), "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string"
    )
    sizes = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    sources = mixing.source_targets(sizes)
    schedule = mixing.slot_schedule(sources, 100)
    mix = mixing.fill_slots(mixing.place_documents(sizes, sources), schedule, 100).collect()
    by_slot = defaultdict(list)
    for r in mix:
        by_slot[r.slot].append(r)
    order = sorted(by_slot)
    share = {0: 5 / 8, 1: 2 / 8, 2: 1 / 8}
    seen = defaultdict(int)
    for i, slot in enumerate(order, 1):
        pieces = sorted(by_slot[slot], key=lambda r: r.offset)
        assert len({r.source_no for r in pieces}) == 1
        # The pieces of a slot follow each other without a gap.
        assert [r.offset for r in pieces] == [sum(p.n_words for p in pieces[:k]) for k in range(len(pieces))]
        seen[pieces[0].source_no] += 1
        assert all(abs(seen[s] - share[s] * i) < 6 for s in share)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_report(docs).count() == 0
    blank = spark.createDataFrame([(1, None, "a")], "doc_id long, text string, source string")
    assert [tuple(r) for r in mixing.mix_report(blank).collect()] == [(1, 0, 0, 0.0, 0, "a")]
