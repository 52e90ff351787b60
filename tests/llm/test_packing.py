"""Packed sequences: whole texts, kept limits and conflicts, tight filling."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from bibstats.llm.near_dup import near_duplicate_report
from bibstats.llm.packing import best_fit, pack_documents, text_pieces


def test_round_trip_limits_and_conflicts(spark):
    rng = np.random.RandomState(8)
    texts = ["", None, "\n ", " a\t", "wort\n" * 5000, *(" x \n".join(map(str, range(rng.randint(1, 150)))) for _ in range(600))]
    rows = [(i if i != 7 else None, t, f"s{rng.randint(40) * (i % 3)}" if i % 11 else None, i) for i, t in enumerate(texts + texts[:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    packed = pack_documents(docs, capacity=200, shard_docs=150).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append((r.piece, r.text))
        by_sequence[r.sequence_id].append(r)
    assert {i: "".join(t for _, t in sorted(p)) for i, p in by_doc.items()} == {i: t or "" for i, t, _, _ in rows}
    info = {i: (s, t or "") for i, t, s, _ in rows}
    for held in by_sequence.values():
        assert sum(r.n_words for r in held) <= 200 and sorted(r.slot for r in held) == list(range(len(held)))
        for part in (0, 1):
            assert max(Counter(info[r.doc_id][part] for r in held).values()) == 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_tightest_compatible_bin():
    pieces = [p for i, n in enumerate([6, 7, 3, 3, 2]) for p in text_pieces(i, "w " * n, 10)]
    assert best_fit(pieces, [0, 1, 2, 2, 3], [0, 1, 2, 3, 4], 10) == [(1, 0), (0, 0), (0, 1), (1, 1), (2, 0)]
    assert best_fit(pieces[:3], [0, 1, 1], [0, 1, 2], 10) == [(1, 0), (0, 0), (1, 1)]
    assert best_fit(pieces[:3], [0, 1, 2], [2, 1, 1], 10) == [(1, 0), (0, 0), (1, 1)]


def test_sequences_are_filled(spark, medium_dir):
    packed = pack_documents(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    total, used = packed.selectExpr("sum(n_words)", "1024 * count(DISTINCT sequence_id)").first()
    assert total / used > 0.8


def test_near_copies_stay_apart_and_shards_are_bounded_by_bytes(spark):
    rng = np.random.RandomState(3)
    originals = [list(rng.choice([f"w{i}" for i in range(5000)], 60)) for _ in range(20)]
    rows = []
    for i in range(100):
        words = originals[i % 20].copy()
        words[rng.randint(60)] = f"new{i}"
        rows.append((i, " ".join(words), f"s{i}"))
    rows.append((100, "huge " * 300_000, "s100"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    grouped = docs.join(near_duplicate_report(docs), "doc_id")
    packed = pack_documents(grouped, F.col("group_id"), shard_bytes=400_000).drop("text").collect()
    held = defaultdict(list)
    for r in packed:
        held[r.sequence_id].append(r.doc_id % 20 if r.doc_id < 100 else -1)
    assert sum(r.n_words for r in packed) == 100 * 60 + 300_000
    assert all(max(Counter(h).values()) == 1 for h in held.values())
    assert len({r.sequence_id >> 32 for r in packed}) > 1
