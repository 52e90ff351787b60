"""Removal of repeated windows against a plain-Python version."""

from __future__ import annotations

from collections import Counter

import numpy as np

from bibstats.llm.window_dedup import remove_repeated_windows, window_dedup_report


def plain_removal(texts, size):
    words = [(t or "").encode().split() for t in texts]
    often = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - size + 1) if often[tuple(w[i : i + size])] > 1 for j in range(size)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def made_up_texts():
    rng = np.random.RandomState(12)
    vocabulary = ["a", "b", "c", "é", "word", "Word", "x y"]
    passages = [list(rng.choice(vocabulary, rng.randint(5, 90))) for _ in range(8)]
    texts = [None, "", " \n", "a " * 34, "a " * 35, "b " * 36, "a b " * 200]
    for _ in range(120):
        parts = [passages[i] if i < 8 else list(rng.choice(vocabulary, rng.randint(0, 60))) for i in rng.randint(0, 14, rng.randint(0, 5))]
        words = [w for p in parts for w in p]
        if words and rng.rand() < 0.5:
            words[rng.randint(len(words))] = "edit"
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_matches_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spot string")
    for size in (35, 12):
        got = {r.doc_id or 0: tuple(r)[1:] for r in remove_repeated_windows(docs, size).collect()}
        assert [got[i] for i in range(len(texts))] == plain_removal(texts, size)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "w1 " * 40), (1, "w1 " * 40), (2, " ".join(map(str, range(50)))), (2, "other")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in window_dedup_report(docs).collect()) == [(1, 40), (1, 40), (2, 0), (2, 0)]
    assert window_dedup_report(docs.limit(0)).count() == 0
