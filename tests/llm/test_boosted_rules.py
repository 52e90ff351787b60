"""Quality rules against a plain-Python count, held-out accuracy and monotonic scores."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from bibstats.llm.boosted_rules import FEATURES, fit_boosted_trees, keep_good_documents, quality_report, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def odd_texts():
    rng = np.random.RandomState(1)
    made = [" ".join(rng.choice(list("abcdé"), n)) + "\n" * (n % 3) for n in range(60)]
    return [None, "", "\n\n", " \t\x0b", "a", "a b c d e a b c d e", "x x x x x x", "é\nü é\nü é", "a b c", "l\nl\r\nl", *made, "wort " * 300_000]


def test_counts_match_plain_python():
    texts = odd_texts()
    counts, inputs = text_statistics(pa.array(texts))
    assert counts.tolist() == [plain_counts(t) for t in texts]
    assert np.isfinite(inputs).all()
    sliced = text_statistics(pa.array(texts)[5:20])[0]
    assert sliced.tolist() == counts[5:20].tolist()


def test_trees_learn_and_keep_directions():
    rng = np.random.RandomState(2)
    x = rng.rand(4000, 3)
    y = ((x[:, 0] < 0.6) & (np.abs(x[:, 1] - 0.5) < 0.3)).astype(float)
    trees = fit_boosted_trees(x[:3000], y[:3000], [-1, 0, -1])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    for j in (0, 2):
        low, high = x.copy(), x.copy()
        high[:, j] += rng.rand(len(x))
        assert (trees.score(high) <= trees.score(low) + 1e-12).all()


def test_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    report = quality_report(docs, labels.where("doc_id % 4 != 0")).join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = report.where("NOT base_failed").select("kept", "quality").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.9


def test_odd_rows(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0)], "doc_id long, quality int")
    assert quality_report(docs, labels).count() == 2 * len(texts)
    kept = keep_good_documents(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() > 0
    assert keep_good_documents(docs.limit(0), labels).count() == 0
    assert quality_report(docs.limit(0), labels.limit(0)).count() == 0
