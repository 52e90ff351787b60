"""The rule ensemble: held-out accuracy, sparse weights and odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from bibstats.llm.rule_ensemble import classify_quality, lasso_logistic


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = classify_quality(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    good = np.array([r.score for r in rows if r.held_out and r.quality == 1])
    bad = np.array([r.score for r in rows if r.held_out and r.quality == 0])
    assert np.mean(good[:, None] > bad[None, :]) > 0.9


def test_lasso_finds_the_few_columns_that_matter():
    rng = np.random.RandomState(5)
    x = (rng.rand(5000, 30) < 0.4).astype(float)
    y = (rng.rand(5000) < 1 / (1 + np.exp(1 - 3 * x[:, 3] + 3 * x[:, 7]))).astype(float)
    _, weights = lasso_logistic(x, y, 0.01)
    assert set(np.flatnonzero(np.abs(weights) > 0.5)) == {3, 7} and (weights == 0).sum() > 20


def test_odd_rows(spark):
    texts = [None, "", " ", "\n", "A B C!", "wort " * 200_000]
    docs = spark.createDataFrame([(i or None, t, 0.5) for i, t in enumerate(texts)] * 2, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None), (5, 0), (5, 1)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        rows = classify_quality(docs, some).collect()
        assert len(rows) == 12 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert classify_quality(docs.limit(0), labels).count() == 0
