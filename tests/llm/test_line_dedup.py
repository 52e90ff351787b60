"""Line dedup against a plain-Python version."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from bibstats.llm.line_dedup import line_dedup_report, without_shared_lines


def key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain_dedup(texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest(), "\n".join(kept))
    return out


def odd_texts():
    rng = np.random.RandomState(3)
    pool = ["", " ", "short", "exactly 10", "EXACTLY 10", "\tA shared line\r", "a shared line", "ÉCOLE PRIMAIRE", "École primaire", "école primaire", "\u00a0a shared line", "𝒳" * 9, "𝒳" * 10]
    texts = ["\n".join(rng.choice(pool, rng.randint(1, 12))) for _ in range(60)]
    return dict(enumerate([None, "", "\n", "a shared line", *texts, "\n".join(map(str, range(10**9, 10**9 + 30_000)))], start=-2))


def test_matches_plain_version(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, keys int")
    want = plain_dedup(texts)
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup_report(docs).collect()} == {i: w[:3] for i, w in want.items()}
    cleaned = without_shared_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: w[3] for i, w in want.items()}


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(5, "a line of text"), (5, "a line of text"), (6, "a line of text"), (6, "another text\na line of text"), (None, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_dropped) for r in line_dedup_report(docs).collect()) == [(0, 0), (5, 0), (5, 0), (6, 1), (6, 2)]
    assert line_dedup_report(docs.limit(0)).count() == 0
