"""Removal of repeated strings against a plain-Python version."""

from __future__ import annotations

import re

import numpy as np
import pytest

from bibstats.llm import suffix_dedup
from bibstats.llm.suffix_dedup import remove_repeated_strings, suffix_dedup_report


def plain_removal(texts, size):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            string = data[at : at + size]
            if string in seen:
                gone[at : at + size] = b"\1" * size
            seen.add(string)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts():
    rng = np.random.RandomState(13)
    pieces = ["".join(rng.choice(list("ab cdé\0\n𝒳"), rng.randint(20, 400))) for _ in range(10)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "ab" * 300, pieces[0] * 3]
    for _ in range(150):
        parts = [pieces[i] if i < 10 else "".join(rng.choice(list("xyz "), rng.randint(0, 200))) for i in rng.randint(0, 16, rng.randint(0, 5))]
        text = "".join(parts)
        at = rng.randint(len(text) + 1)
        texts.append(text[:at] + rng.choice(["", "!", "edit"]) + text[at:])
    return {int(i): t for i, t in zip(rng.permutation(len(texts)), texts)}


@pytest.mark.parametrize("shard_variants", [1000, 3])
def test_matches_plain_version(spark, monkeypatch, shard_variants):
    monkeypatch.setattr(suffix_dedup, "SHARD_VARIANTS", shard_variants)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in texts.items()], "doc_id long, text string, stretch string")
    got = {r.doc_id or 0: (*r[1:4], bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == plain_removal(texts, 100)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(map(chr, range(200, 320)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, "other")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in suffix_dedup_report(docs).collect()) == [(1, 0), (1, 0), (2, 0), (2, 240)]
    assert suffix_dedup_report(docs.limit(0)).count() == 0
