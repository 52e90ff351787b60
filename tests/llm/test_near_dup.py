"""Near-duplicate groups against all-pairs comparisons of small texts."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from bibstats.llm import near_dup
from bibstats.llm.edit_distance import banded_distance
from bibstats.llm.near_dup import components, distinct_texts, near_duplicate_report, one_of_each_group


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def phrases(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def made_up_texts():
    rng = np.random.RandomState(9)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "", "?!", "one", "One!", "two words"]
    passage = " ".join(rng.choice(vocabulary, 40))
    for _ in range(60):
        original = list(rng.choice(vocabulary, rng.randint(5, 250)))
        texts.append(" ".join(original))
        for _ in range(rng.randint(0, 6)):
            copy = list(original)
            for at in rng.randint(0, len(copy), rng.randint(0, 1 + len(copy) // 30)):
                copy[at] = "new"
            texts.append(" ".join(copy))
        texts.append(" ".join(rng.choice(vocabulary, 200)) + " " + passage)
    return [texts[i] for i in rng.permutation(len(texts))]


def test_groups(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = near_duplicate_report(docs).collect()
    group = {r.doc_id: r.group_id for r in rows}
    assert sorted(group) == list(range(len(texts)))
    links = {i: {i} for i in group}
    for i, j in combinations(range(len(texts)), 2):
        a, b = words(texts[i]), words(texts[j])
        common, union = len(phrases(texts[i]) & phrases(texts[j])), len(phrases(texts[i]) | phrases(texts[j]))
        if (texts[i] or "") == (texts[j] or "") or union and common >= 0.8 * union:
            assert group[i] == group[j]
        if (texts[i] or "") == (texts[j] or "") or a and banded_distance(a, b, int(0.2 * max(len(a), len(b)) + 1e-9)) is not None:
            links[i].add(j)
            links[j].add(i)
    for first in set(group.values()):
        members, reached, ahead = {i for i in group if group[i] == first}, {first}, [first]
        while ahead:
            new = (links[ahead.pop()] & members) - reached
            reached |= new
            ahead += new
        assert reached == members and min(members) == first
    assert {r.doc_id for r in rows if r.kept} == set(group.values())
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


@pytest.mark.parametrize("edited", [0.05, 0.1, 0.15, 0.2])
def test_copies_with_up_to_a_fifth_of_the_words_edited_are_linked(spark, edited):
    # made-up words; every second text is an edited copy of the one before it
    rng = np.random.RandomState(int(100 * edited))
    texts = []
    for n in range(200):
        original = [f"w{i}" for i in rng.randint(0, 10**5, 60 + n)]
        copy = list(original)
        for at in rng.choice(len(copy), int(edited * len(copy)), replace=False):
            copy[at] = f"n{rng.randint(10**6)}"
        texts += [" ".join(original), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_duplicate_report(docs).collect()}
    assert sum(group[i + 1] == i for i in range(0, 400, 2)) >= 190
    assert all(group[i] == i for i in range(0, 400, 2))


def test_copies_changed_in_different_places(spark):
    # made-up words; copies with different blocks replaced are only similar to the original
    original = [f"w{i}" for i in range(1000)]
    texts = [" ".join(original)]
    for copy in range(300):
        at = copy % 9 * 105
        texts.append(" ".join(original[:at] + [f"c{copy}x{i}" for i in range(105)] + original[at + 105 :]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.group_id for r in near_duplicate_report(docs).collect()} == {0}


@pytest.mark.parametrize("block_bytes", [near_dup.BLOCK_BYTES, 20_000])
def test_all_similar_texts_with_a_common_entry_are_linked(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_dup, "BLOCK_BYTES", block_bytes)
    # made-up texts around one passage, so that many unlike texts have entries in common
    rng = np.random.RandomState(3)
    passage, texts = [f"p{i}" for i in range(30)], []
    for _ in range(40):
        own = [f"w{i}" for i in rng.randint(0, 500, 30)]
        for _ in range(rng.randint(1, 5)):
            copy = passage + own
            for at in rng.randint(0, 60, rng.randint(0, 14)):
                copy[at] = f"n{rng.randint(10**6)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketch = {r.keeper.doc_id: set(r.sketch) for r in distinct_texts(docs).collect()}
    first = {i: i for i in sketch}
    for i, j in combinations(sorted(sketch), 2):
        a, b = texts[i].split(), texts[j].split()
        if sketch[i] & sketch[j] and banded_distance(a, b, 12) is not None:
            low, high = sorted((first[i], first[j]))
            first = {k: low if x == high else x for k, x in first.items()}
    assert {r.doc_id: r.group_id for r in near_duplicate_report(docs).collect() if r.doc_id in first} == first


def test_the_lower_bound_never_exceeds_the_distance():
    rng = np.random.RandomState(4)
    for _ in range(300):
        one, two = (rng.randint(0, 12, rng.randint(1, 15)).astype(np.uint32) for _ in range(2))
        assert near_dup.least_edits(one, two) <= banded_distance(one.tolist(), two.tolist(), 15)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(99)] + [(200 + i, 300 - i) for i in range(40)] + [(500, i) for i in range(501, 560)]
    rows = components(spark.createDataFrame(links, "text_id long, other long")).collect()
    want = {i: 0 for i in range(100)} | {i: 500 for i in range(500, 560)} | {200 + i: 200 + i for i in range(40)} | {300 - i: 200 + i for i in range(40)}
    assert {r.text_id: r["first"] for r in rows} == want


def test_odd_rows(spark):
    rows = [(None, "same text here"), (3, "same text here"), (3, "same text here"), (2, None), (2, ""), (5, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.group_id), r.kept) for r in near_duplicate_report(docs).collect())
    assert got == [("2", "2", True), ("2", "2", True), ("3", "None", False), ("3", "None", False), ("5", "5", True), ("None", "None", True)]
    assert near_duplicate_report(docs.limit(0)).count() == 0 and one_of_each_group(docs.limit(0)).count() == 0
