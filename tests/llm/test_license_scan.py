"""License scans against a plain word search, and suppression of overlapping rules."""

from __future__ import annotations

import re

import numpy as np
import pytest

from bibstats.llm.license_scan import BASE_PHRASES, GATES, LICENSES, NOTICES, SHORT_NAMES, rules, scan_licenses, scan_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in BASE_PHRASES.items():
        phrase = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_match_plain_search(spark):
    rng = np.random.RandomState(4)
    pool = "under the MIT License apache license, version 2 2.0 cc BY-NC\ncc-by nc É mit İ Under_the".split(" ")
    texts = [" ".join(rng.choice(pool, rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "!!", "under the mit license " * 20_000, "under the mit licenses", "xcc by nc", "cc by ncé"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    got = {r.doc_id: tuple(r)[1:6] for r in scan_licenses(docs).collect()}
    assert got == {i: plain_scan(t) for i, t in enumerate(texts)}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_labels_beyond_the_base():
    def labels(text):
        return scan_text(text.encode())["labels"]

    assert labels("This work is licensed under the GNU General Public License, version 3.") == "gpl-3"
    assert labels("Licensed under CC BY-NC-SA 4.0") == "cc-by-nc,cc-by-nc-sa"
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == "bsd-3"
    assert labels("Ich gehe mit Lizenz, released in spring") == ""
    assert len(rules()) > 200


STATEMENTS = {
    "Licensed under the GPLv2": "gpl-2",
    "This library is GNU GPL version 3": "gpl-3",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "gpl,gpl-2",
    "distributed under the BSD license": "bsd",
    "the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software)": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2",
    "It was provided by the general public, as is usual.": "",
    "Permission to build was granted by the city; all rights of way stay.": "",
}


@pytest.mark.parametrize("text", STATEMENTS)
def test_common_statements(text):
    assert scan_text(text.encode())["labels"] == STATEMENTS[text]


def fixed_part(pattern):
    """A pattern with its groups and optional characters replaced, which every match contains."""
    groups = 1
    while groups:
        pattern, groups = re.subn(r"\([^()]*\)\??", "#", pattern)
    return re.sub(r".\?", "#", pattern)


def test_notices_contain_their_keywords():
    for x in (*NOTICES, *SHORT_NAMES):
        assert len(x.keyword) > 2 and x.keyword in fixed_part(x.pattern), x
        assert any(gate.decode() in fixed_part(x.pattern) for gate in GATES), x


def test_every_spelling_contains_its_keyword():
    assert scan_text(b"Released under the PSF license version 2")["labels"] == "python-2"
    for x in LICENSES:
        assert all(x.keyword in spelling for spelling in fixed_part(x.spellings).split("|")), x


def test_inner_detections_are_suppressed():
    found = scan_text(b"Released under the MIT License. See the MIT license for details.")
    assert [(x["first_word"], x["n_words"]) for x in found["detections"]] == [(0, 5), (1, 4), (5, 6)]
    assert found["score"] == 1.0 and scan_text(b"a bsd 2 clause license")["score"] == 0.6 and scan_text(None)["score"] == 0.0
