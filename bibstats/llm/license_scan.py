"""Find license statements in texts with ordered signature rules.

Every rule is a regular expression over a text's lower-case words, tried only where its
keyword occurs. Rules are ordered by how much they say; a detection inside an interval
that an earlier rule found is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class License(NamedTuple):
    """A license: its label, a word of every spelling, and its spellings as patterns over words."""

    label: str
    keyword: str
    spellings: str


class Form(NamedTuple):
    """A way to refer to a license, with the confidence of such a detection."""

    pattern: str
    confidence: float


class Notice(NamedTuple):
    """A wording of its own: the license it stands for, a word or phrase in it, and its pattern over words."""

    label: str
    keyword: str
    pattern: str


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float
    is_base: bool


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    confidence: float


#: Phrases that always count, wherever their words stand in a row.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Known licenses. Spellings are patterns over words joined by single spaces.
LICENSES = (
    License("mit", "mit", "mit|mit x11|mit expat"),
    License("apache-1", "apache", "apache(?: software)? license(?: version)? 1(?: [01])?|apache 1 [01]"),
    License("apache-2", "apache", "apache(?: software)? license(?: version)? 2(?: 0)?|apache 2 0|apache v?2"),
    License("bsd-2", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause"),
    License("bsd-3", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause"),
    License("bsd-4", "bsd", "(?:original|4 clause|four clause) bsd|bsd (?:4|four) clause"),
    License("gpl-1", "gnu general", "gnu general public license version 1"),
    License("gpl-1", "gpl", "gpl ?v?1(?: 0)?"),
    License("gpl-2", "gnu general", "gnu general public license version 2"),
    License("gpl-2", "gpl", "gpl ?v?2(?: 0)?"),
    License("gpl-3", "gnu general", "gnu general public license version 3"),
    License("gpl-3", "gpl", "gpl ?v?3(?: 0)?"),
    License("lgpl-2", "general public", "gnu (?:library|lesser) general public license version 2(?: [01])?"),
    License("lgpl-2", "lgpl", "lgpl ?v?2(?: [01])?"),
    License("lgpl-3", "gnu lesser", "gnu lesser general public license version 3"),
    License("lgpl-3", "lgpl", "lgpl ?v?3(?: 0)?"),
    License("agpl-3", "affero", "gnu affero general public license version 3"),
    License("agpl-3", "agpl", "agpl ?v?3(?: 0)?"),
    License("gfdl-1", "free documentation", "gnu free documentation license(?: version 1(?: [123])?)?"),
    License("gfdl-1", "gfdl", "gfdl(?: 1 [123])?"),
    License("mpl-1", "mozilla", "mozilla public license(?: version)? 1(?: [01])?"),
    License("mpl-1", "mpl", "mpl 1 [01]"),
    License("mpl-2", "mozilla", "mozilla public license(?: version)? 2(?: 0)?"),
    License("mpl-2", "mpl", "mpl 2 0"),
    License("epl-1", "eclipse", "eclipse public license(?: version)?(?: v)? 1(?: 0)?"),
    License("epl-1", "epl", "epl 1 0"),
    License("epl-2", "eclipse", "eclipse public license(?: version)?(?: v)? 2(?: 0)?"),
    License("epl-2", "epl", "epl 2 0"),
    License("eupl-1", "european union", "european union public licen[cs]e(?: version)?(?: 1 [012])?"),
    License("eupl-1", "eupl", "eupl(?: 1 [012])?"),
    License("cddl-1", "cddl", "cddl(?: 1 [01])?|common development and distribution license cddl"),
    License("cpl-1", "common public", "common public license(?: version)?(?: 1 0)?"),
    License("artistic-1", "artistic", "artistic license 1 0|perl artistic"),
    License("artistic-2", "artistic", "artistic license 2 0|artistic 2 0"),
    License("isc", "isc", "isc"),
    License("zlib", "zlib", "zlib|zlib libpng"),
    License("boost-1", "boost", "boost software license(?: version 1 0)?"),
    License("python-2", "python", "python software foundation license(?: version 2)?"),
    License("python-2", "psf", "psf license(?: version 2)?"),
    License("php-3", "php", "php license version 3(?: 0[01])?"),
    License("postgresql", "postgresql", "postgresql"),
    License("openssl", "openssl", "openssl"),
    License("unlicense", "unlicense", "unlicense"),
    License("wtfpl", "wtfpl", "wtfpl(?: version 2)?"),
    License("sil-ofl-1", "open font", "sil open font license(?: version)?(?: 1 1)?"),
    License("ms-pl", "microsoft", "microsoft public license(?: ms pl)?"),
    License("ms-rl", "microsoft", "microsoft reciprocal license(?: ms rl)?"),
    License("odbl-1", "open database", "open database license(?: version 1 0)?"),
    License("odc-by-1", "attribution", "open data commons attribution license(?: version 1 0)?"),
    License("pddl-1", "public domain", "public domain dedication and license"),
    License("cc0-1", "cc0", "cc0(?: 1 0)?|creative commons zero cc0"),
    License("cc-by", "cc by", "cc by(?! (?:nc|nd|sa)\\b)(?: [1-4] [05])?"),
    License("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [05])?"),
    License("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [05])?"),
    License("cc-by-nc", "cc by nc", "cc by nc(?! (?:nd|sa)\\b)(?: [1-4] [05])?"),
    License("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    License("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    License("cc-by", "creative commons", "creative commons attribution(?! (?:non|no|share))"),
    License("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    License("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s"),
    License("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?! (?:no|share))"),
    License("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike"),
    License("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
)

#: From the fullest statement to the mere name; rules of an earlier form come first.
FORMS = (
    Form("(?:licen[cs]ed|released|distributed|published|provided|available|offered) under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?", 1.0),
    Form("spdx licen[cs]e identifier (?:{})", 1.0),
    Form("subject to (?:the )?(?:terms (?:and conditions )?of (?:the )?)?(?:{})(?: licen[cs]e)?", 0.9),
    Form("(?:under|by) (?:the |a |an )?(?:{}) licen[cs]e", 0.9),
    Form("(?:see|read) (?:the )?(?:{}) (?:licen[cs]e )?for (?:more )?details", 0.7),
    Form("(?:{}) licen[cs]ed?", 0.6),
)

#: Notices and permission texts that licenses ask to be copied; they come before all other forms.
NOTICES = (
    Notice("gpl-1", "free software foundation", "gnu general public license as published by the free software foundation either version 1(?: of the license)?(?: or at your option any later version)?"),
    Notice("gpl-2", "free software foundation", "gnu general public license as published by the free software foundation either version 2(?: of the license)?(?: or at your option any later version)?"),
    Notice("gpl-2", "free software foundation", "gnu general public license version 2(?: only)? as published by the free software foundation"),
    Notice("gpl-2", "free software foundation", "gnu general public license as published by the free software foundation version 2(?: of the license)?"),
    Notice("gpl-3", "free software foundation", "gnu general public license as published by the free software foundation either version 3(?: of the license)?(?: or at your option any later version)?"),
    Notice("gpl-3", "free software foundation", "gnu general public license as published by the free software foundation version 3(?: of the license)?"),
    Notice("lgpl-2", "free software foundation", "gnu (?:lesser|library) general public license as published by the free software foundation either version 2(?: 1)?(?: of the license)?(?: or at your option any later version)?"),
    Notice("lgpl-3", "free software foundation", "gnu lesser general public license as published by the free software foundation either version 3(?: of the license)?(?: or at your option any later version)?"),
    Notice("agpl-3", "affero", "gnu affero general public license as published by the free software foundation either version 3(?: of the license)?(?: or at your option any later version)?"),
    Notice("gfdl-1", "free documentation", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    Notice("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("bsd-4", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    Notice("bsd-3", "endorse or promote", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    Notice("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("apache-2", "apache", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    Notice("apache-2", "apache org", "(?:https? )?www apache org licenses license 2 0"),
    Notice("mpl-1", "mozilla", "subject to the mozilla public license version 1 [01]"),
    Notice("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("mpl-2", "mozilla", "mozilla public license v 2 0"),
    Notice("epl-1", "eclipse", "made available under the terms of the eclipse public license v1 0"),
    Notice("epl-2", "eclipse", "made available under the terms of the eclipse public license (?:v ?)?2 0"),
    Notice("cddl-1", "common development", "subject to the terms of the common development and distribution license"),
    Notice("zlib", "as is", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    Notice("boost-1", "boost", "distributed under the boost software license version 1 0"),
    Notice("boost-1", "machine executable", "machine executable object code generated by a source language processor"),
    Notice("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    Notice("wtfpl", "what the fuck", "do what the fuck you want to public license"),
    Notice("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    Notice("openssl", "openssl", "developed by the openssl project for use in the openssl toolkit"),
    Notice("artistic-1", "same terms as perl", "under the same terms as perl itself"),
    Notice("sil-ofl-1", "open font", "this font software is licensed under the sil open font license version 1 1"),
    Notice("cc0-1", "waived all copyright", "(?:has )?waived all copyright and related or neighbou?ring rights"),
    Notice("cc0-1", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    Notice("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    Notice("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] [05]"),
    Notice("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    Notice("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] [05]"),
    Notice("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1-4] [05]"),
    Notice("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1-4] [05]"),
    Notice("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    Notice("all-rights-reserved", "all rights reserved", "copyright (?:c )?(?:[12][0-9]{3} )+(?:[^ ]+ ){1,6}all rights reserved"),
)

#: Short names that say enough by themselves; they come after all other forms.
SHORT_NAMES = (
    Notice("gpl-2", "gpl", "(?:gnu )?gpl ?v(?:ersion )? ?2(?: 0)?(?: only| or later)?"),
    Notice("gpl-3", "gpl", "(?:gnu )?gpl ?v(?:ersion )? ?3(?: 0)?(?: only| or later)?"),
    Notice("gpl-2", "gpl 2 0", "gpl 2 0(?: only| or later)"),
    Notice("gpl-3", "gpl 3 0", "gpl 3 0(?: only| or later)"),
    Notice("lgpl-2", "lgpl", "(?:gnu )?lgpl ?v(?:ersion )? ?2(?: [01])?(?: only| or later)?"),
    Notice("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v(?:ersion )? ?3(?: 0)?(?: only| or later)?"),
    Notice("agpl-3", "agpl", "(?:gnu )?agpl ?v(?:ersion )? ?3(?: 0)?(?: only| or later)?"),
    Notice("gpl", "gpl", "(?:under|by) (?:the )?(?:terms of the )?(?:gnu )?gpl"),
    Notice("gpl", "gnu general", "(?:under|by) (?:the )?(?:terms of the )?gnu general public license"),
    Notice("lgpl", "lgpl", "(?:under|by) (?:the )?(?:terms of the )?(?:gnu )?lgpl"),
    Notice("lgpl", "gnu lesser", "(?:under|by) (?:the )?(?:terms of the )?gnu lesser general public license"),
    Notice("bsd", "bsd", "(?:under|by) (?:the |a )?(?:terms of the )?bsd(?: style)? licen[cs]e"),
    Notice("apache", "apache", "(?:under|by) (?:the |an )?(?:terms of the )?apache(?: software)? licen[cs]e(?! (?:v|version )?[12])"),
    Notice("apache-2", "apache", "apache(?: license)? v(?:ersion )? ?2(?: 0)?"),
    Notice("mpl-2", "mpl", "mpl ?v(?:ersion )? ?2(?: 0)?"),
    Notice("epl-2", "epl", "epl ?v(?:ersion )? ?2(?: 0)?"),
)

#: No rule matches a text without one of these.
GATES = (b"licen", b"under the", b"spdx", b"subject to", b"cc by", b"details", b"provided", b"released", b"available", b"published", b"distributed", b"offered", b"gpl", b"mpl", b"epl", b"apache", b"granted", b"permi", b"public domain", b"as is", b"rights", b"advertising", b"openssl", b"machine executable", b"perl itself", b"creativecommons")

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in their order: base phrases, notices, each form for every license, short names."""
    whole = r"(?<![^ ])(?:{})(?![^ ])"
    base = [Rule(label, p.encode(), re.compile(whole.format(p).encode()), 1.0, True) for p, label in BASE_PHRASES.items()]

    def own(notices: tuple[Notice, ...], confidence: float) -> list[Rule]:
        return [Rule(x.label, x.keyword.encode(), re.compile(whole.format(x.pattern).encode()), confidence, False) for x in notices]

    return (
        *base,
        *own(NOTICES, 1.0),
        *(
            Rule(x.label, x.keyword.encode(), re.compile(whole.format(form.pattern.format(x.spellings)).encode()), form.confidence, False)
            for form in FORMS
            for x in LICENSES
        ),
        *own(SHORT_NAMES, 0.6),
    )


def detect(words: bytes) -> tuple[list[Detection], list[Detection]]:
    """Detections in words joined by single spaces: (every place of a base phrase, those left after suppression)."""
    base, kept, starts, ends = [], [], [], []
    if not any(gate in words for gate in GATES):
        return base, kept
    for rule in rules():
        if rule.keyword not in words:
            continue
        for m in rule.pattern.finditer(words):
            found = Detection(m.start(), m.end(), rule.label, rule.confidence)
            if rule.is_base:
                base.append(found)
            # starts and ends hold the widest intervals so far; both ascend
            i = bisect_right(starts, found.start)
            if i and ends[i - 1] >= found.end:
                continue
            kept.append(found)
            low, high = bisect_left(starts, found.start), bisect_right(ends, found.end)
            starts[low:high], ends[low:high] = [found.start], [found.end]
    return sorted(base), sorted(kept)


_RESULT = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,labels:string,"
    "score:double,detections:array<struct<label:string,first_word:bigint,n_words:bigint,confidence:double>>>"
)


def scan_text(text: bytes | None) -> dict:
    """Word count, base places, labels, score and detections of one UTF-8 text."""
    words = (text or b"").translate(_WORD_BYTES).split()
    joined = b" ".join(words)
    base, kept = detect(joined)
    detections, at, n = [], 0, 0
    for x in kept:
        n += joined.count(b" ", at, x.start)
        at = x.start
        detections.append({"label": x.label, "first_word": n, "n_words": joined.count(b" ", x.start, x.end) + 1, "confidence": x.confidence})
    base_labels = {x.label for x in base}
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": joined.count(b" ", 0, base[0].start) if base else None,
        "last_word": joined.count(b" ", 0, base[-1].start) if base else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {x.label for x in kept})),
        "score": max((x.confidence for x in (*base, *kept)), default=0.0),
        "detections": detections,
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every row's text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the base phrases,
    ``labels`` of all rules together and ``detections`` of the statements that no earlier
    rule covers. ``score`` is the highest confidence of a detection, 0 without any. A null
    text has no words.
    """
    kind = pa.struct(
        [
            *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
            ("base_labels", pa.string()),
            ("labels", pa.string()),
            ("score", pa.float64()),
            ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("confidence", pa.float64())]))),
        ]
    )

    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((scan_text(t.as_py()) for t in texts.cast(pa.binary())), kind)

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
