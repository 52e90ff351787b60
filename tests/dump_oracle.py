"""A brute-force, single-process framer of small XML dumps, used only to check the Spark one.

It joins each file's lines into one document and walks the record tags in
order, exactly as the framing rules read: a start tag outside any record opens
one, the first end tag of its kind closes it.
"""

from __future__ import annotations

import re

from bibstats.functions.kinds import RECORD_KINDS

_TAG = re.compile(r"<(/?)(" + "|".join(RECORD_KINDS) + r")(?:(?=[\s/>])|\s*>)")
_END = re.compile(r"</(" + "|".join(RECORD_KINDS) + r")\s*>")


def frame(lines: list[tuple[str, int, str]]) -> list[dict]:
    """All top-level records of all files: file_name, ordinal, line_no, pub_type, complete, xml."""
    files: dict[str, list[tuple[int, str]]] = {}
    for f, n, t in lines:
        files.setdefault(f, []).append((n, t))
    out = []
    for f, rows in files.items():
        rows.sort()
        starts = []
        pos = 0
        for n, t in rows:
            starts.append((pos, n))
            pos += len(t) + 1
        doc = "\n".join(t for _, t in rows)

        def line_of(p: int) -> int:
            lo, hi = 0, len(starts) - 1
            while lo < hi:
                mid = (lo + hi + 1) // 2
                if starts[mid][0] <= p:
                    lo = mid
                else:
                    hi = mid - 1
            return starts[lo][1]

        state, ordinal, cur = None, 0, None
        for m in _TAG.finditer(doc):
            closing = m.group(1) == "/"
            kind = m.group(2)
            if closing:
                em = _END.match(doc, m.start())
                if not em:
                    continue
                if state == kind:
                    cur["xml"] = doc[cur["start"] : em.end()]
                    cur["complete"] = True
                    out.append(cur)
                    state, cur = None, None
            elif state is None:
                ordinal += 1
                state = kind
                cur = {
                    "file_name": f,
                    "ordinal": ordinal,
                    "line_no": line_of(m.start()),
                    "pub_type": kind,
                    "start": m.start(),
                }
        if cur is not None:
            cur["xml"] = doc[cur["start"] :]
            cur["complete"] = False
            out.append(cur)
    for r in out:
        r.pop("start", None)
    return out


# --------------------------------------------------------------------------- parse

_XML_FIVE = {"amp", "lt", "gt", "quot", "apos"}
_NAMED = re.compile(r"&([A-Za-z][A-Za-z0-9]*);")
_KEY = re.compile(r"^<\w+\b[^>]*?\skey\s*=\s*(?:\"([^\"]*)\"|'([^']*)')", re.S)
_FIELDS = ("author", "editor", "year", "month", "journal", "booktitle")


def parse(record: dict, entities: dict[str, int]) -> dict:
    """Parse one framed record the slow way: reason, or the typed fields."""
    import xml.etree.ElementTree as ET

    out = dict(record)
    if not record["complete"]:
        out["reason"] = "truncated"
        return out
    xml = record["xml"]
    for name in _NAMED.findall(xml):
        if name not in _XML_FIVE and name not in entities:
            out["reason"] = "malformed"
            return out
    resolved = _NAMED.sub(lambda m: f"&#{entities[m.group(1)]};" if m.group(1) in entities else m.group(0), xml)
    try:
        root = ET.fromstring(resolved)
    except ET.ParseError:
        out["reason"] = "malformed"
        return out
    if root.get("key") is None:
        out["reason"] = "missing_key"
        return out
    out["reason"] = None
    out["pub_key"] = root.get("key")
    for f in _FIELDS:
        out[f + "s"] = ["".join(e.itertext()) for e in root.findall(f)]
    titles = root.findall("title")
    out["title"] = _inner_source(resolved, titles[0]) if titles else None
    return out


def _inner_source(resolved: str, element) -> str:
    """Content of an element with inner markup kept as text and entities resolved once."""
    import html

    if len(element) == 0:
        return element.text or ""
    start = resolved.index("<title")
    start = resolved.index(">", start) + 1
    end = resolved.index("</title", start)
    return html.unescape(resolved[start:end])
