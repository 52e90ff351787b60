"""The XML dump reader against a single-process framer and parser.

Framing must not depend on how lines are cut into blocks, so it is checked at
several block sizes, down to blocks far smaller than one record.
"""

from __future__ import annotations

import random

import dump_oracle
import pytest

from bibstats.functions.kinds import PUBLICATION_KINDS, RECORD_KINDS
from bibstats.plans import dump_jobs
from bibstats.session import run_folder
from bibstats.sources import dump
from bibstats.sources.framing import cut_records
from bibstats.sources.tables import read_dump_lines


def _lines(spark, base):
    df = read_dump_lines(spark, base)
    return df, [(r.file_name, r.line_no, r.text) for r in df.collect()]


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return _lines(spark, odd_dir)


@pytest.mark.parametrize("max_lines", [dump.STRETCH_LINES, 500, 37])
def test_framing_matches_oracle_for_any_block_size(spark, odd_lines, max_lines):
    df, rows = odd_lines
    expected = sorted(
        (r["file_name"], r["ordinal"], r["line_no"], r["pub_type"], r["xml"])
        for r in dump_oracle.frame(rows)
        if r["complete"] and r["pub_type"] in PUBLICATION_KINDS
    )
    got = sorted(tuple(r) for r in dump.frame_dump_records(df, max_lines).collect())
    assert got == expected


def test_kind_counts_cover_every_top_level_record(spark, odd_lines):
    df, rows = odd_lines
    framed = dump_oracle.frame(rows)
    expected = {}
    for r in framed:
        k = (r["file_name"], r["pub_type"])
        n, c = expected.get(k, (0, 0))
        expected[k] = (n + 1, c + int(r["complete"]))
    got = {(r.file_name, r.kind): (r.n_records, r.n_complete) for r in dump.dump_kind_counts(df).collect()}
    assert got == expected


def test_records_sharing_and_spanning_lines(spark):
    # Made-up dump: two records on one line, one spanning lines, a decoy tag
    # name inside a field, and a record cut off at the end of the file.
    text = [
        "<?xml version='1.0'?>",
        "<bibliography>",
        '<article key="a/1"><author>X</author><title>on booktitle</title></article><book key="b/1">',
        "<editor>Y</editor><booktitle>Z</booktitle>",
        "</book>",
        '<www key="w/1"><article>nested</article></www>',
        '<inproceedings key="c/1"><author>W</author>',
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, text string")
    framed = sorted(tuple(r) for r in dump.frame_dump_records(df, 2).collect())
    assert [(r[1], r[2], r[3]) for r in framed] == [(1, 3, "article"), (2, 3, "book")]
    assert framed[1][4] == '<book key="b/1">\n<editor>Y</editor><booktitle>Z</booktitle>\n</book>'
    kinds = {r.kind: (r.n_records, r.n_complete) for r in dump.dump_kind_counts(df, 2).collect()}
    assert kinds == {"article": (1, 1), "book": (1, 1), "www": (1, 1), "inproceedings": (1, 0)}


@pytest.mark.parametrize("max_lines", [dump.STRETCH_LINES, 3, 1])
def test_tags_broken_at_line_ends(spark, max_lines):
    # Made-up dump: tags that go on in a later line, also after blank lines, and an end tag that never ends.
    text = """<bibliography>
<article
key="a/1"><year>2001</year></article
><book key="b/1"></book

  \t
 ><article key="a/2"></article
 no end here
></article ><phdthesis
mdate="2020-01-01"
key="p/1"
></phdthesis
>
<www key="w/1"></www
><book
key="b/2"></book
"""
    rows = [("f", i + 1, t) for i, t in enumerate(text.split("\n"))]
    df = spark.createDataFrame(rows, "file_name string, line_no long, text string")
    framed = dump_oracle.frame(rows)
    want = [(r["file_name"], r["ordinal"], r["line_no"], r["pub_type"], r["xml"]) for r in framed if r["complete"] and r["pub_type"] != "www"]
    assert [w[3] for w in want] == ["article", "book", "article", "phdthesis"]
    assert sorted(tuple(r) for r in dump.frame_dump_records(df, max_lines).collect()) == want


@pytest.mark.parametrize("max_lines", [dump.STRETCH_LINES, 4, 1])
def test_any_mix_of_tags_is_cut_alike(spark, max_lines):
    # Made-up files of random tags: nested, unopened, unclosed and broken ones, in lines that do not lie in order.
    rng = random.Random(5)
    parts = ["<article>", "<article", "</article>", "</article", ">", " ", "", "text", "<book>", "</book>", "</book", "<booktitle>", "<www/>", "</www>"]
    rows = [
        (f"f{name}", line_no, "".join(rng.choices(parts, k=rng.randrange(4))))
        for name in range(300)
        for line_no in range(1, rng.randrange(2, 14))
    ]
    rows += [(f"f{name}", 14, "end") for name in range(300)]
    want = sorted((r["file_name"], r["ordinal"], r["line_no"], r["pub_type"], r["complete"], r["xml"]) for r in dump_oracle.frame(rows))
    if max_lines == 4:
        rng.shuffle(rows)
    df = spark.createDataFrame(rows, "file_name string, line_no long, text string")
    got = cut_records(df, max_lines, with_text=RECORD_KINDS)
    assert sorted(map(tuple, got.select("file_name", "ordinal", "line_no", "pub_type", "complete", "xml").collect())) == want


def test_parse_matches_oracle(spark, odd_lines):
    df, rows = odd_lines
    ents = dump.latin1_entities()
    records = [
        dump_oracle.parse(r, ents) for r in dump_oracle.frame(rows) if r["pub_type"] in PUBLICATION_KINDS
    ]
    parsed = dump.parse_dump(df).cache()
    got_bad = sorted(
        (r.file_name, r.ordinal, r.line_no, r.pub_type, r.reason, r.xml) for r in dump.rejected(parsed).collect()
    )
    exp_bad = sorted(
        (r["file_name"], r["ordinal"], r["line_no"], r["pub_type"], r["reason"], r["xml"])
        for r in records
        if r["reason"]
    )
    assert got_bad == exp_bad
    cols = ("pub_key", "pub_type", "title", "authors", "editors", "years", "months", "journals", "booktitles")
    got = sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in dump.accepted(parsed).collect())
    exp = sorted(
        tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in records if not r["reason"]
    )
    assert len(got) == len(exp)
    assert got == exp
    parsed.unpersist()


def test_run_all_reports_manifest_and_existing_output(spark, small_dir):
    out = run_folder(spark, "test-all-reports")
    manifest = {r.report: r.n_rows for r in dump_jobs.run_all_reports(read_dump_lines(spark, small_dir), out).collect()}
    assert sorted(manifest) == sorted(dump_jobs.REPORTS)
    pubs = spark.read.parquet(f"{out}/publications")
    assert manifest["team_size_histogram"] == dump_jobs.team_size_report(pubs).count()
    assert manifest["author_team_stats"] == dump_jobs.author_team_stats_report(pubs).count()
    hist = spark.read.text(f"{out}/team_size_histogram").collect()
    assert all(len(r.value.split("\t")) == 2 for r in hist)
    with pytest.raises(FileExistsError):
        dump_jobs.run_all_reports(read_dump_lines(spark, small_dir), out)
