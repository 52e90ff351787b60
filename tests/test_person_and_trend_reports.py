"""Scores per person and per year, CSV exports and release comparison on small made-up records."""

from __future__ import annotations

from bibstats.operators.authors import author_score_trend
from bibstats.operators.contributors import with_contributors
from bibstats.operators.graph import person_scores
from bibstats.operators.releases import release_changes, republished_works
from bibstats.sources.reports import read_csv, write_csv

SCHEMA = (
    "pub_key string, pub_type string, title string, authors array<string>, editors array<string>, "
    "years array<string>, months array<string>, journals array<string>, booktitles array<string>"
)


def _records(spark, *rows):
    return spark.createDataFrame([(*r, *[None] * (9 - len(r))) for r in rows], SCHEMA)


def test_names_on_linked_home_pages_are_one_person(spark):
    records = _records(
        spark,
        ("w1", "www", None, ["Ann Lee", " ann king ", None]),
        ("w2", "www", None, ["ANN KING", "A. King", ""]),
        ("w3", "www", None, ["Bo"]),
        ("w4", "www", None, None),
        ("p1", "article", None, ["Ann Lee", "Bo"]),
        ("p2", "article", None, ["A. King"]),
        ("p3", "article", None, [""]),
    )
    got = {r.person: (r.n_names, r.score) for r in person_scores(records).collect()}
    assert got == {"a. king": (3, 1.625), "bo": (1, 0.375), "": (1, 1.0)}


def test_a_score_is_compared_with_the_year_before(spark):
    records = _records(
        spark,
        ("p1", "article", None, ["A", "B"], None, [" 2001 "]),
        ("p2", "article", None, ["a"], None, ["2002", "1990"]),
        ("p3", "article", None, ["B"], None, ["19xx"]),
        ("p4", "article", None, ["B"], None, None),
        ("p5", "article", None, ["C"], None, ["2004"]),
    )
    got = {(r.author, r.year): tuple(r)[2:] for r in author_score_trend(with_contributors(records)).collect()}
    assert got == {
        ("a", 2001): (0.625, 0.0, 0.625),
        ("a", 2002): (1.0, 0.625, 0.375),
        ("a", 2003): (0.0, 1.0, -1.0),
        ("b", 2001): (0.375, 0.0, 0.375),
        ("b", 2002): (0.0, 0.375, -0.375),
        ("c", 2004): (1.0, 0.0, 1.0),
    }


def test_csv_brings_every_text_back(spark, tmp_path):
    texts = ["a,b", 'say "x"', "\\", 'end\\"', "\ttab", "two\nlines", "cr\rhere", "crlf\r\n", " padded ", "", None, "author", '"', "#x", " "]
    rows = [(t, i) for i, t in enumerate(texts)]
    for single in (True, False):
        path = f"{tmp_path}/{single}"
        write_csv(spark.createDataFrame(rows, "author string, n int").repartition(4), path, single_file=single)
        assert sorted(map(tuple, read_csv(spark, path, "author string, n int").collect()), key=lambda r: r[1]) == rows


def test_releases_differ_by_content_only(spark):
    old = _records(spark, ("same", "article", "T", ["a"]), ("same", "article", "T", ["a"]), ("gone", "book"), ("new title", "article", "T"))
    new = _records(spark, ("same", "article", "T", ["a"]), ("new title", "article", "t"), ("come", "article", None, []))
    assert {tuple(r) for r in release_changes(old, new).collect()} == {("gone", "removed"), ("new title", "changed"), ("come", "added")}
    assert {tuple(r) for r in release_changes(new, old).collect()} == {("gone", "added"), ("new title", "changed"), ("come", "removed")}
    assert release_changes(old, old).isEmpty()


def test_works_under_several_keys(spark):
    records = _records(
        spark,
        ("k2", "article", "On Größe: part 2.", ["Ann", "Bo"]),
        ("k1", "inproceedings", "on größe, Part 2", [" ann "]),
        ("k1", "inproceedings", "on größe, Part 2", [" ann "]),
        ("k3", "article", "On Größe: part 2", ["Bo"]),
        ("k4", "article", "?!", ["Ann"]),
        ("k5", "article", "...", ["Ann"]),
        ("k6", "article", None, ["Ann"]),
    )
    assert [tuple(r) for r in republished_works(records).collect()] == [("ann", "ongrößepart2", 2, ["k1", "k2"])]
