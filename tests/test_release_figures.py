"""Figures that change between two releases. The publications are made up for the test."""

from __future__ import annotations

from bibstats.plans import dump_jobs as dj
from bibstats.sources.tables import read_publications

SCHEMA = "pub_type string, authors array<string>, editors array<string>, years array<string>, journals array<string>"


def changes(old, new):
    rows = dj.release_report_changes(old, new, years=["2020"], journals=["J"]).collect()
    found = {(r.report, r.key, r.measure): (r.old_value, r.new_value) for r in rows}
    assert len(found) == len(rows)
    return found


def test_changed_added_and_lost_figures(spark):
    same = ("article", ["Cy"], None, ["2019"], ["K"])
    old = spark.createDataFrame([same, ("article", ["Ann", "BO"], None, ["2020"], None)], SCHEMA)
    new = spark.createDataFrame([("article", ["Ann", "Bo"], None, ["2019"], ["J"]), same], SCHEMA)
    found = changes(old, new)
    measures = ("min_size", "max_size", "mean_size", "median_size")
    want = {("authorship_scores", "BO", "score"): (0.375, None), ("authorship_scores", "Bo", "score"): (None, 0.375)}
    want |= {("filtered_author_team_stats", a, m): (2.0, None) for a in ("ann", "bo") for m in measures}
    assert found == want
    assert changes(new, old) == {k: v[::-1] for k, v in want.items()}


def test_every_figure_against_both_sets_of_reports(spark, small_dir):
    pubs = read_publications(spark, small_dir)
    half = pubs.where("hash(pub_key) % 2 = 0")

    def figures(source):
        tables = dj.report_tables(source, ["2020"], ["J"])
        return {(n, str(r[0]), m): r[m] for n, t in tables.items() for r in t.collect() for m in dj.MEASURES[n]}

    a, b = figures(half), figures(pubs)
    want = {k: (a.get(k), b.get(k)) for k in a | b if k not in a or k not in b or abs(a[k] - b[k]) >= 1e-9}
    assert len(want) > 1000 and changes(half, pubs) == want
    assert not changes(pubs, pubs)
