"""Approximate reports checked against exact answers computed the slow way."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from bibstats.functions import PUBLICATION_KINDS, normalize_name
from bibstats.operators import contributors, sketches, spans
from bibstats.plans import queries as q
from bibstats.sources.tables import read_publications


@pytest.fixture(scope="module")
def positions(spark, medium_dir):
    """(normalised name, year, n_authors) of every contributor position, collected for the exact answers."""
    pubs = contributors.with_contributors(read_publications(spark, medium_dir))
    auth = contributors.authorships(pubs, "years")
    rows = auth.select(normalize_name("author").alias("a"), auth["years"].getItem(0).alias("y"), "n_authors").collect()
    return [(r.a, r.y, r.n_authors) for r in rows]


def test_distinct_authors_by_year_within_five_percent(spark, medium_dir, positions):
    exact = defaultdict(set)
    for a, y, _ in positions:
        if y is not None:
            exact[y].add(a)
    got = {r.year: r.n_authors_est for r in q.approx_distinct_authors_by_year(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for y, names in exact.items():
        assert abs(got[y] - len(names)) <= 0.05 * len(names), y


def test_quantiles_hold_a_rank_close_to_the_target(spark, medium_dir, positions):
    values = defaultdict(list)
    for a, _, n in positions:
        values[a].append(n)
    got = q.approx_author_team_size_quantiles(spark, medium_dir).collect()
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[r.author])
        n = len(v)
        assert r.n_values == n
        for qq, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.author, qq)


def test_heavy_hitters_bounds(spark, medium_dir, positions):
    counts = Counter(a for a, _, _ in positions)
    total = sum(counts.values())
    got = {r.author: r.count_est for r in q.heavy_hitter_authors(spark, medium_dir).collect()}
    for a, c in counts.items():
        if c > 0.001 * total:
            assert a in got, a
        if c < 0.0005 * total:
            assert a not in got, a
    for a, est in got.items():
        assert counts[a] <= est <= counts[a] + 0.0005 * total


def test_heavy_hitters_find_a_dominant_name(spark):
    # Made-up publications: one name holds a third of all positions.
    rows = [("k%d" % i, "article", ["Hot Name" if i % 3 == 0 else "n%d" % i]) for i in range(3000)]
    df = spark.createDataFrame(rows, "pub_key string, pub_type string, authors array<string>")
    pubs = contributors.with_contributors(df.selectExpr("*", "cast(null as array<string>) as editors"))
    got = {r.author: r.count_est for r in sketches.heavy_hitter_authors(pubs).collect()}
    assert got["hot name"] == 1000


def test_heavy_hitters_keep_their_bounds_when_names_outgrow_the_sketch(spark):
    # Made-up publications: 60 frequent names among 40,000 that occur once or twice.
    names = [f"Often {i // 5 % 60}" if i % 5 == 0 else f"Rare {i * 7919 % 40009}" for i in range(60_000)]
    df = spark.createDataFrame([("article", names[i : i + 3]) for i in range(0, len(names), 3)], "pub_type string, authors array<string>")
    pubs = contributors.with_contributors(df.selectExpr("*", "cast(null as array<string>) as editors"))
    counts = Counter(n.lower() for n in names)
    got = {r.author: r.count_est for r in sketches.heavy_hitter_authors(pubs, share=0.002, tracked=4096).collect()}
    assert set(got) == {f"often {i}" for i in range(60)}
    assert all(counts[a] <= n <= counts[a] + 3.5 / 4096 * len(names) for a, n in got.items())


def test_team_stats_by_span_keep_exact_counts_and_the_median_near(spark):
    # Made-up publications: one name on 20,000 of them over 30 years, with teams of 1 to 90.
    rows = [("article", ["Busy Name"] + ["x"] * (i * 37 % 90), [f" {1990 + i % 30}\t", "1900"]) for i in range(20_000)]
    rows += [("article", ["Once", "busy name "], ["1995"]), ("article", ["Once"], ["19xx"]), ("article", ["Once"], None), ("www", ["Once"], ["1995"])]
    df = spark.createDataFrame(rows, "pub_type string, authors array<string>, years array<string>")
    pubs = contributors.with_contributors(df.selectExpr("*", "cast(null as array<string>) as editors"))
    summaries = spans.yearly_summaries(pubs)
    spans_of_years = [(1990, 1999), (1995, 2012), (2050, 2059)]
    got = {(r.author, r.first_year): r for r in spans.team_stats_by_span(summaries, spans_of_years).collect() if r.author != "x"}
    assert set(got) == {("busy name", 1990), ("busy name", 1995), ("once", 1990), ("once", 1995)}
    assert tuple(got["once", 1990])[3:] == (1, 2, 2, 2.0, 2)
    for first, last in spans_of_years[:2]:
        values = sorted([1 + i * 37 % 90 for i in range(20_000) if first <= 1990 + i % 30 <= last] + [2])
        r, n = got["busy name", first], len(values)
        assert (r.n_values, r.min_size, r.max_size) == (n, values[0], values[-1]) and abs(r.mean_size - sum(values) / n) < 1e-9
        low, high = values.index(r.median_size) + 1, n - values[::-1].index(r.median_size)
        assert low - 0.01 * n <= (n + 1) // 2 <= high + 0.01 * n


def test_team_stats_by_decade_over_the_tables(spark, odd_dir):
    stats = q.author_team_stats_by_span(spark, odd_dir).collect()
    pubs = spark.read.parquet(f"{odd_dir}/publications.parquet").collect()
    strip = "".join(map(chr, range(33)))
    values = {}
    for p in pubs:
        names = [a for a in ((p.editors if p.pub_type in ("book", "proceedings") else p.authors) or []) if a is not None]
        year = ((p.years or [None])[0] or "").strip(strip)
        if p.pub_type in PUBLICATION_KINDS and re.fullmatch("[0-9]{4}", year) and 1930 <= int(year) <= 2029:
            for a in names:
                values.setdefault((a.lower().strip(strip), int(year) // 10 * 10), []).append(len(names))
    assert {(r.author, r.first_year): (r.n_values, r.min_size, r.max_size, round(r.mean_size, 6)) for r in stats} == {
        k: (len(v), min(v), max(v), round(sum(v) / len(v), 6)) for k, v in values.items()
    }
    # Few values are kept whole, so their medians are exact.
    assert all(r.median_size == sorted(values[r.author, r.first_year])[(r.n_values + 1) // 2 - 1] for r in stats if r.n_values < 500)


def test_tsv_export_parses_back_to_the_histogram(spark, medium_dir):
    from bibstats.sources import reports

    lines = q.tsv_report_export(spark, medium_dir)
    back = {(r.n_authors, r.n_publications) for r in reports.parse_histogram_lines(lines).collect()}
    hist = {(r.n_authors, r.n_publications) for r in q.team_size_histogram(spark, medium_dir).collect()}
    assert back == hist


def test_csv_export_round_trips_the_binned_histogram(spark, medium_dir):
    back = [tuple(r) for r in q.csv_report_export(spark, medium_dir).collect()]
    binned = [tuple(r) for r in q.binned_team_size_histogram(spark, medium_dir).orderBy("lower").collect()]
    assert back == binned
    assert all(b[0].startswith("(") for b in back)


def test_team_size_model_scores_every_later_year(spark, medium_dir):
    out = {r.year: r for r in q.team_size_model(spark, medium_dir).collect()}
    assert "all" in out
    assert out["all"].n_test == sum(r.n_test for y, r in out.items() if y != "all")
    assert all(int(y) >= 2020 for y in out if y != "all")
    assert 0 < out["all"].mae_model < 0.98 * out["all"].mae_baseline
