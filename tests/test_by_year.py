"""Filtered reads of the table stored by year: the same rows from a fraction of the table."""

from __future__ import annotations

import pytest

from bibstats.operators.histograms import filter_publications
from bibstats.plans import queries as q
from bibstats.session import run_folder
from bibstats.sources.by_year import read_by_year, write_by_year
from bibstats.sources.tables import read_publications


def rows_of(df):
    return sorted(map(repr, df.collect()))


def share_read(df, total):
    """Share of the table's rows that the scan of ``df`` gave to the plan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value() / total


FILTERS = [{"years": [1991, "1993"]}, {"journals": q.JOURNALS}, {"years": q.YEARS, "journals": q.JOURNALS}, {"years": []}, {}]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_same_rows_as_the_plain_filter(spark, request, folder):
    pubs, path = read_publications(spark, request.getfixturevalue(folder)), run_folder(spark, "by-year")
    write_by_year(pubs, path, n_files=4)
    for chosen in FILTERS:
        got = read_by_year(spark, path, **chosen)
        assert got.columns == pubs.columns and rows_of(got) == rows_of(filter_publications(pubs, **chosen))


def test_a_fraction_is_read(spark, medium_dir):
    pubs, path = read_publications(spark, medium_dir), run_folder(spark, "by-year")
    write_by_year(pubs, path, n_files=40)
    total = pubs.count()
    assert share_read(read_by_year(spark, path), total) == 1
    assert 0 < share_read(read_by_year(spark, path, years=["1993"]), total) < 0.1
    assert share_read(read_by_year(spark, path, years=["1893"]), total) < 0.1


def test_report_equals_the_plain_one(spark, small_dir):
    assert rows_of(q.stored_year_histogram(spark, small_dir)) == rows_of(q.filtered_team_size_histogram(spark, small_dir))
