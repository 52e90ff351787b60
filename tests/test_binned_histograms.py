"""Binned histograms against the exact ones, binned in plain Python."""

from __future__ import annotations

import pytest

from bibstats.operators import histograms
from bibstats.operators.contributors import with_contributors
from bibstats.sources.tables import read_publications


@pytest.mark.parametrize("edges", [histograms.DEFAULT_EDGES, (0, 2, 5)])
def test_bins_hold_the_exact_counts(spark, odd_dir, edges):
    pubs = with_contributors(read_publications(spark, odd_dir)).cache()
    exact = histograms.histogram_all_dimensions(pubs, ["year", "journal", "conference", "venue"]).collect()
    largest = {}
    for r in exact:
        largest[r.dimension] = max(largest.get(r.dimension, 0), r.n_authors)
    want = {}
    for r in exact:
        for _, low, high in histograms.bins_spec(edges):
            if high is not None or largest[r.dimension] > low:
                key = (r.dimension, r.stratum, low, high)
                want[key] = want.get(key, 0) + r.n_publications * (low < r.n_authors <= (high or r.n_authors))
    got = histograms.binned_histogram_all_dimensions(pubs, ["year", "journal", "conference", "venue"], edges).collect()
    assert {(r.dimension, r.stratum, r.lower, r.upper): r.n_publications for r in got} == want and len(got) == len(want)
    venues = histograms.stratified_binned_histogram(pubs, "venue", edges).collect()
    assert {("venue", r.venue, r.lower, r.upper): r.n_publications for r in venues} == {k: n for k, n in want.items() if k[0] == "venue"}
    pubs.unpersist()
