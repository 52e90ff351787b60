"""Count-based team-size statistics against Python's statistics module."""

from __future__ import annotations

import random
import statistics

import pytest

from bibstats.operators.authors import team_size_stats


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up authorship rows: one hot name holding about a third of them,
    # names with even and odd counts, and a name with a single value.
    rows = [("hot", rng.choice([1, 2, 2, 3, 7, 250])) for _ in range(3000)]
    rows += [(f"n{i}", rng.randint(1, 12)) for i in range(300) for _ in range(rng.randint(1, 20))]
    rows += [("single", 5), ("pair", 2), ("pair", 9)]
    got = {
        r.author: (r.min_size, r.max_size, r.mean_size, r.median_size)
        for r in team_size_stats(spark.createDataFrame(rows, "author string, n_authors int"), ["author"]).collect()
    }
    by_name: dict[str, list[int]] = {}
    for name, n in rows:
        by_name.setdefault(name, []).append(n)
    assert set(got) == set(by_name)
    for name, values in by_name.items():
        lo, hi, mean, median = got[name]
        assert (lo, hi) == (min(values), max(values))
        assert mean == pytest.approx(statistics.fmean(values), rel=1e-12)
        assert median == float(statistics.median(values))
