"""Bit-parallel distances against the plain distance matrix."""

from __future__ import annotations

import numpy as np

from bibstats.llm.edit_distance import banded_distance, best_stretch


def matrix(a, b, free_start=False):
    rows = [[0 if free_start else j for j in range(len(b) + 1)]]
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(rows[-1][j] + 1, row[-1] + 1, rows[-1][j - 1] + (x != y)))
        rows.append(row)
    return rows


def test_distances_match_the_matrix():
    rng = np.random.RandomState(6)
    for _ in range(3000):
        a = list(rng.randint(0, 4, rng.randint(0, 25)))
        b = list(a) if rng.rand() < 0.6 else list(rng.randint(0, 4, rng.randint(0, 25)))
        for _ in range(rng.randint(0, 6)):
            at = rng.randint(0, len(b) + 1)
            b[at : at + rng.randint(0, 3)] = list(rng.randint(0, 4, rng.randint(0, 3)))
        want = matrix(a, b)[-1][-1]
        for most in (0, 1, 3, 8, 30):
            assert banded_distance(a, b, most) == (want if want <= most else None), (a, b, most)
        if a:
            edits, start, end = best_stretch(a, b)
            assert edits == min(matrix(a, b, True)[-1]) == matrix(a, b[start:end])[-1][-1]
