"""Every publication-table report against its DuckDB reference SQL.

The small tables check the ordinary case; the odd tables carry NULL lists,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import diff

from bibstats.plans import queries as q
from bibstats.plans.sql import available, reference_sql

REPORTS = [name for name in available() if hasattr(q, name)]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    problem = diff(getattr(q, name)(spark, base), base, reference_sql(name))
    assert problem is None, problem
