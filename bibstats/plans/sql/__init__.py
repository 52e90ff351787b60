"""DuckDB reference SQL of the reports, one file per report name.

Each file states what its report returns over the tables registered as views
under their own names (publications, dump_lines, record_updates). The tests
run them with DuckDB and compare the results with the Spark reports.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
