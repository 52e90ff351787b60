"""Publications stored by year, so that reports on chosen years or journals read a small part of the table.

Parquet keeps the smallest and largest value of plain columns for every stretch of rows, but not for
lists. The table therefore has the limits of each row's ``years`` and ``journals`` beside them, and rows are
sorted by these. A filter on the limits reaches the scan, which skips all stretches without a match.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibstats.operators.histograms import filter_publications

_LISTS = ("years", "journals")


def write_by_year(publications: DataFrame, path: str, n_files: int | None = None, stretch_bytes: int = 16 << 20) -> None:
    """Write publications as a new table sorted by year, then journal.

    A year or journal with many rows spreads over several files. ``n_files`` defaults to the session's
    number of shuffle partitions, fewer for small tables; ``stretch_bytes`` is the size of a stretch that is read or skipped.
    """
    limits = {f"{end}_{c}": of(c) for c in _LISTS for end, of in (("low", F.array_min), ("high", F.array_max))}
    order = ["low_years", "low_journals", "pub_key"]
    rows = publications.withColumns(limits)
    rows = rows.repartitionByRange(n_files, *order) if n_files else rows.repartitionByRange(*order)
    rows.sortWithinPartitions(*order).write.option("parquet.block.size", stretch_bytes).parquet(path)


def _may_hold(name: str, wanted: Iterable[object]) -> Column:
    texts = [F.lit(str(v)) for v in wanted]
    return reduce(or_, [(F.col(f"low_{name}") <= t) & (F.col(f"high_{name}") >= t) for t in texts], F.lit(False))


def read_by_year(
    spark: SparkSession, path: str, years: Iterable[object] | None = None, journals: Iterable[object] | None = None
) -> DataFrame:
    """The rows of a table of ``write_by_year`` that ``filter_publications`` keeps, without reading most others."""
    wanted = {name: list(v) for name, v in zip(_LISTS, (years, journals)) if v is not None}
    rows = spark.read.parquet(path)
    if wanted:
        rows = filter_publications(rows.where(reduce(or_, [_may_hold(*w) for w in wanted.items()])), **wanted)
    return rows.drop(*[f"{end}_{c}" for c in _LISTS for end in ("low", "high")])
