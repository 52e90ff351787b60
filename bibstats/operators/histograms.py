"""Team-size histograms: exact, filtered, binned and stratified.

A histogram is a two-phase aggregate (partial counts per task, then a shuffle
of at most one row per team size and task), so it never moves publications
across the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.functions import (
    conference_col,
    journal_col,
    values_match,
    venue_col,
    year_col,
)
from bibstats.operators.contributors import with_contributors

# Right-closed bin edges of the binned team-size report.
DEFAULT_EDGES = (0, 1, 2, 4, 6, 8, 12, 15, 20, 40, 80, 100, 200, 250, 300)


def _count(name: str = "n_publications") -> Column:
    return F.count(F.lit(1)).alias(name)


def team_size_histogram(pubs: DataFrame) -> DataFrame:
    """n_authors and n_publications over ``with_contributors`` rows; no binning."""
    return pubs.groupBy("n_authors").agg(_count())


def filter_publications(
    pubs: DataFrame,
    years: Iterable[object] | None = None,
    journals: Iterable[object] | None = None,
    months: Iterable[object] | None = None,
) -> DataFrame:
    """Keep rows matching any given year OR journal OR month (exact, untrimmed text).

    An omitted list adds no condition, an empty list matches nothing, and a call
    without lists keeps every row.
    """
    terms = []
    if years is not None:
        terms.append(values_match("years", years))
    if journals is not None:
        terms.append(values_match("journals", journals))
    if months is not None:
        terms.append(values_match("months", months))
    if not terms:
        return pubs
    cond = terms[0]
    for t in terms[1:]:
        cond = cond | t
    return pubs.where(cond)


def filtered_team_size_histogram(
    pubs: DataFrame,
    years: Iterable[object] | None = None,
    journals: Iterable[object] | None = None,
    months: Iterable[object] | None = None,
) -> DataFrame:
    """One pooled histogram over rows of the chosen years, journals or months."""
    return team_size_histogram(filter_publications(pubs, years, journals, months))


def _bin_label(lower: int, upper: int | None) -> str:
    return f"({lower}, {upper if upper is not None else 'inf'}" + (")" if upper is None else "]")


def bins_spec(edges: Sequence[int] = DEFAULT_EDGES) -> list[tuple[str, int, int | None]]:
    """(label, lower, upper) of each right-closed bin, plus the open overflow bin."""
    e = sorted(int(x) for x in edges)
    spec = [(_bin_label(lo, hi), lo, hi) for lo, hi in zip(e, e[1:])]
    spec.append((_bin_label(e[-1], None), e[-1], None))
    return spec


def binned_histogram(
    pubs: DataFrame, edges: Sequence[int] = DEFAULT_EDGES, by: Sequence[str] = (), overflow_by: Sequence[str] = ()
) -> DataFrame:
    """Count publications in right-closed team-size bins, empty bins listed with 0.

    There is one histogram for each group of the ``by`` columns; rows where one is NULL are
    left out. The overflow bin ``(last, inf)`` appears only when some team size exceeds the
    last edge, and then in every group that agrees in ``overflow_by``. All bins of a
    group are counted in one aggregate, so empty ones need no join.
    """
    size = F.col("n_authors")
    bins = [
        F.struct(
            F.lit(label).alias("bin"),
            F.lit(lo).cast("int").alias("lower"),
            F.lit(hi).cast("int").alias("upper"),
            F.count_if((size > lo) & (size <= hi) if hi is not None else size > lo).alias("n_publications"),
        )
        for label, lo, hi in bins_spec(edges)
    ]
    for column in by:
        pubs = pubs.where(F.col(column).isNotNull())
    counted = pubs.groupBy(*by).agg(F.array(*bins).alias("bins"))
    # One row for each value of ``overflow_by``, or a single one without it.
    used = counted.groupBy(*overflow_by).agg(F.max(F.element_at("bins", -1)["n_publications"]).alias("overflow"))
    rows = counted.join(F.broadcast(used), list(overflow_by)) if overflow_by else counted.crossJoin(F.broadcast(used))
    rows = rows.select(*by, "overflow", F.inline("bins"))
    return rows.where(F.col("upper").isNotNull() | (F.col("overflow") > 0)).drop("overflow")


def binned_team_size_histogram(pubs: DataFrame, edges: Sequence[int] = DEFAULT_EDGES) -> DataFrame:
    """bin, lower, upper, n_publications over all kept rows; every bin listed, empty ones 0."""
    return binned_histogram(pubs, edges)


def with_strata(pubs: DataFrame) -> DataFrame:
    """Attach the year, journal, conference and venue group keys (raw text, NULL when absent)."""
    return pubs.select(
        "*",
        year_col().alias("year"),
        journal_col().alias("journal"),
        conference_col().alias("conference"),
        venue_col().alias("venue"),
    )


def publication_strata(pubs: DataFrame) -> DataFrame:
    """pub_key, pub_type, n_authors and the four strata of every kept row."""
    return with_strata(pubs).select(
        "pub_key", "pub_type", "n_authors", "year", "journal", "conference", "venue"
    )


def stratified_histogram(pubs: DataFrame, dimension: str) -> DataFrame:
    """One histogram per value of ``dimension`` (year, journal, conference or venue).

    Rows lacking the dimension are left out; values compare exactly.
    """
    s = with_strata(pubs).where(F.col(dimension).isNotNull())
    return s.groupBy(dimension, "n_authors").agg(_count())


def strata_rows(pubs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """dimension, stratum, n_authors: each publication once for every dimension that it has."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("stratum")) for d in dimensions])
    return with_strata(pubs).select(F.inline(pairs), "n_authors").where(F.col("stratum").isNotNull())


def histogram_all_dimensions(pubs: DataFrame, dimensions: Sequence[str] = ("year", "journal", "conference")) -> DataFrame:
    """Histograms by several dimensions from one scan and one shuffle."""
    return strata_rows(pubs, dimensions).groupBy("dimension", "stratum", "n_authors").agg(_count())


def stratified_binned_histogram(pubs: DataFrame, dimension: str, edges: Sequence[int] = DEFAULT_EDGES) -> DataFrame:
    """The bins of every value of ``dimension`` (year, journal, conference or venue)."""
    return binned_histogram(with_strata(pubs), edges, [dimension])


def binned_histogram_all_dimensions(
    pubs: DataFrame, dimensions: Sequence[str] = ("year", "journal", "conference"), edges: Sequence[int] = DEFAULT_EDGES
) -> DataFrame:
    """The bins of every stratum of several dimensions, from one scan."""
    return binned_histogram(strata_rows(pubs, dimensions), edges, ["dimension", "stratum"], ["dimension"])


def yearly_team_size_stats(pubs: DataFrame) -> DataFrame:
    """Per year: publications and their min, max, mean and exact median team size."""
    return (
        with_strata(pubs)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            _count(),
            F.min("n_authors").alias("min_size"),
            F.max("n_authors").alias("max_size"),
            F.avg("n_authors").alias("mean_size"),
            F.median("n_authors").cast("double").alias("median_size"),
        )
    )


def venue_year_mean_team_size(pubs: DataFrame) -> DataFrame:
    """Per venue and year: publications, mean team size and share of solo papers."""
    return (
        with_strata(pubs)
        .where(F.col("venue").isNotNull() & F.col("year").isNotNull())
        .groupBy("venue", "year")
        .agg(
            _count(),
            F.avg("n_authors").alias("mean_size"),
            F.avg(F.when(F.col("n_authors") == 1, 1.0).otherwise(0.0)).alias("solo_share"),
        )
    )


def sampled_team_size_histogram(pubs: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate the histogram from a Bernoulli sample of publications.

    Each row is kept with probability ``fraction`` independently inside its
    task (no shuffle before the aggregate). ``n_publications_est`` scales the
    sampled count by ``1/fraction``.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    return (
        pubs.sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy("n_authors")
        .agg(_count("n_sampled"))
        .withColumn("n_publications_est", F.round(F.col("n_sampled") / F.lit(fraction)).cast("long"))
        .withColumn("fraction", F.lit(float(fraction)))
    )
