"""Per-author reports: scores, team-size statistics, counts and rankings.

Scores group by the raw name, statistics by the normalised name. All of them
are hash aggregates with a partial phase before the shuffle, so a prolific
name that holds a large share of all authorships is pre-summed inside each
task instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibstats.functions import normalize_name, values_match, year_col
from bibstats.operators.contributors import authorships, with_contributors, with_credit
from bibstats.operators.histograms import with_strata

SCORE_DECIMALS = 6


def stats_of_counts(counts: DataFrame, keys: list[str], n: str, *sums: str, value: str = "n_authors") -> DataFrame:
    """Statistics per ``keys`` of rows that were already counted per (keys, value) in column ``n``.

    Gives ``keys``, the sums of ``n`` and of the columns ``sums``, then min_size, max_size,
    mean_size and exact median_size of ``value``. The median comes from running counts over
    each key's distinct values, at most a few hundred rows per key however many rows the key
    held: the middle positions (n-1) div 2 and n div 2 fall in the value whose running count
    first passes them, and the median averages those two values.
    """
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = counts.withColumns({"_hi": F.sum(n).over(upto), "_n": F.sum(n).over(Window.partitionBy(*keys))})

    def at(pos: Column) -> Column:
        return F.max(F.when((F.col("_hi") - F.col(n) <= pos) & (pos < F.col("_hi")), F.col(value)))

    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    return ran.groupBy(*keys).agg(
        F.sum(n).cast("long").alias(n),
        *[F.sum(c).alias(c) for c in sums],
        F.min(value).cast("int").alias("min_size"),
        F.max(value).cast("int").alias("max_size"),
        (F.sum(F.col(value) * F.col(n)) / F.sum(n)).cast("double").alias("mean_size"),
        ((at(lo) + at(hi)) / 2).cast("double").alias("median_size"),
    )


def team_size_stats(
    rows: DataFrame, keys: list[str], value: str = "n_authors", count_name: str | None = None
) -> DataFrame:
    """``keys`` plus min_size, max_size, mean_size and exact median_size of ``value``.

    With ``count_name``, the number of rows per key comes first among the statistics. Team
    sizes are small integers, so the rows are first counted per (keys, value), a hash
    aggregate with a partial phase.
    """
    n = count_name or "_count"
    stats = stats_of_counts(rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(n)), keys, n, value=value)
    return stats if count_name else stats.drop(n)


def credited_authorships(pubs: DataFrame, *keep: str, normalize: bool = False) -> DataFrame:
    """Authorship rows of ``with_contributors`` rows with their credit."""
    auth = with_credit(authorships(pubs, *keep))
    if normalize:
        auth = auth.withColumn("author", normalize_name("author"))
    return auth


def authorship_scores(pubs: DataFrame, normalize: bool = False) -> DataFrame:
    """author and score, the summed credit per raw (or normalised) name."""
    return (
        credited_authorships(pubs, normalize=normalize)
        .groupBy("author")
        .agg(F.sum("credit").alias("score"))
    )


def author_team_stats(pubs: DataFrame, years: Iterable[object] | None = None) -> DataFrame:
    """min, max, mean and exact median team size per normalised name.

    With ``years``, only rows with any listed year take part, the years pooled.
    """
    src = pubs.where(values_match("years", years)) if years is not None else pubs
    return team_size_stats(authorships(src).withColumn("author", normalize_name("author")), ["author"])


def author_team_size_counts(pubs: DataFrame) -> DataFrame:
    """author, n_authors and n_publications: positions per raw name and team size."""
    return (
        authorships(pubs)
        .groupBy("author", "n_authors")
        .agg(F.count(F.lit(1)).alias("n_publications"))
    )


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank; a TakeOrderedAndProject, then 100 rows ranked."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_authors_by_score(pubs: DataFrame, k: int = 100) -> DataFrame:
    """rank, author, score of the ``k`` highest raw-name scores (rounded to 6 decimals)."""
    s = authorship_scores(pubs).withColumn("score", F.round("score", SCORE_DECIMALS))
    return _ranked(s, [F.desc("score"), F.asc("author")], k).select("rank", "author", "score")


def bottom_authors_by_score(pubs: DataFrame, k: int = 100) -> DataFrame:
    """rank, author, score of the ``k`` lowest raw-name scores; ties go by name."""
    s = authorship_scores(pubs).withColumn("score", F.round("score", SCORE_DECIMALS))
    return _ranked(s, [F.asc("score"), F.asc("author")], k).select("rank", "author", "score")


def author_score_by_year(pubs: DataFrame) -> DataFrame:
    """author, year, n_publications and score per raw name and first year value.

    A row counts once for a name however often the name repeats on it: only the
    name's first position adds to ``n_publications``. That keeps it a single
    aggregate, with no per-row id and no second shuffle.
    """
    auth = credited_authorships(
        with_strata(pubs).where(F.col("year").isNotNull()), "year", "contributors"
    )
    first_here = F.col("position") == F.array_position("contributors", F.col("author")) - 1
    return auth.groupBy("author", "year").agg(
        F.count(F.when(first_here, 1)).alias("n_publications"), F.sum("credit").alias("score")
    )


def top_authors_by_score_per_year(pubs: DataFrame, k: int = 10) -> DataFrame:
    """year, rank, author, score: the ``k`` best raw names of each year.

    Spark plans the ``rank <= k`` filter as a partial group limit before the
    shuffle, so a year holding many authors is cut down inside each task.
    """
    auth = credited_authorships(with_strata(pubs).where(F.col("year").isNotNull()), "year")
    scores = auth.groupBy("year", "author").agg(F.round(F.sum("credit"), SCORE_DECIMALS).alias("score"))
    w = Window.partitionBy("year").orderBy(F.desc("score"), F.asc("author"))
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "author", "score")
    )


def top_authors_by_mean_team_size(pubs: DataFrame, k: int = 100, min_values: int = 5) -> DataFrame:
    """rank, author, n_values, mean_size, median_size for names with ``min_values`` or more values."""
    sizes = authorships(pubs).withColumn("author", normalize_name("author"))
    stats = team_size_stats(sizes, ["author"], count_name="n_values").where(F.col("n_values") >= min_values)
    return _ranked(stats, [F.desc("mean_size"), F.asc("author")], k).select(
        "rank", "author", "n_values", "mean_size", "median_size"
    )


def author_team_stats_by_venue(pubs: DataFrame) -> DataFrame:
    """Statistics per (author, venue) and per author over all venues.

    Authorships are counted per author, venue and team size once; both levels come from these
    counts. ``is_total`` tells the all-venues row from that of a NULL venue.
    """
    auth = authorships(with_strata(pubs), "venue").withColumn("author", normalize_name("author"))
    counts = auth.groupBy("author", "venue", "n_authors").agg(F.count(F.lit(1)).alias("n"))
    venue, total = (F.struct(v.alias("venue"), F.lit(t).alias("is_total")) for v, t in ((F.col("venue"), False), (F.lit(None).cast("string"), True)))
    levels = counts.select("author", "n_authors", "n", F.inline(F.array(venue, total)))
    keys = ["author", "venue", "is_total"]
    return stats_of_counts(levels.groupBy(*keys, "n_authors").agg(F.sum("n").alias("n")), keys, "n").drop("n")


def author_score_trend(pubs: DataFrame) -> DataFrame:
    """author, year, score, previous_score and change: credit per normalised name and year against the year before.

    A name has a row for each year with credit and for the year after it, so that a fall to
    nothing shows, but none after the latest year of all. Rows whose first year is not a
    four-digit number are left out.
    """
    year = normalize_name(year_col())
    dated = pubs.withColumn("year", F.when(year.rlike(r"^[0-9]{4}\z"), year.cast("int"))).where("year IS NOT NULL")
    scores = credited_authorships(dated, "year", normalize=True).groupBy("author", "year").agg(F.sum("credit").alias("credit"))
    none = F.lit(0.0)
    own = F.struct(F.col("year"), F.col("credit").alias("score"), none.alias("previous_score"))
    later = F.struct((F.col("year") + 1).alias("year"), none.alias("score"), F.col("credit").alias("previous_score"))
    years = scores.select("author", F.inline(F.array(own, later))).groupBy("author", "year")
    trend = years.agg(F.sum("score").alias("score"), F.sum("previous_score").alias("previous_score"))
    latest = dated.agg(F.max("year").alias("latest"))
    return trend.join(F.broadcast(latest), F.col("year") <= F.col("latest")).select(
        "author", "year", "score", "previous_score", F.round(F.col("score") - F.col("previous_score"), 9).alias("change")
    )


def author_team_stats_by_year(pubs: DataFrame) -> DataFrame:
    """author, year, n_values and statistics per normalised name and first year value."""
    auth = authorships(with_strata(pubs).where(F.col("year").isNotNull()), "year")
    return team_size_stats(auth.withColumn("author", normalize_name("author")), ["author", "year"], count_name="n_values")


def name_variants(pubs: DataFrame) -> DataFrame:
    """Normalised names written in two or more raw spellings, with their authorship count."""
    auth = authorships(pubs).withColumn("raw", F.col("author")).withColumn("author", normalize_name("raw"))
    per_raw = auth.groupBy("author", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_raw.groupBy("author")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_authorships"))
        .where(F.col("n_variants") >= 2)
    )
