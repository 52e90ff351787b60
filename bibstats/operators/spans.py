"""Team-size statistics for any span of years, from stored summaries of single years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions import normalize_name, year_col
from bibstats.operators.contributors import authorships

DECADES = tuple((first, first + 9) for first in range(1930, 2030, 10))
#: Size of a quantile sketch; the rank error of a merged median stays well under 1 %.
SKETCH_SIZE = 800


def yearly_summaries(pubs: DataFrame) -> DataFrame:
    """author, year, n_values, min_size, max_size, total_size and sizes (a quantile sketch) per normalised name and year.

    ``pubs`` are rows of ``with_contributors``. The year is a publication's first one; rows where that is not four digits are
    left out. Summaries merge, so a table of them can take in new publications by appending theirs.
    """
    year = normalize_name(year_col())
    rows = authorships(pubs.withColumn("year", F.when(year.rlike("^[0-9]{4}\\z"), year).cast("int")).where("year is not null"), "year")
    return rows.groupBy(normalize_name("author").alias("author"), "year").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("n_authors").alias("min_size"),
        F.max("n_authors").alias("max_size"),
        F.sum("n_authors").alias("total_size"),
        F.expr(f"kll_sketch_agg_bigint(n_authors, {SKETCH_SIZE})").alias("sizes"),
    )


def team_stats_by_span(summaries: DataFrame, spans: Sequence[tuple[int, int]] = DECADES) -> DataFrame:
    """author, first_year, last_year, n_values, min_size, max_size, mean_size and median_size for each span with values.

    Spans include both ends and may overlap. Only the summaries of their years are read; the median is one of the
    values, with a small rank error where a name has more than several hundred.
    """
    asked = F.array(*[F.struct(F.lit(first).alias("first_year"), F.lit(last).alias("last_year")) for first, last in spans])
    inside = F.filter(asked, lambda s: F.col("year").between(s["first_year"], s["last_year"]))
    rows = summaries.where(F.col("year").between(min(s[0] for s in spans), max(s[1] for s in spans)))
    merged = rows.withColumn("span", F.explode(inside)).groupBy("author", "span.first_year", "span.last_year").agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        (F.sum("total_size") / F.sum("n_values")).alias("mean_size"),
        F.expr(f"kll_merge_agg_bigint(sizes, {SKETCH_SIZE})").alias("sizes"),
    )
    return merged.withColumn("median_size", F.expr("kll_sketch_get_quantile_bigint(sizes, 0.5D)").cast("int")).drop("sizes")
