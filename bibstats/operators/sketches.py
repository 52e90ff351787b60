"""Approximate per-author and per-year reports built on Spark's sketch aggregates.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size sketch per group, merge partial sketches
across tasks, and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions import normalize_name, year_col
from bibstats.operators.contributors import authorships


def approx_distinct_authors_by_year(pubs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """year and n_authors_est: estimated distinct normalised names per first-year value.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates
    well inside a 5% error band.
    """
    auth = authorships(pubs.withColumn("year", year_col()), "year").where(F.col("year").isNotNull())
    return auth.groupBy("year").agg(
        F.approx_count_distinct(normalize_name("author"), rsd).cast("long").alias("n_authors_est")
    )


def approx_author_team_size_quantiles(pubs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """author, n_values, p50 and p90 of the team sizes per normalised name.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``; with
    ``accuracy`` 10000 it is exact for names with fewer values than that.
    """
    auth = authorships(pubs).withColumn("author", normalize_name("author"))
    q = F.percentile_approx("n_authors", [0.5, 0.9], accuracy)
    return (
        auth.groupBy("author")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "author",
            "n_values",
            F.get("q", 0).cast("int").alias("p50"),
            F.get("q", 1).cast("int").alias("p90"),
        )
    )


def heavy_hitter_authors(pubs: DataFrame, share: float = 0.00075, tracked: int = 16384) -> DataFrame:
    """author and count_est for normalised names holding more than ``share`` of all positions.

    A frequent-items sketch of at most ``tracked`` names reads every position once. Its memory is fixed, whatever
    the number of names, and tasks send no more than their sketches. An estimate is never below the true count and
    above it by at most 3.5 / ``tracked`` of all positions, about 0.02 % by default. So every name with a share of
    ``share`` is reported, and none whose share is smaller by more than that error.
    """
    most = min(tracked, int(1 / share) + 1)
    names = authorships(pubs).select(normalize_name("author").alias("author"))
    found = names.agg(F.expr(f"approx_top_k(author, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.explode("top").alias("top"))
        .where(F.col("top.count") > F.lit(share) * F.col("total"))
        .select(F.col("top.item").alias("author"), F.col("top.count").alias("count_est"))
    )
