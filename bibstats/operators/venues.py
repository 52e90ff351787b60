"""Relations between journals and conferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions import venue_col
from bibstats.operators.coauthors import distinct_names_col


def related_venues(pubs: DataFrame) -> DataFrame:
    """venue_a < venue_b, n_common and similarity of all venues that have authors in common.

    ``similarity`` is the share of common authors among all authors of the two. Publications
    without venue and empty names are left out.
    """
    members = pubs.select(venue_col().alias("venue"), F.explode(distinct_names_col()).alias("author"))
    members = members.where("venue IS NOT NULL AND author != ''").distinct()
    sizes = members.groupBy("venue").agg(F.count(F.lit(1)).alias("n"))
    a, b = (members.withColumnRenamed("venue", f"venue_{side}") for side in "ab")
    pairs = a.join(b, "author").where("venue_a < venue_b").groupBy("venue_a", "venue_b").agg(F.count(F.lit(1)).alias("n_common"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("venue").alias(f"venue_{side}"), F.col("n").alias(f"n_{side}")), f"venue_{side}")
    return pairs.select("venue_a", "venue_b", "n_common", F.expr("n_common / (n_a + n_b - n_common)").alias("similarity"))
