"""The contributor rule, authorship rows and per-position credit.

``publications`` rows are kept when their kind is one of the seven publication
kinds and their contributor list is not empty. Everything downstream (histograms,
scores, statistics, networks) starts from these two shapes:

* ``with_contributors``: one row per kept publication row, with the list and N.
* ``authorships``: one row per contributor position, with position and N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions import (
    PUBLICATION_KINDS,
    contributors_col,
    credit_col,
    normalize_name,
)


def with_contributors(publications: DataFrame) -> DataFrame:
    """Keep publication rows that have contributors and attach the list and its size.

    Adds ``contributors array<string>`` and ``n_authors int``. Repeated rows and
    keys are kept: each row is one publication as far as the counts go.
    """
    return (
        publications.where(F.col("pub_type").isin(*PUBLICATION_KINDS))
        .withColumn("contributors", contributors_col())
        .withColumn("n_authors", F.size("contributors").cast("int"))
        .where(F.col("n_authors") > 0)
    )


def contributor_table(publications: DataFrame) -> DataFrame:
    """pub_key, pub_type, contributors and n_authors of every kept publication row."""
    return with_contributors(publications).select("pub_key", "pub_type", "contributors", "n_authors")


def authorships(pubs: DataFrame, *keep: str) -> DataFrame:
    """One row per contributor position of ``with_contributors`` rows.

    Returns ``keep`` columns plus ``author`` (raw name), ``position`` (0-based)
    and ``n_authors``. The explode is a narrow generator: no shuffle.
    """
    return pubs.select(
        *keep,
        "n_authors",
        F.posexplode("contributors").alias("position", "author"),
    ).withColumn("position", F.col("position").cast("int"))


def authorship_rows(publications: DataFrame) -> DataFrame:
    """pub_key, pub_type, author, position and n_authors per contributor position."""
    return authorships(with_contributors(publications), "pub_key", "pub_type").select(
        "pub_key", "pub_type", "author", "position", "n_authors"
    )


def with_credit(auth: DataFrame) -> DataFrame:
    """Attach ``credit``, the position-weighted share of the unit credit."""
    return auth.withColumn("credit", credit_col("position", "n_authors"))


def authorship_credit(publications: DataFrame) -> DataFrame:
    """pub_key, author, position, n_authors and credit per contributor position."""
    auth = authorships(with_contributors(publications), "pub_key")
    return with_credit(auth).select("pub_key", "author", "position", "n_authors", "credit")


def with_normalized_author(auth: DataFrame, column: str = "author") -> DataFrame:
    """Replace ``column`` by its normalised form (lower case, ends stripped)."""
    return auth.withColumn(column, normalize_name(column))


def normalized_names(publications: DataFrame) -> DataFrame:
    """raw_name and its normalised form ``author``, one row per distinct raw name."""
    auth = authorships(with_contributors(publications))
    return (
        auth.select(F.col("author").alias("raw_name"))
        .distinct()
        .withColumn("author", normalize_name("raw_name"))
    )


def contributor_rule_drops(publications: DataFrame) -> DataFrame:
    """Publications the contributor rule drops, by kind and by whether the other list has names."""
    from bibstats.functions import other_names_col

    return (
        publications.where(F.col("pub_type").isin(*PUBLICATION_KINDS))
        .where(F.size(contributors_col()) == 0)
        .groupBy("pub_type", (F.size(other_names_col()) > 0).alias("has_other_names"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
