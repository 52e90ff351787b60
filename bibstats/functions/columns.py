"""Column builders.

Each helper returns a ``Column`` made of built-in Spark expressions, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibstats.functions.kinds import EDITOR_KINDS

# Characters U+0000 to U+0020 at either end of a name; Spark's trim() only removes spaces.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contributors_col(
    pub_type: str | Column = "pub_type",
    authors: str | Column = "authors",
    editors: str | Column = "editors",
) -> Column:
    """Contributor list: editors of books and proceedings, authors of anything else.

    A NULL list counts as empty and NULL entries are skipped; repeats and empty
    strings stay. There is no fallback to the other list.
    """
    chosen = F.when(_col(pub_type).isin(*EDITOR_KINDS), _col(editors)).otherwise(_col(authors))
    return F.filter(F.coalesce(chosen, F.array().cast("array<string>")), lambda x: x.isNotNull())


def other_names_col(
    pub_type: str | Column = "pub_type",
    authors: str | Column = "authors",
    editors: str | Column = "editors",
) -> Column:
    """The list the contributor rule does not use (authors of a book, editors of an article)."""
    other = F.when(_col(pub_type).isin(*EDITOR_KINDS), _col(authors)).otherwise(_col(editors))
    return F.filter(F.coalesce(other, F.array().cast("array<string>")), lambda x: x.isNotNull())


def normalize_name(name: str | Column) -> Column:
    """Lower-case a name and strip characters up to U+0020 from both ends.

    Inner spaces, accents, Unicode form and namesake suffixes stay, so the
    function is idempotent.
    """
    return F.regexp_replace(F.lower(_col(name)), _EDGE_CONTROL, "")


def credit_col(position: str | Column = "position", n_authors: str | Column = "n_authors") -> Column:
    """Position-weighted share of a publication's unit credit.

    A solo contributor earns 1. Otherwise the first earns 5/(4N), the last
    3/(4N) and every other 1/N, so the shares of one publication sum to 1.
    """
    pos, n = _col(position), _col(n_authors)
    n_d = n.cast("double")
    return (
        F.when(n == 1, F.lit(1.0))
        .when(pos == 0, F.lit(5.0) / (F.lit(4.0) * n_d))
        .when(pos == n - 1, F.lit(3.0) / (F.lit(4.0) * n_d))
        .otherwise(F.lit(1.0) / n_d)
    )


def first_or_null(values: str | Column) -> Column:
    """First element of a list, NULL when the list is NULL or empty."""
    return F.get(_col(values), 0)


def year_col(years: str | Column = "years") -> Column:
    """Publication year: the first year value as raw text."""
    return first_or_null(years)


def journal_col(journals: str | Column = "journals") -> Column:
    """Journal stratum: the first journal value as raw text."""
    return first_or_null(journals)


def conference_col(
    pub_type: str | Column = "pub_type", booktitles: str | Column = "booktitles"
) -> Column:
    """Conference stratum: the first booktitle of inproceedings and proceedings rows."""
    return F.when(
        _col(pub_type).isin("inproceedings", "proceedings"), first_or_null(booktitles)
    )


def venue_col(journals: str | Column = "journals", booktitles: str | Column = "booktitles") -> Column:
    """Venue: the first journal, else the first booktitle."""
    return F.coalesce(first_or_null(journals), first_or_null(booktitles))


def values_match(values: str | Column, wanted: Iterable[object]) -> Column:
    """True when any element of ``values`` equals one of ``wanted`` exactly.

    Comparison is exact text: case-sensitive and untrimmed. Numbers in
    ``wanted`` are compared as their decimal text. An empty ``wanted`` matches
    nothing; a NULL list never matches.
    """
    texts = [str(v) for v in wanted]
    if not texts:
        return F.lit(False)
    literal = F.array(*[F.lit(t) for t in texts])
    return F.coalesce(F.arrays_overlap(_col(values), literal), F.lit(False))
