"""Column expressions shared by the operators: kinds, contributors, names, credit, strata."""

from bibstats.functions.kinds import (
    EDITOR_KINDS,
    PUBLICATION_KINDS,
    RECORD_KINDS,
)
from bibstats.functions.columns import (
    conference_col,
    contributors_col,
    credit_col,
    first_or_null,
    journal_col,
    normalize_name,
    other_names_col,
    values_match,
    venue_col,
    year_col,
)

__all__ = [
    "EDITOR_KINDS",
    "PUBLICATION_KINDS",
    "RECORD_KINDS",
    "conference_col",
    "contributors_col",
    "credit_col",
    "first_or_null",
    "journal_col",
    "normalize_name",
    "other_names_col",
    "values_match",
    "venue_col",
    "year_col",
]
