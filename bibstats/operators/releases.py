"""Compare releases of a dump, and find works that it lists more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions import normalize_name
from bibstats.operators.contributors import with_contributors

#: What counts as a record's content; new modification dates alone are no change.
CONTENT = ("pub_type", "title", "authors", "editors", "years", "months", "journals", "booktitles")


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """pub_key and change: 'added', 'removed' or 'changed' for keys whose content differs.

    A key's content is the set of its distinct records, so repeated records and their order
    do not matter.
    """
    releases = [
        df.select("pub_key", F.struct(*CONTENT).alias("content"), F.lit(is_old).alias("in_old"), F.lit(not is_old).alias("in_new"))
        for df, is_old in ((old, True), (new, False))
    ]
    sides = [F.bool_or(side).alias(side) for side in ("in_old", "in_new")]
    records = releases[0].union(releases[1]).groupBy("pub_key", "content").agg(*sides)
    keys = records.groupBy("pub_key").agg(*sides, F.bool_and(F.col("in_old") & F.col("in_new")).alias("same"))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    return keys.where("NOT same").select("pub_key", change.alias("change"))


def republished_works(pubs: DataFrame) -> DataFrame:
    """Works under two or more keys: author, title_key, n_keys and pub_keys (sorted).

    Records are one work when their first contributor agrees, and their titles do in letters
    and digits. Records without a contributor or without such a title are left out.
    """
    title = F.regexp_replace(F.lower("title"), r"[^\p{L}\p{Nd}]+", "")
    works = with_contributors(pubs).select(normalize_name(F.get("contributors", 0)).alias("author"), title.alias("title_key"), "pub_key")
    keys = works.where("title_key != ''").distinct().groupBy("author", "title_key")
    found = keys.agg(F.count("pub_key").alias("n_keys"), F.array_sort(F.collect_list("pub_key")).alias("pub_keys"))
    return found.where("n_keys > 1")


def changed_figures(old: DataFrame, new: DataFrame, measures: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """key, measure, old_value and new_value where two versions of a report differ.

    The first column of the report is its key. A value is NULL where that version lacks the key;
    values less than ``tolerance`` apart are equal.
    """
    key = old.columns[0]
    before = old.select(key, F.struct(*measures).alias("before"))
    both = before.join(new.select(key, F.struct(*measures).alias("after")), key, "full")
    figures = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"before.{m}").cast("double").alias("old_value"),
            F.col(f"after.{m}").cast("double").alias("new_value"),
        )
        for m in measures
    ]
    rows = both.select(F.col(key).cast("string").alias("key"), F.inline(F.array(*figures)))
    same = F.abs(F.col("old_value") - F.col("new_value")) < tolerance
    return rows.where(~F.coalesce(same, F.lit(False)))
