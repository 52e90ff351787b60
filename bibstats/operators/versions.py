"""Record versions: data-quality rules, repeated keys, latest versions and the change-feed merge.

Every choice of one row per key is an aggregate, not a window: ``min`` over a struct
whose leading fields encode the ordering picks one row per key, and Spark
computes it partially inside each task before the shuffle. A key that holds a
large share of all rows therefore never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibstats.functions import PUBLICATION_KINDS, contributors_col

# Columns the change feed carries for an upserted record.
FEED_COLUMNS = ("pub_type", "mdate", "title", "authors", "editors", "years", "journals", "booktitles")

# Names of the data-quality rules, in report order.
RULES = (
    "unknown_pub_type",
    "no_contributors",
    "missing_year",
    "bad_year",
    "padded_name",
    "repeated_row",
    "repeated_key",
)

_EDGE = r"(?s)^[\x00-\x20]|[\x00-\x20]\z"
_FOUR_DIGITS = r"^[0-9]{4}\z"


def _any(values: str, pred) -> Column:
    return F.coalesce(F.exists(F.col(values), pred), F.lit(False))


def validation_report(pubs: DataFrame) -> DataFrame:
    """rule and n_rows for each data-quality rule; all rules always listed.

    The five row rules are conditional counts of one aggregate. The two repeat
    rules need the number of distinct rows and of distinct keys, which are
    aggregates of their own.
    """
    kind_ok = F.col("pub_type").isin(*PUBLICATION_KINDS)
    rules = {
        "unknown_pub_type": ~F.coalesce(kind_ok, F.lit(False)),
        "no_contributors": kind_ok & (F.size(contributors_col()) == 0),
        "missing_year": F.size(F.coalesce("years", F.array().cast("array<string>"))) == 0,
        "bad_year": _any("years", lambda y: ~F.coalesce(y.rlike(_FOUR_DIGITS), F.lit(False))),
        "padded_name": _any("authors", lambda a: a.rlike(_EDGE)) | _any("editors", lambda a: a.rlike(_EDGE)),
    }
    counts = pubs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("pub_key").alias("n_keys"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()],
    )
    n_distinct = pubs.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    wide = counts.crossJoin(n_distinct).select(
        *rules,
        (F.col("n") - F.col("n_distinct")).alias("repeated_row"),
        (F.col("n") - F.col("n_keys")).alias("repeated_key"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return wide.selectExpr(f"stack({len(RULES)}, {stack}) as (rule, n_rows)").select(
        "rule", F.col("n_rows").cast("long").alias("n_rows")
    )


def distinct_rows(pubs: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equal to NULL) with ``n_copies``."""
    return pubs.groupBy(*pubs.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_keys(pubs: DataFrame) -> DataFrame:
    """pub_key, n_rows, n_distinct, min_mdate, max_mdate of keys on two or more rows."""
    return (
        distinct_rows(pubs)
        .groupBy("pub_key")
        .agg(
            F.sum("n_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min("mdate").alias("min_mdate"),
            F.max("mdate").alias("max_mdate"),
        )
        .where(F.col("n_rows") >= 2)
    )


def _version_order(pubs: DataFrame) -> Column:
    """Struct whose minimum is a key's latest version, then any fixed choice among ties.

    Greatest mdate first (NULL oldest), then the smallest title (NULL last),
    then the most authors; the remaining columns only make the choice
    deterministic.
    """
    rest = [c for c in pubs.columns if c != "pub_key"]
    return F.struct(
        F.coalesce(-F.unix_date("mdate"), F.lit(2**31 - 1)).alias("_mdate_desc"),
        F.col("title").isNull().alias("_title_null"),
        F.col("title").alias("_title"),
        (-F.size(F.coalesce("authors", F.array().cast("array<string>")))).alias("_authors_desc"),
        *[F.col(c) for c in rest],
    )


def latest_versions(pubs: DataFrame) -> DataFrame:
    """One row per pub_key: its latest version, plus ``n_versions`` (distinct rows of the key)."""
    rest = [c for c in pubs.columns if c != "pub_key"]
    distinct = distinct_rows(pubs).drop("n_copies")
    picked = distinct.groupBy("pub_key").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(_version_order(distinct)).alias("_v"),
    )
    return picked.select("pub_key", *[F.col(f"_v.{c}").alias(c) for c in rest], "n_versions")


def last_changes(updates: DataFrame) -> DataFrame:
    """The last change of every key in the feed: greatest changed_at, then greatest update_id.

    Redelivered rows share their update_id and content, so they cannot change
    the maximum; no separate de-duplication pass is needed.
    """
    order = F.struct(
        F.col("changed_at"),
        F.col("update_id"),
        F.col("op"),
        *[F.col(c) for c in FEED_COLUMNS],
    )
    last = updates.groupBy("pub_key").agg(F.max(order).alias("_c"))
    return last.select(
        "pub_key",
        F.col("_c.update_id").alias("update_id"),
        F.col("_c.op").alias("op"),
        *[F.col(f"_c.{c}").alias(c) for c in FEED_COLUMNS],
    )


def merge_updates(pubs: DataFrame, updates: DataFrame) -> DataFrame:
    """Merged state of the table after the feed: one row per surviving key.

    Columns: pub_key, the feed columns, source ('feed' or 'base') and
    update_id (NULL for untouched keys). Both sides hold one row per key, so
    the full outer join shuffles each key once and no key can be skewed.
    Rerunning with the same feed on the merged state gives the same rows.
    """
    base = latest_versions(pubs).select("pub_key", *FEED_COLUMNS)
    changes = last_changes(updates)
    b = base.select("pub_key", *[F.col(c).alias(f"b_{c}") for c in FEED_COLUMNS])
    c = changes.select("pub_key", "update_id", "op", *[F.col(x).alias(f"c_{x}") for x in FEED_COLUMNS])
    joined = b.join(c, "pub_key", "full_outer")
    from_feed = F.col("op").isNotNull()
    return joined.where(F.coalesce(F.col("op"), F.lit("upsert")) != "delete").select(
        "pub_key",
        *[F.when(from_feed, F.col(f"c_{x}")).otherwise(F.col(f"b_{x}")).alias(x) for x in FEED_COLUMNS],
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("base")).alias("source"),
        F.when(from_feed, F.col("update_id")).alias("update_id"),
    )


def version_history(updates: DataFrame) -> DataFrame:
    """Every version that an upsert of the change feed started, with valid_from and valid_to.

    A version ends with the next change of its key and is open (NULL) without one. Versions
    replaced at the moment they began are left out. Redelivered changes stand next to each
    other in a key's order, so only the last of them is kept, in the same pass.
    """
    order = Window.partitionBy("pub_key").orderBy("changed_at", "update_id")
    ordered = updates.select(
        "*", F.lead("update_id").over(order).alias("next_id"), F.lead("changed_at").over(order).alias("valid_to")
    )
    kept = ordered.where(~F.col("next_id").eqNullSafe(F.col("update_id")) & (F.col("op") == "upsert"))
    kept = kept.withColumnRenamed("changed_at", "valid_from").where(~F.col("valid_to").eqNullSafe(F.col("valid_from")))
    return kept.select(
        "pub_key", "update_id", "valid_from", "valid_to", "mdate", "pub_type", "title", "authors", "editors", "years", "journals", "booktitles"
    )
