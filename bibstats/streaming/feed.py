"""Streaming jobs over the record change feed.

The feed (``record_updates``) is a folder of Parquet files that grows as
changes arrive. Every job here is a Structured Streaming query with its own
checkpoint, so a stopped or failed run restarts where it left off and neither
loses nor repeats a change:

* ``land_changes``: drop redelivered changes (same ``update_id``) and append
  each change to a landing table once.
* ``quarantine_late_changes``: append changes that arrived more than a day
  after they happened to an audit table.
* ``daily_change_counts``: count on-time changes per UTC day and operation,
  whatever the order in which they arrive, and publish each day once when it is final.
* ``current_publications``: keep one row per key holding its last change
  (greatest changed_at, then update_id).
* ``live_totals``: keep running totals per name and team size that take back a key's
  previous version when it changes or disappears. The live team-size histogram, authorship
  scores and team-size statistics are read from them.

File sinks are exactly-once through their metadata log; tables written from
``foreachBatch`` are only ever overwritten with absolute values for a batch,
so a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibstats.functions import PUBLICATION_KINDS, contributors_col, credit_col, normalize_name
from bibstats.operators.authors import stats_of_counts
from bibstats.operators.versions import FEED_COLUMNS
from bibstats.sources.reports import path_exists
from bibstats.streaming.batches import compact, latest_rows, read_batches, write_batch

FEED_SCHEMA = (
    "update_id bigint, pub_key string, op string, changed_at timestamp, received_at timestamp, "
    "mdate date, pub_type string, title string, authors array<string>, editors array<string>, "
    "years array<string>, journals array<string>, booktitles array<string>"
)

_CURRENT_SCHEMA = FEED_SCHEMA.replace("received_at timestamp, ", "")

# A change is late when it arrives more than this long after it happened.
LATE_AFTER_SECONDS = 24 * 3600

_VERSION_SCHEMA = "pub_key string, version struct<changed_at: timestamp, update_id: bigint, contributors: array<string>>"
_TOTALS_SCHEMA = "author string, n_authors int, score double, n_authorships bigint, n_publications bigint"

_ON_TIME_SCHEMA = "op string, update_id bigint, pub_key string, changed_at timestamp, day date"
_DAILY_SCHEMA = "day date, op string, n_changes bigint, n_keys bigint, newest timestamp"
_FINAL_SCHEMA = "day date, op string, n_changes bigint, n_keys bigint"

CURRENT_COLUMNS = (
    "pub_key", "update_id", "changed_at", "mdate", "pub_type", "title", "authors", "editors", "years", "journals", "booktitles"
)


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, one file as a one-name glob."""
    p = path.rstrip("/")
    head, _, name = p.rpartition("/")
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return f"{head}/{{{name}}}"
    return p


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of rows; ``path`` is its folder (or a single Parquet file)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("changed_at")


def is_late() -> Column:
    """received_at more than 24 hours after changed_at."""
    return _delay_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


# --------------------------------------------------------------------------- landing and quarantine


def distinct_changes(feed: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """The feed with redelivered changes (repeated update_id) dropped.

    By default the de-duplication state keeps one entry per update_id ever
    seen, spread over the shuffle partitions; use the RocksDB state store when
    it outgrows memory. When a deployment knows that redeliveries arrive within
    ``redelivery_window`` (e.g. ``"7 days"``) of the first delivery's
    received_at, the state is kept only that long, bounding it by the feed's
    rate instead of its history.
    """
    if redelivery_window is None:
        return feed.dropDuplicates(["update_id"])
    return feed.withWatermark("received_at", redelivery_window).dropDuplicatesWithinWatermark(["update_id"])


def land_changes(
    feed: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    redelivery_window: str | None = None,
) -> StreamingQuery:
    """Append every distinct change to ``table`` exactly once."""
    landed = distinct_changes(feed, redelivery_window)
    return _start(landed, checkpoint, trigger).format("parquet").start(table)


def late_changes(feed: DataFrame) -> DataFrame:
    """Distinct late changes with their delay in whole seconds (rounded down)."""
    return (
        feed.where(is_late())
        .dropDuplicates(["update_id"])
        .select(
            "update_id",
            "pub_key",
            "op",
            "changed_at",
            "received_at",
            F.floor(_delay_micros() / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def quarantine_late_changes(
    feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each late change to the quarantine ``table`` once."""
    return _start(late_changes(feed), checkpoint, trigger).format("parquet").start(table)


# --------------------------------------------------------------------------- daily counts


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def count_touched_days(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Keep the on-time changes of a micro-batch and count the days it touches anew.

    Changes are stored by day, so only the touched days are read back. Each key is counted
    first, so that redelivered changes and much-changed keys cost little.
    """
    spark = batch.sparkSession
    if batch_id > 0:
        compact(spark, f"{folder}/counts", _DAILY_SCHEMA, batch_id, lambda rows: latest_rows(rows, "day", "op"))
    write_batch(batch, f"{folder}/changes", batch_id, "day")
    changes = read_batches(spark, f"{folder}/changes", _ON_TIME_SCHEMA).where(F.col("batch_id") <= batch_id)
    touched = [r.day for r in changes.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    per_key = (
        changes.where(F.col("day").isin(touched))
        .groupBy("day", "op", "pub_key")
        .agg(F.count_distinct("update_id").alias("n"), F.max("changed_at").alias("newest"))
    )
    counts = per_key.groupBy("day", "op").agg(
        F.sum("n").alias("n_changes"), F.count("pub_key").alias("n_keys"), F.max("newest").alias("newest")
    )
    write_batch(counts, f"{folder}/counts", batch_id)
    publish_final_days(spark, batch_id, folder)


def publish_final_days(spark: SparkSession, batch_id: int, folder: str) -> None:
    """Write the days that a micro-batch made final and that no earlier one published."""
    days = read_daily_counts(spark, folder, final_only=True)
    if batch_id > 0 and path_exists(spark, f"{folder}/final"):
        published = read_batches(spark, f"{folder}/final", _FINAL_SCHEMA).where(F.col("batch_id") < batch_id)
        days = days.join(published.select("day").distinct(), "day", "left_anti")
    write_batch(days, f"{folder}/final", batch_id)


def read_final_days(spark: SparkSession, folder: str) -> DataFrame:
    """day, op, n_changes, n_keys of each final day, as it was published.

    Files processed out of order can still bring on-time changes of a published day. These are
    in :func:`read_daily_counts`, while the published rows stay as they are.
    """
    return read_batches(spark, f"{folder}/final", _FINAL_SCHEMA).drop("batch_id")


def daily_change_counts(feed: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count on-time changes per day and op under ``folder``.

    Read all days so far with :func:`read_daily_counts` and the final ones with
    :func:`read_final_days`. Late changes are left to :func:`quarantine_late_changes`.
    """
    on_time = feed.where(~is_late()).select("op", "update_id", "pub_key", "changed_at", _utc_day(F.col("changed_at")).alias("day"))
    return (
        _start(on_time, checkpoint, trigger)
        .foreachBatch(lambda batch, batch_id: count_touched_days(batch, batch_id, folder))
        .start()
    )


def read_daily_counts(spark: SparkSession, folder: str, final_only: bool = False) -> DataFrame:
    """day, op, n_changes, n_keys of the changes so far.

    ``final_only`` leaves out days that on-time changes may still reach: those that ended
    less than 24 hours before the newest change. Files processed out of order can still
    amend a final day.
    """
    days = latest_rows(read_batches(spark, f"{folder}/counts", _DAILY_SCHEMA), "day", "op")
    if final_only:
        newest = days.agg(F.date_sub(_utc_day(F.max("newest")), 2).alias("last_final"))
        days = days.join(F.broadcast(newest), F.col("day") <= F.col("last_final"))
    return days.select("day", "op", "n_changes", "n_keys")


# --------------------------------------------------------------------------- keyed tables


def _last_change_struct() -> Column:
    return F.struct(
        F.col("changed_at"), F.col("update_id"), F.col("op"), *[F.col(c) for c in FEED_COLUMNS]
    )


def current_state_stream(feed: DataFrame) -> DataFrame:
    """Per key, its last change so far (deletes included as tombstones).

    A running ``max`` per key: redeliveries and late, older changes cannot
    move it, whatever the arrival order.
    """
    last = feed.groupBy("pub_key").agg(F.max(_last_change_struct()).alias("_c"))
    return last.select(
        "pub_key",
        F.col("_c.update_id").alias("update_id"),
        F.col("_c.changed_at").alias("changed_at"),
        F.col("_c.op").alias("op"),
        *[F.col(f"_c.{c}").alias(c) for c in FEED_COLUMNS],
    )


def write_current(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write the last changes of the keys of a micro-batch."""
    if batch_id > 0:
        compact(batch.sparkSession, table, _CURRENT_SCHEMA, batch_id, lambda rows: latest_rows(rows, "pub_key"))
    write_batch(batch, table, batch_id)


def current_publications(
    feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each changed key's last change to ``table``; read it with :func:`read_current`."""
    return (
        _start(current_state_stream(feed), checkpoint, trigger, mode="update")
        .foreachBatch(lambda batch, batch_id: write_current(batch, batch_id, table))
        .start()
    )


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current records: keys whose last change is an upsert."""
    return latest_rows(read_batches(spark, table, _CURRENT_SCHEMA), "pub_key").where(F.col("op") == "upsert").select(*CURRENT_COLUMNS)


# --------------------------------------------------------------------------- live totals


def _kept_contributors() -> Column:
    """Contributor list of an upsert of a counted kind; empty for deletes and other kinds."""
    counted = (F.col("op") == "upsert") & F.col("pub_type").isin(*PUBLICATION_KINDS)
    return F.when(counted, contributors_col()).otherwise(F.array().cast("array<string>"))


def replaced_versions(versions: DataFrame, batch_id: int) -> DataFrame:
    """sign and contributors: +1 for each version that a batch makes current, -1 for the one it replaces.

    ``versions`` has the last version of each key within each batch. One that is older than
    what came before changes nothing, and neither does a redelivered one.
    """
    versions = versions.where(F.col("batch_id") <= batch_id)
    touched = versions.where(F.col("batch_id") == batch_id).select("pub_key")
    before = F.max(F.when(F.col("batch_id") < batch_id, F.col("version")))
    moved = versions.join(touched, "pub_key", "left_semi").groupBy("pub_key").agg(before.alias("old"), F.max("version").alias("new"))
    moved = moved.where("old IS NULL OR old != new")
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(f"{side}.contributors").alias("contributors")) for sign, side in ((-1, "old"), (1, "new"))]
    return moved.select(F.inline(F.array(*signed))).where("size(contributors) > 0")


def _last_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("pub_key").agg(F.max("version").alias("version"))


def _summed_totals(totals: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("score", "n_authorships", "n_publications")]
    return totals.groupBy("author", "n_authors").agg(*sums).where("n_authorships > 0")


def add_to_totals(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write what a micro-batch of changes adds to the totals and takes back from them."""
    if batch_id > 0:
        compact(batch.sparkSession, f"{folder}/versions", _VERSION_SCHEMA, batch_id, _last_versions)
        compact(batch.sparkSession, f"{folder}/totals", _TOTALS_SCHEMA, batch_id, _summed_totals)
    version = F.max(F.struct("changed_at", "update_id", "contributors")).alias("version")
    write_batch(batch.groupBy("pub_key").agg(version), f"{folder}/versions", batch_id)
    versions = read_batches(batch.sparkSession, f"{folder}/versions", _VERSION_SCHEMA)
    places = replaced_versions(versions, batch_id).select(
        "sign", F.size("contributors").alias("n_authors"), F.posexplode("contributors").alias("position", "author")
    )
    totals = places.groupBy("author", "n_authors").agg(
        F.sum(F.col("sign") * credit_col("position", "n_authors")).alias("score"),
        F.sum("sign").alias("n_authorships"),
        F.sum(F.when(F.col("position") == 0, F.col("sign")).otherwise(0)).alias("n_publications"),
    )
    write_batch(totals, f"{folder}/totals", batch_id)


def live_totals(feed: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep totals per raw name and team size of the current records under ``folder``."""
    slim = feed.select("pub_key", "changed_at", "update_id", _kept_contributors().alias("contributors"))
    return (
        _start(slim, checkpoint, trigger)
        .foreachBatch(lambda batch, batch_id: add_to_totals(batch, batch_id, folder))
        .start()
    )


def _read_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/totals", _TOTALS_SCHEMA)


def read_live_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """n_authors and n_publications of the current records."""
    sizes = _read_totals(spark, folder).groupBy("n_authors").agg(F.sum("n_publications").alias("n_publications"))
    return sizes.where("n_publications > 0")


def read_live_scores(spark: SparkSession, folder: str) -> DataFrame:
    """author and score of names with at least one current authorship."""
    names = _read_totals(spark, folder).groupBy("author")
    return names.agg(F.sum("score").alias("score"), F.sum("n_authorships").alias("n")).where("n > 0").select("author", "score")


def read_live_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum, mean and median team size of the current records of each normalised name."""
    names = _read_totals(spark, folder).groupBy(normalize_name("author").alias("author"), "n_authors")
    return stats_of_counts(names.agg(F.sum("n_authorships").alias("n")).where("n > 0"), ["author"], "n").drop("n")
