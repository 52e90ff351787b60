"""The streaming reports over a tables folder, each run to the end of its input.

Every function starts the job with an ``availableNow`` trigger on the given
tables (``record_updates`` or ``dump_lines``), waits until the input seen at
start has been processed, and returns the job's output table. The jobs
themselves are in :mod:`bibstats.streaming`; deployed, they run with a
processing-time trigger against a growing folder and the same checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibstats.session import run_folder
from bibstats.sources.tables import read_publications, table_path
from bibstats.streaming import collaborations
from bibstats.streaming import feed as fs
from bibstats.streaming import ingest

LANDED_SCHEMA = fs.FEED_SCHEMA
LATE_SCHEMA = (
    "update_id bigint, pub_key string, op string, changed_at timestamp, received_at timestamp, delay_seconds bigint"
)


def _run(query) -> None:
    query.awaitTermination()


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return fs.read_feed(spark, table_path(base_dir, "record_updates"))


def stream_deduplicated_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct change of the feed, landed once."""
    out = run_folder(spark, "landed-changes")
    feed = _feed(spark, base_dir)
    _run(fs.land_changes(feed, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/table")


def stream_late_update_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that arrived more than a day after they happened, with their delay."""
    out = run_folder(spark, "late-changes")
    feed = _feed(spark, base_dir)
    _run(fs.quarantine_late_changes(feed, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out}/table")


def stream_daily_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time changes per UTC day and op, with the days that are still open at the end.

    Final days are published once under ``table/final``; late changes go to the quarantine table ``late``.
    """
    out = run_folder(spark, "daily-changes")
    feed = _feed(spark, base_dir)
    late = fs.quarantine_late_changes(feed, f"{out}/late", f"{out}/checkpoint-late")
    _run(fs.daily_change_counts(feed, f"{out}/table", f"{out}/checkpoint"))
    _run(late)
    return fs.read_daily_counts(spark, f"{out}/table")


def stream_new_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of authors who publish together for the first time in the feed."""
    out = run_folder(spark, "new-collaborations")
    pubs = read_publications(spark, base_dir)
    _run(collaborations.new_collaborations(_feed(spark, base_dir), pubs, f"{out}/tables", f"{out}/checkpoint"))
    return collaborations.read_new_collaborations(spark, f"{out}/tables")


def stream_current_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current record of every key after the feed."""
    out = run_folder(spark, "current-publications")
    feed = _feed(spark, base_dir)
    _run(fs.current_publications(feed, f"{out}/table", f"{out}/checkpoint"))
    return fs.read_current(spark, f"{out}/table")


def _live_totals(spark: SparkSession, base_dir: str) -> str:
    out = run_folder(spark, "live-totals")
    _run(fs.live_totals(_feed(spark, base_dir), f"{out}/tables", f"{out}/checkpoint"))
    return f"{out}/tables"


def stream_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size histogram of the current records, taking back replaced versions."""
    return fs.read_live_histogram(spark, _live_totals(spark, base_dir))


def stream_authorship_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorship scores of the current records, taking back replaced versions."""
    return fs.read_live_scores(spark, _live_totals(spark, base_dir))


def stream_author_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size statistics per author of the current records, taking back replaced versions."""
    return fs.read_live_team_stats(spark, _live_totals(spark, base_dir))


def incremental_dump_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications parsed from the dump files that have arrived."""
    out = run_folder(spark, "dump-ingest")
    lines = ingest.read_arriving_lines(spark, table_path(base_dir, "dump_lines"))
    _run(ingest.incremental_dump_ingest(lines, f"{out}/tables", f"{out}/checkpoint"))
    return ingest.read_ingested(spark, f"{out}/tables")
