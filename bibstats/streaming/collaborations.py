"""First collaborations: authors who publish together for the first time, from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibstats.operators.coauthors import coauthor_edges, named_neighbours
from bibstats.operators.contributors import with_contributors
from bibstats.sources.reports import path_exists
from bibstats.streaming.batches import compact, read_batches, write_batch

_PAIR = ["author_a", "author_b"]
_NEW_SCHEMA = "author_a string, author_b string, first_at timestamp"


def _earliest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(F.min("first_at").alias("first_at"))


def report_new_pairs(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write the pairs that a micro-batch links and that had no publication before the feed."""
    spark = batch.sparkSession
    if batch_id > 0:
        compact(spark, f"{folder}/new", _NEW_SCHEMA, batch_id, _earliest)
    linked = named_neighbours(batch, "changed_at").where("author < other")
    linked = linked.select(F.col("author").alias("author_a"), F.col("other").alias("author_b"), F.col("changed_at").alias("first_at"))
    # Written first, so that Spark knows how small they are: then the known pairs are scanned, but not moved.
    write_batch(_earliest(linked), f"{folder}/linked", batch_id)
    linked = spark.read.schema(_NEW_SCHEMA).parquet(f"{folder}/linked/batch_id={batch_id}")
    known = spark.read.parquet(f"{folder}/known").join(linked, _PAIR, "left_semi")
    write_batch(linked.join(known, _PAIR, "left_anti"), f"{folder}/new", batch_id)


def new_collaborations(
    feed: DataFrame, publications: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Report pairs of authors whom an upsert links and no row of ``publications`` does, as changes arrive.

    ``publications`` is the state before the feed; its pairs are written once, at the first start,
    and may repeat there: a repeated pair takes little room in a file, and telling them apart would move them all.
    Read the result with :func:`read_new_collaborations`. Later versions and deletes take no pair back.
    """
    if not path_exists(feed.sparkSession, f"{folder}/known/_SUCCESS"):
        coauthor_edges(with_contributors(publications)).select(*_PAIR).write.mode("overwrite").parquet(f"{folder}/known")
    upserts = with_contributors(feed.where("op = 'upsert'")).select("changed_at", "contributors")
    return (
        upserts.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda batch, batch_id: report_new_pairs(batch, batch_id, folder))
        .start()
    )


def read_new_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """author_a < author_b and ``first_at``, the earliest change that links them, whatever the arrival order."""
    return _earliest(read_batches(spark, f"{folder}/new", _NEW_SCHEMA))
