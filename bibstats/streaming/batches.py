"""Tables that grow by one folder for each micro-batch and are merged when read.

A batch writes only its own rows, under ``batch_id=<n>``, and never touches those of earlier
batches. A batch that failed midway is written again from the start when the stream
restarts, so nothing is lost or counted twice.

Keyed tables are compacted: every ``SNAPSHOT_EVERY`` batches, the rows of all earlier ones are
merged into a snapshot beside the table, and readers take the newest snapshot and the batches
after it. So the cost of a batch depends on the number of keys and not on the number of
batches. A snapshot counts once its success marker is there; one that failed midway is
ignored and written again. Replaced batches stay on disk until an expiry rule clears them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 20


def write_batch(rows: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of one micro-batch, in place of what an earlier attempt at it left."""
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{table}/batch_id={batch_id}")


def newest_snapshot(spark: SparkSession, table: str) -> int:
    """The last batch in the newest complete snapshot of ``table``; -1 without any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}-snapshots/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName()) for f in files or ()), default=-1)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of the newest snapshot, if any, and of all batches after it, with their ``batch_id``."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    newest = newest_snapshot(spark, table)
    if newest < 0:
        return rows
    snapshot = spark.read.schema(schema).parquet(f"{table}-snapshots/{newest}")
    return rows.where(F.col("batch_id") > newest).unionByName(snapshot.withColumn("batch_id", F.lit(newest).cast("bigint")))


def compact(spark: SparkSession, table: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Before batch ``batch_id`` is written, merge the earlier ones into a snapshot when one is due.

    All earlier batches are complete by then and never change, so a repeated attempt writes the same rows.
    """
    if batch_id - newest_snapshot(spark, table) <= SNAPSHOT_EVERY:
        return
    earlier = read_batches(spark, table, schema).where(F.col("batch_id") < batch_id)
    merge(earlier).write.mode("overwrite").parquet(f"{table}-snapshots/{batch_id - 1}")


def latest_rows(rows: DataFrame, *key: str) -> DataFrame:
    """The row of the last batch for each ``key``; a batch holds at most one row for a key."""
    columns = [c for c in rows.columns if c != "batch_id"]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select("row.*")
