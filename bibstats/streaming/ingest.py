"""Incremental ingest of XML dump files as they arrive.

Arriving dumps land in a folder as Parquet files of text lines (``file_name, line_no, text``).
A dump may come in several pieces, and a piece may come again. Each micro-batch keeps the
lines that are new, parses the dumps they belong to with the parser of the batch jobs, and
notes in the ``files`` table which batch holds a dump's current records. A dump that
arrived whole is therefore parsed once, and one that grew replaces its earlier records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibstats.session import checkpoint_root
from bibstats.sources import dump
from bibstats.sources.framing import in_file_order
from bibstats.sources.reports import path_exists
from bibstats.streaming.batches import read_batches, write_batch
from bibstats.streaming.feed import stream_path

LINES_SCHEMA = "file_name string, line_no bigint, text string"
_LISTS = ", ".join(f"{c} array<string>" for c in ("authors", "editors", "years", "months", "journals", "booktitles"))
_TABLES = {
    "publications": f"file_name string, pub_key string, pub_type string, title string, {_LISTS}",
    "quarantine": "file_name string, ordinal bigint, line_no bigint, pub_type string, reason string, xml string",
}


def read_arriving_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dump lines of newly arrived files, as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, batch_id of every batch that brought new lines of a dump."""
    if not path_exists(spark, f"{folder}/files"):
        return spark.createDataFrame([], "file_name string, batch_id bigint")
    return read_batches(spark, f"{folder}/files", "file_name string")


def ingest_batch(lines: DataFrame, batch_id: int, folder: str) -> None:
    """Keep the new lines of one micro-batch and parse the dumps that have some.

    Only batches that hold lines of the same dumps are read back. The ``files`` table is
    written last, so readers never see half a batch.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    arrived = lines.select("file_name").distinct()
    before = _files(spark, folder).where(F.col("batch_id") < batch_id).join(arrived, "file_name", "left_semi")
    before = [r.batch_id for r in before.select("batch_id").distinct().collect()]
    new = lines.dropDuplicates(["file_name", "line_no"])
    if before:
        known = read_batches(spark, f"{folder}/lines", LINES_SCHEMA).where(F.col("batch_id").isin(before))
        new = new.join(known, ["file_name", "line_no"], "left_anti")
    write_batch(new, f"{folder}/lines", batch_id)

    kept = read_batches(spark, f"{folder}/lines", LINES_SCHEMA).where(F.col("batch_id").isin([*before, batch_id]))
    grown = kept.where(F.col("batch_id") == batch_id).select("file_name").distinct()
    # The kept lines lie scattered over the files of several batches.
    whole = in_file_order(kept.join(grown, "file_name", "left_semi").drop("batch_id"))
    parsed = dump.parse_dump(whole).checkpoint()
    write_batch(parsed.where("reason IS NULL").select("file_name", *dump.PUBLICATION_COLUMNS), f"{folder}/publications", batch_id)
    write_batch(dump.rejected(parsed), f"{folder}/quarantine", batch_id)
    write_batch(grown, f"{folder}/files", batch_id)


def incremental_dump_ingest(lines: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest of ``lines`` (from :func:`read_arriving_lines`) into the tables under ``folder``."""
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, folder))
        .start()
    )


def read_ingested(spark: SparkSession, folder: str, kind: str = "publications") -> DataFrame:
    """The ingested records of a kind, ``publications`` or ``quarantine``, of all dumps so far."""
    columns = dump.PUBLICATION_COLUMNS if kind == "publications" else dump.QUARANTINE_COLUMNS
    current = _files(spark, folder).groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    if not path_exists(spark, f"{folder}/{kind}"):
        return spark.createDataFrame([], _TABLES[kind]).select(*columns)
    return read_batches(spark, f"{folder}/{kind}", _TABLES[kind]).join(current, ["file_name", "batch_id"], "left_semi").select(*columns)
