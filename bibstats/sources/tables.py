"""Readers for the bibliography tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed publications table."""
    return read_table(spark, base_dir, "publications")


def read_dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw XML dump, one row per text line (file_name, line_no, text)."""
    return read_table(spark, base_dir, "dump_lines")


def read_release_lines(spark: SparkSession, base_dir: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The next release of the dump, its bytes decoded to the columns of ``read_dump_lines``."""
    return read_table(spark, base_dir, "dump_release_lines").select("file_name", "line_no", F.decode("content", encoding).alias("text"))


def read_record_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed of records (record_updates)."""
    return read_table(spark, base_dir, "record_updates")
