"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibstats.session import run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table under the checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and Spark knows their
    size when it picks a join.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_totals(df: DataFrame, order: list[Column], label: str, drop: tuple[str, ...] = (), **values: Column) -> DataFrame:
    """``df`` with a column for each of ``values``: its sum over all rows that sort before a row.

    Rows are sorted across all tasks and summed within each sorted part, so no task sees a
    whole group however many rows agree in the first sort columns. Only the sums of the parts,
    one row each, are put in line by a single task. ``drop`` names columns that are only needed for sorting.
    """
    kept = [c for c in df.columns if c not in drop]
    place = F.monotonically_increasing_id().alias("_place")
    summed = [v.cast("bigint").alias(f"_{name}") for name, v in values.items()]
    parts = staged(df.orderBy(*order).select(*kept, place, *summed), label).withColumn("_part", F.shiftright("_place", 33))
    in_line = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("_part").agg(*[F.sum(f"_{name}").alias(name) for name in values])
    sums = sums.select("_part", *[F.coalesce(F.sum(name).over(in_line), F.lit(0)).alias(f"_earlier_{name}") for name in values])
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    rows = parts.select(*kept, "_part", *[F.coalesce(F.sum(f"_{name}").over(within), F.lit(0)).alias(f"_within_{name}") for name in values])
    return rows.join(sums, "_part").select(*kept, *[(F.col(f"_earlier_{name}") + F.col(f"_within_{name}")).alias(name) for name in values])
