"""Compare a Spark report with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

from bibstats.sources.tables import table_path

TABLES = ("publications", "dump_lines", "record_updates")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, base_dir: str, sql: str, digits: int = 6, show: int = 5) -> str | None:
    """None when the multisets of rows agree (floats rounded); else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:show]
    only_d = list((b - a).elements())[:show]
    return (
        f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )
