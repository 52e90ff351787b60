"""Remove lines that several documents share, such as menus, notices and boilerplate.

Lines are normalised, hashed and counted over the documents that hold them. Only line
positions travel; each text is then put together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.llm.tables import staged

#: Shorter lines are left alone, as are lines found in fewer documents.
MIN_CHARS = 10
MIN_DOCS = 2
_SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_key(line: Column, min_chars: int) -> Column:
    """Hash of a line without outer spaces and in lower-case ASCII letters; null if it is too short."""
    line = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.length(line) == F.octet_length(line)
    lowered = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
    return F.when(F.length(line) >= min_chars, F.md5(lowered))


def shared_line_positions(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Positions of the lines to drop: (doc, dropped), ``doc`` being the id and the text's hash."""
    lines = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.transform(_lines("text"), lambda line: _line_key(line, min_chars)).alias("keys"),
    )
    shared = (
        lines.select("doc", F.explode(F.array_distinct("keys")).alias("key"))
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.count("*").alias("n_docs"), F.min("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    # read from a table, the side of the documents can be split where one line is in very many of them
    shared = staged(shared, "shared-lines")
    placed = lines.select("doc", F.posexplode("keys").alias("position", "key")).where("key IS NOT NULL")
    dropped = placed.join(shared, "key").where("doc != keeper")
    return dropped.groupBy("doc").agg(F.collect_list("position").alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line that at least ``min_docs`` documents hold stays only in the one with the smallest
    doc_id, at all its places there. A null or empty text is one empty line. Rows that agree in doc_id and
    text count as one document when it comes to keeping a line, so all of them keep it; rows
    that only share the id are separate documents, and a null id sorts first.
    """
    dropped = shared_line_positions(docs, min_chars, min_docs)
    dropped = dropped.select(F.col("doc.doc_id").alias("id"), F.col("doc.text_hash").alias("hash"), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    rows = rows.join(dropped, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash")), "left")
    rows = rows.select("row", _lines("row.text").alias("lines"), "dropped")
    places = F.transform("lines", lambda _, i: i)
    kept = F.when(F.col("dropped").isNull(), places).otherwise(F.array_except(places, "dropped"))
    rows = rows.select("row", "lines", "dropped", kept.alias("kept"))
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    )
    return rows.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        text.alias("kept_text"),
    )


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Lines, dropped lines and the hash of the remaining text for each row of ``docs``."""
    return drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with shared lines taken out of ``text``; all other columns unchanged."""
    cleaned = drop_shared_lines(docs)
    return cleaned.select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
