"""Reading a bibliography XML dump stored as a table of text lines.

The dump arrives as ``dump_lines(file_name, line_no, text)``; :mod:`bibstats.sources.framing`
cuts its records where the lines lie.

Records are then parsed with ``from_xml`` after the named Latin-1 entities of
the bibliography DTD are rewritten as numeric references. Records that are not
well-formed, use unknown entities, lack a key or are cut off are set aside with
a reason instead of failing the job.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibstats.functions.kinds import PUBLICATION_KINDS
from bibstats.sources.framing import STRETCH_LINES, cut_records


def latin1_entities() -> dict[str, int]:
    """Named entities the bibliography DTD declares beyond XML's five.

    They are the HTML 4 names of the Latin-1 signs (R) U+00AE and (micro) U+00B5
    and of the letters U+00C0 to U+00FF except the division sign U+00F7.
    """
    wanted = {0xAE, 0xB5} | (set(range(0xC0, 0x100)) - {0xF7})
    return {name: cp for name, cp in html.entities.name2codepoint.items() if cp in wanted}


def resolve_named_entities(xml: Column) -> Column:
    """Rewrite the DTD's named entities as numeric references, which XML parsers resolve.

    ``&amp;ouml;`` is left alone (it is an escaped ampersand followed by text).
    """
    out = xml
    for name, cp in sorted(latin1_entities().items()):
        out = F.replace(out, F.lit(f"&{name};"), F.lit(f"&#{cp};"))
    return F.when(xml.rlike("&[A-Za-z]"), out).otherwise(xml)


def frame_dump_records(lines: DataFrame, max_lines: int = STRETCH_LINES) -> DataFrame:
    """file_name, ordinal, line_no, pub_type, xml of every complete publication record."""
    records = cut_records(lines, max_lines).where(F.col("complete") & F.col("pub_type").isin(*PUBLICATION_KINDS))
    return records.select("file_name", "ordinal", "line_no", "pub_type", "xml")


def dump_kind_counts(lines: DataFrame, max_lines: int = STRETCH_LINES) -> DataFrame:
    """file_name, kind, n_records and n_complete per file and record kind (all ten kinds)."""
    return (
        cut_records(lines, max_lines, with_text=())
        .groupBy("file_name", F.col("pub_type").alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("complete"), 1)).alias("n_complete"),
        )
    )


_FIELDS = ("author", "editor", "year", "month", "journal", "booktitle")
_RECORD_SCHEMA = T.StructType(
    [T.StructField("_key", T.StringType())]
    + [T.StructField("title", T.ArrayType(T.StringType()))]
    + [T.StructField(f, T.ArrayType(T.StringType())) for f in _FIELDS]
    + [T.StructField("_corrupt_record", T.StringType())]
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse framed records; adds ``reason`` (NULL when accepted) and the typed fields.

    ``reason`` is 'truncated' for a record cut off at the end of its file,
    'malformed' when it is not well-formed XML or uses an unknown entity, and
    'missing_key' when it has no key attribute.
    """
    parsed = records.withColumn(
        "r",
        F.when(
            F.col("complete"),
            F.from_xml(resolve_named_entities(F.col("xml")), _RECORD_SCHEMA, _XML_OPTIONS),
        ),
    )
    reason = (
        F.when(~F.col("complete"), F.lit("truncated"))
        .when(F.col("r._corrupt_record").isNotNull() | F.col("r").isNull(), F.lit("malformed"))
        .when(F.col("r._key").isNull(), F.lit("missing_key"))
    )
    empty = F.array().cast("array<string>")
    return parsed.select(
        "*",
        reason.alias("reason"),
        F.col("r._key").alias("pub_key"),
        F.get(F.col("r.title"), 0).alias("title"),
        F.coalesce("r.author", empty).alias("authors"),
        F.coalesce("r.editor", empty).alias("editors"),
        F.coalesce("r.year", empty).alias("years"),
        F.coalesce("r.month", empty).alias("months"),
        F.coalesce("r.journal", empty).alias("journals"),
        F.coalesce("r.booktitle", empty).alias("booktitles"),
    ).drop("r")


PUBLICATION_COLUMNS = (
    "pub_key",
    "pub_type",
    "title",
    "authors",
    "editors",
    "years",
    "months",
    "journals",
    "booktitles",
)
QUARANTINE_COLUMNS = ("file_name", "ordinal", "line_no", "pub_type", "reason", "xml")


def parse_dump(lines: DataFrame, max_lines: int = STRETCH_LINES) -> DataFrame:
    """Every publication record of the dump, parsed, with ``reason`` set on rejects.

    Callers split it with :func:`accepted` and :func:`rejected`; persist or
    stage it first when both are needed, so the dump is parsed once.
    """
    return parse_records(cut_records(lines, max_lines).where(F.col("pub_type").isin(*PUBLICATION_KINDS)))


def accepted(parsed: DataFrame) -> DataFrame:
    """The publications table of a parsed dump."""
    return parsed.where(F.col("reason").isNull()).select(*PUBLICATION_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine of a parsed dump: file_name, ordinal, line_no, pub_type, reason, xml."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_dump_publications(lines: DataFrame, max_lines: int = STRETCH_LINES) -> DataFrame:
    """Typed publications of the dump's accepted records."""
    return accepted(parse_dump(lines, max_lines))


def quarantine_bad_records(lines: DataFrame, max_lines: int = STRETCH_LINES) -> DataFrame:
    """Rejected publication records with their reason."""
    return rejected(parse_dump(lines, max_lines))
