"""Cutting the records out of a dump's text lines, in the tasks that read the lines.

A file's document is its lines in ``line_no`` order joined by ``\\n``. Records may span many
lines or share one, and whether a tag opens a record depends on all the text before it. Only
records that cross the border of two tasks' text are moved between machines:

1. **Cut.** Each task takes stretches of consecutive lines as they lie in the table. It cannot
   know yet whether a stretch begins inside a record, so it cuts the records that follow if it
   begins outside one, and notes for every other state where the scan joins these. In a sound
   file that is right after the first end tag, so hardly anything is cut twice.
2. **Follow.** One small row for each stretch says in which state the scan leaves it for every
   state in which it may be entered. Reading these rows in file order gives the true states,
   the number of each record and the bounds of the records that cross a border.
3. **Text of crossing records.** Their lines are looked up in the line table and joined.

The result does not depend on how lines are split or ordered in the table. A table whose
lines do not lie in file order makes short stretches and is slow; see :func:`in_file_order`.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions.kinds import PUBLICATION_KINDS, RECORD_KINDS
from bibstats.session import run_folder

# The scan below runs in Python workers; shipping it by value means executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A stretch ends after this many lines or characters, which bounds a task's memory: while a
# stretch is cut, Python holds its text several times over.
STRETCH_LINES = 1 << 20
STRETCH_CHARS = 1 << 21

# Stretches whose paths are held in Python at a time, about 30 kB each.
FOLLOWED_ROWS = 256

_KINDS = "|".join(RECORD_KINDS)
# Whole names only; a tag's name may be the last thing on its line. White space is ASCII.
_TAG = re.compile(rf"</({_KINDS})\s*>|<({_KINDS})(?=[\s/>]|\Z)", re.ASCII)
_BEGUN_END_TAG = re.compile(rf"</({_KINDS})\s*\Z", re.ASCII)
_REST_OF_END_TAG = re.compile(r"\s*(>|\Z)", re.ASCII)

# Scan states: 0 is outside any record, k is inside a record of the k-th kind, and
# k + _N_KINDS is inside one whose end tag has begun but still lacks its ">".
_N_KINDS = len(RECORD_KINDS)
_KIND_NUMBER = {kind: i for i, kind in enumerate(RECORD_KINDS, 1)}

_CUT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "stretch": pa.int64(),
        "entry": pa.int32(),
        "place": pa.int64(),
        "pub_type": pa.string(),
        "line_no": pa.int64(),
        "xml": pa.string(),
        "last_line": pa.int64(),
        "paths": pa.list_(
            pa.struct(
                {
                    "leaves": pa.int32(),
                    "n_opened": pa.int64(),
                    "joins": pa.int64(),
                    "shift": pa.int64(),
                    "end": pa.list_(pa.int64()),
                    "start": pa.list_(pa.int64()),
                }
            )
        ),
    }
)
_CUT_DDL = (
    "file_name string, stretch bigint, entry int, place bigint, pub_type string, line_no bigint, xml string, last_line bigint, "
    "paths array<struct<leaves: int, n_opened: bigint, joins: bigint, shift: bigint, end: array<bigint>, start: array<bigint>>>"
)
_FOLLOWED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "stretch": pa.int64(),
        "entered": pa.int32(),
        "joins": pa.int64(),
        "base": pa.int64(),
        "pub_type": pa.string(),
        "ordinal": pa.int64(),
        "line_no": pa.int64(),
        "off": pa.int64(),
        "end_line": pa.int64(),
        "end_off": pa.int64(),
    }
)
_FOLLOWED_DDL = (
    "file_name string, stretch bigint, entered int, joins bigint, base bigint, "
    "pub_type string, ordinal bigint, line_no bigint, off bigint, end_line bigint, end_off bigint"
)


class _Tags:
    """The record tags of a stretch of text, by position."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] = []
        self.kinds: list[int] = []
        self.ends: dict[int, tuple[list[int], list[int]]] = {k: ([], []) for k in _KIND_NUMBER.values()}
        for tag in _TAG.finditer(text):
            if tag[1]:
                begins, ends = self.ends[_KIND_NUMBER[tag[1]]]
                begins.append(tag.start())
                ends.append(tag.end())
            else:
                self.starts.append(tag.start())
                self.kinds.append(_KIND_NUMBER[tag[2]])
        begun = _BEGUN_END_TAG.match(text, max(text.rfind("<"), 0))
        self.begun = _KIND_NUMBER[begun[1]] if begun else 0

    def inside(self, kind: int) -> int:
        """The state at the end of the text within a record of ``kind``."""
        return kind + _N_KINDS if kind == self.begun else kind

    def end_of(self, kind: int, position: int) -> int | None:
        """Where the first end tag of ``kind`` from ``position`` on ends."""
        begins, ends = self.ends[kind]
        i = bisect_left(begins, position)
        return ends[i] if i < len(ends) else None

    def records_from(self, position: int) -> Iterator[tuple[int, int, int | None]]:
        """Start, kind and end of the records from a ``position`` outside any; the last may lack its end."""
        while (i := bisect_left(self.starts, position)) < len(self.starts):
            end = self.end_of(self.kinds[i], self.starts[i])
            yield self.starts[i], self.kinds[i], end
            if end is None:
                return
            position = end

    def first_outside(self, state: int) -> tuple[int | None, int]:
        """Where a scan that enters in ``state`` is first outside a record, else its state at the end."""
        if state == 0:
            return 0, 0
        kind = (state - 1) % _N_KINDS + 1
        rest = _REST_OF_END_TAG.match(self.text) if state > _N_KINDS else None
        if rest:
            return (rest.end(), 0) if rest[1] else (None, state)
        return self.end_of(kind, 0), self.inside(kind)


def _stretches(batches: Iterable[pa.RecordBatch], max_lines: int) -> Iterator[tuple[str, int, list[str]]]:
    """File name, first line number and texts of stretches of consecutive lines."""
    name, first, texts, size = None, 0, [], 0
    for batch in batches:
        for file_name, line_no, text in zip(*(column.to_pylist() for column in batch.columns)):
            follows = file_name == name and line_no == first + len(texts)
            if texts and not (follows and len(texts) < max_lines and size < STRETCH_CHARS):
                yield name, first, texts
                texts, size = [], 0
            if not texts:
                name, first = file_name, line_no
            texts.append(text)
            size += len(text)
    if texts:
        yield name, first, texts


def _cut_stretch(name: str, first: int, texts: list[str], with_text: tuple[str, ...]) -> list[dict]:
    """The records of a stretch and one row with its path for each entry state."""
    text = "\n".join(texts)
    line_starts = [0, *accumulate(len(t) + 1 for t in texts[:-1])]
    tags = _Tags(text)

    def spot(position: int, before: int = 0) -> list[int]:
        line = bisect_right(line_starts, position - before) - 1
        return [first + line, position - line_starts[line]]

    def row(entry: int | None, place: int, record: tuple[int, int, int]) -> dict:
        start, kind, end = record
        pub_type = RECORD_KINDS[kind - 1]
        xml = text[start:end] if pub_type in with_text else None
        return {"file_name": name, "stretch": first, "entry": entry, "place": place, "pub_type": pub_type, "line_no": spot(start)[0], "xml": xml}

    main = list(tags.records_from(0))
    places = {start: place for place, (start, _, _) in enumerate(main)}
    rows = [row(None, place, record) for place, record in enumerate(main) if record[2] is not None]
    paths = []
    for state in range(2 * _N_KINDS + 1):
        outside, leaves = tags.first_outside(state)
        own, joins = [], len(main)
        for record in tags.records_from(outside) if outside is not None else ():
            if record[0] in places:
                joins = places[record[0]]
                break
            own.append(record)
        last = (own + main[joins:])[-1:]
        shift = len(own) - joins
        path = {"n_opened": len(main) + shift, "joins": joins, "shift": shift, "end": None, "start": None}
        if outside is not None:
            leaves = tags.inside(last[0][1]) if last and last[0][2] is None else 0
            path["end"] = spot(outside, before=1) if state else None
            path["start"] = spot(last[0][0]) if leaves else None
        paths.append({**path, "leaves": leaves})
        rows += [row(state, i - shift, record) for i, record in enumerate(own) if record[2] is not None]
    return [*rows, {"file_name": name, "stretch": first, "last_line": first + len(texts) - 1, "paths": paths}]


def _cut(max_lines: int, with_text: tuple[str, ...]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches, max_lines):
            yield pa.RecordBatch.from_pylist(_cut_stretch(*stretch, with_text), schema=_CUT_SCHEMA)

    return cut


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true entry state and first record number of each stretch, read in file order.

    A row also has the bounds of the record that began earlier and ends in its stretch. A record
    that its file cuts off has a row without stretch, whose ``end_off`` is NULL.
    """
    name, state, n_opened, begun, last_line = None, 0, 0, None, None
    for batch in (batch.slice(i, FOLLOWED_ROWS) for batch in batches for i in range(0, batch.num_rows, FOLLOWED_ROWS)):
        rows = []
        for stretch in batch.to_pylist():
            if stretch["file_name"] != name:
                if begun:
                    rows.append({**begun, "end_line": last_line})
                name, state, n_opened, begun = stretch["file_name"], 0, 0, None
            path = stretch["paths"][state]
            row = {"file_name": name, "stretch": stretch["stretch"], "entered": state, "joins": path["joins"]}
            row["base"] = n_opened + path["shift"] + 1
            if path["end"]:
                row |= begun | dict(zip(("end_line", "end_off"), path["end"]))
                begun = None
            rows.append(row)
            state, last_line = path["leaves"], stretch["last_line"]
            n_opened += path["n_opened"]
            if path["start"]:
                line_no, off = path["start"]
                kind = RECORD_KINDS[(state - 1) % _N_KINDS]
                begun = {"file_name": name, "pub_type": kind, "ordinal": n_opened, "line_no": line_no, "off": off}
        yield pa.RecordBatch.from_pylist(rows, schema=_FOLLOWED_SCHEMA)
    if begun:
        yield pa.RecordBatch.from_pylist([{**begun, "end_line": last_line}], schema=_FOLLOWED_SCHEMA)


def _staged(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once and read back, so that Spark knows their true size when it plans joins."""
    folder = run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _text_of(crossing: DataFrame, lines: DataFrame) -> DataFrame:
    """file_name, ordinal and ``xml`` of records given by their bounds, looked up line by line."""
    spans = _staged(crossing.withColumn("ln", F.explode(F.sequence("line_no", "end_line"))), "record-lines")
    text = F.when(F.col("ln") == F.col("end_line"), F.left("text", F.coalesce("end_off", F.length("text")))).otherwise(F.col("text"))
    text = F.when(F.col("ln") == F.col("line_no"), F.substring(text, F.col("off") + 1, F.length("text"))).otherwise(text)
    pieces = spans.join(lines.withColumnRenamed("line_no", "ln"), ["file_name", "ln"]).select("file_name", "ordinal", F.struct("ln", text.alias("text")).alias("piece"))
    in_order = F.array_sort(F.collect_list("piece"))
    return pieces.groupBy("file_name", "ordinal").agg(F.array_join(in_order["text"], "\n").alias("xml"))


def in_file_order(lines: DataFrame) -> DataFrame:
    """``lines`` sorted for :func:`cut_records`; for tables that do not hold them in file order."""
    return lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")


def cut_records(lines: DataFrame, max_lines: int = STRETCH_LINES, with_text: tuple[str, ...] = PUBLICATION_KINDS) -> DataFrame:
    """One row per top-level record of any of the ten kinds, complete or cut off by the end of its file.

    Columns: file_name, ordinal (1-based per file, document order), pub_type, line_no of the
    start tag, complete, and ``xml``, the record's exact source text, which is NULL for kinds
    not in ``with_text``. A cut-off record runs to the end of its file. NULL texts are empty lines.
    """
    lines = lines.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), F.coalesce("text", F.lit("")).alias("text"))
    cut = _staged(lines.mapInArrow(_cut(max_lines, tuple(with_text)), _CUT_DDL), "cut-records")
    stretches = cut.where("paths IS NOT NULL").select("file_name", "stretch", "last_line", "paths")
    in_order = stretches.repartition("file_name").sortWithinPartitions("file_name", "stretch")
    followed = _staged(in_order.mapInArrow(_follow, _FOLLOWED_DDL), "stretches")

    inner = cut.where("paths IS NULL").join(followed.select("file_name", "stretch", "entered", "joins", "base"), ["file_name", "stretch"])
    inner = inner.where("entry = entered OR (entry IS NULL AND place >= joins)").select(
        "file_name", (F.col("base") + F.col("place")).alias("ordinal"), "pub_type", "line_no", F.lit(True).alias("complete"), "xml"
    )
    crossing = followed.where("ordinal IS NOT NULL").select("file_name", "ordinal", "pub_type", "line_no", "off", "end_line", "end_off")
    if with_text:
        text = _text_of(crossing.where(F.col("pub_type").isin(*with_text)), lines)
        crossing = crossing.join(text, ["file_name", "ordinal"], "left")
    else:
        crossing = crossing.withColumn("xml", F.lit(None).cast("string"))
    crossing = crossing.withColumn("complete", F.col("end_off").isNotNull())
    return inner.unionByName(crossing.select(*inner.columns))
