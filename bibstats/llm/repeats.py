"""Find repeated stretches of texts without sending every window of every text around.

Each window of a text is represented by its smallest short phrase, its anchor. Equal windows
have equal anchors, so a window whose anchor occurs once in the corpus cannot repeat.
Neighbouring windows mostly share their anchor and travel as one run. Runs with equal
content need no further look; only runs that share an anchor but differ are compared window
by window.

A run's place is its document and a ``spot``, one number made of the place of its first
window in the text, a tag of the text and the number of windows. Spots of a text sort by place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.llm.arrays import SPACES, mixed, rolling_hashes, span_hashes, spans, text_runs, window_starts
from bibstats.llm.tables import staged

_HIGH = np.uint64(0xFFFFFFFF00000000)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between spaces and the number of words of each text."""
    starts, ends, owner = spans(~SPACES[data], offsets)
    return span_hashes(data, starts, ends), np.bincount(owner, minlength=len(offsets) - 1)


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes themselves and their number in each text."""
    return data, np.diff(offsets)


class Windows(NamedTuple):
    """What repeats: windows of ``size`` units, each represented by a phrase of ``phrase`` units; at most 255 fit."""

    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    size: int
    phrase: int


class Runs(NamedTuple):
    """Runs of neighbouring windows with one anchor, as arrays; starts count from the first unit of all texts."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_runs(values: np.ndarray, counts: np.ndarray, size: int, phrase: int) -> Runs:
    """Runs over all windows of ``size`` units that lie in one text.

    ``values`` are the units of all texts and ``counts`` their number in each. The anchor is
    the first phrase of a window with the smallest hash; ``content`` is the hash of all units
    that the run's windows cover.
    """
    at = window_starts(counts, size)
    if not len(at):
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)))
    phrases = rolling_hashes(values, phrase)
    least, reach, width = phrases & _HIGH | np.arange(len(phrases), dtype=np.uint64), 1, size - phrase + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least[at] & ~_HIGH).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    n_windows = np.diff(np.concatenate((first, [len(at)])))
    start = at[first]
    return Runs(start, n_windows, mixed(phrases[anchors[first]]), span_hashes(values, start, start + n_windows - 1 + size))


def with_places(docs: DataFrame) -> DataFrame:
    """Id, tag and text of each row; the tag tells rows apart that share an id but not their text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFF)).alias("tag"), text.alias("text"))


def spot_tag(spot: Column | str) -> Column:
    """The tag of the text that a spot lies in."""
    return F.shiftright(spot, 8).bitwiseAND(F.lit(0xFFFFFF))


def spot_start(spot: np.ndarray) -> np.ndarray:
    return spot >> 32


def spot_windows(spot: np.ndarray) -> np.ndarray:
    return spot & 0xFF


def make_spot(start: np.ndarray, tag: np.ndarray | int, n_windows: np.ndarray | int) -> np.ndarray:
    return start << 32 | tag << 8 | n_windows


def repeated_runs(docs: DataFrame, windows: Windows) -> DataFrame:
    """All runs whose anchor occurs elsewhere too: (anchor, content, doc_id, spot)."""

    def anchors_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            yield batch.select(["anchor"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0), batch.column(1).to_numpy()
            for row, data, offsets in text_runs(batch.column(2)):
                values, counts = windows.units(data, offsets)
                found = window_runs(values, counts, windows.size, windows.phrase)
                ends = np.cumsum(counts)
                owner = np.searchsorted(ends, found.start, "right")
                spot = make_spot(found.start - (ends - counts)[owner], tags[row + owner], found.n_windows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64)), ids.take(pa.array(row + owner)), pa.array(spot)],
                    ["anchor", "content", "doc_id", "spot"],
                )

    found = with_places(docs).mapInArrow(runs, "anchor bigint, content bigint, doc_id bigint, spot bigint")
    anchors = with_places(docs).mapInArrow(anchors_only, "anchor bigint").groupBy("anchor").count().where("count > 1").select("anchor")
    return staged(found.join(staged(anchors, "repeated-anchors"), "anchor"), "repeated-runs")


def run_variants(runs: DataFrame) -> DataFrame:
    """Distinct runs: (anchor, content, n_places, first, n_variants).

    ``first`` is the first place (doc_id, spot) of such a run, and ``n_variants`` the number
    of distinct runs with its anchor.
    """
    distinct = runs.groupBy("anchor", "content").agg(F.count("*").alias("n_places"), F.min(F.struct("doc_id", "spot")).alias("first"))
    distinct = staged(distinct, "distinct-runs")
    variants = staged(distinct.groupBy("anchor").agg(F.count("*").alias("n_variants")).where("n_variants > 1"), "run-variants")
    distinct = distinct.join(variants, "anchor", "left")
    return staged(distinct.withColumn("n_variants", F.coalesce("n_variants", F.lit(1))), "distinct-runs")


def texts_with_variants(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Texts that hold the first place of a run with variants: (doc_id, text, runs).

    Rows that agree in doc_id and text come once each, with the same runs.
    """
    wanted = (
        variants.where("n_variants > 1")
        .select("first.doc_id", spot_tag("first.spot").alias("tag"), F.struct("anchor", "first.spot", "n_places", "n_variants").alias("run"))
        .groupBy("doc_id", "tag")
        .agg(F.collect_list("run").alias("runs"))
    )
    return join_places(with_places(docs), wanted, "inner").select("doc_id", "text", "runs")


def join_places(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on doc_id and tag, where null ids are equal; keeps the columns of ``rows``."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "tag": "found_tag"})
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("tag") == F.col("found_tag")), how)
    return rows.drop("found_id", "found_tag")


def spots_by_text(places: DataFrame) -> DataFrame:
    """Collect the places (doc_id, spot) of each text: (doc_id, tag, spots)."""
    return places.groupBy("doc_id", spot_tag("spot").alias("tag")).agg(F.collect_list("spot").alias("spots"))
