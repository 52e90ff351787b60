"""Remove passages of many words that occur more than once in a corpus.

Rabin-Karp hashes of all word windows are counted, and windows that repeat merge into the
longest stretches to remove. Windows that cannot repeat are left out of the count early, see
``repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.llm.arrays import covered, mixed, rolling_hashes, text_runs
from bibstats.llm.repeats import (
    Windows,
    join_places,
    make_spot,
    repeated_runs,
    run_variants,
    spot_start,
    spot_windows,
    spots_by_text,
    texts_with_variants,
    with_places,
    words_of,
)
from bibstats.llm.tables import staged

WINDOW_WORDS = 35
_PHRASE_WORDS = 6


def repeated_places(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Places (doc_id, spot) of all windows of ``size`` words that occur more than once."""
    windows = Windows(words_of, size, min(_PHRASE_WORDS, size))
    runs = repeated_runs(docs, windows)
    variants = run_variants(runs)
    copied = runs.join(variants.where("n_places > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "spot")

    def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for i, held in enumerate(batch.column(2).to_pylist()):
                _, data, offsets = next(text_runs(batch.column(1).slice(i, 1)))
                hashes = mixed(rolling_hashes(words_of(data, offsets)[0], size))
                spots, anchors, n_places = (np.array([r[k] for r in held], np.int64) for k in ("spot", "anchor", "n_places"))
                counts = spot_windows(spots)
                starts = np.repeat(spot_start(spots) - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                tag = int(spots[0]) >> 8 & 0xFFFFFF
                columns = [np.repeat(anchors, counts), hashes[starts].view(np.int64), np.repeat(n_places, counts), make_spot(starts, tag, 1)]
                owner = ids.take(pa.array(np.full(len(starts), i)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), owner], ["anchor", "hash", "n_places", "spot", "doc_id"])

    schema = "anchor bigint, hash bigint, n_places bigint, spot bigint, doc_id bigint"
    single = staged(texts_with_variants(docs, variants).mapInArrow(window_hashes, schema), "window-hashes")
    often = single.groupBy("anchor", "hash").agg(F.sum("n_places").alias("total")).where("total > 1").select("anchor", "hash")
    often = staged(often, "repeated-hashes")
    # the windows of runs with several places are in `copied` already
    return copied.union(single.where("n_places = 1").join(often, ["anchor", "hash"]).select("doc_id", "spot"))


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each row's doc_id, ``n_words``, ``n_removed`` and ``kept_text`` without its repeated windows.

    A word goes if any window of ``size`` words over it occurs elsewhere, in the same text or
    another; no copy is spared. Words are parted by ASCII spaces, and kept ones are joined by
    single spaces. Repeated rows are copies of each other. A null text has no words.
    """
    rows = join_places(with_places(docs), spots_by_text(repeated_places(docs, size)), "left")

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept_text:string>")
    def remove(texts: pa.Array, spots: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, held in zip(texts.cast(pa.binary()), spots):
            words = text.as_py().split()
            n_words.append(len(words))
            if held.is_valid:
                found = held.values.to_numpy()
                stay = ~covered(len(words), spot_start(found), spot_windows(found) - 1 + size)
                words = [w for w, s in zip(words, stay.tolist()) if s]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])

    return rows.select("doc_id", remove("text", "spots").alias("found")).select("doc_id", "found.*")


def window_dedup_report(docs: DataFrame) -> DataFrame:
    """Words, removed words and the hash of the kept text for each row of ``docs``."""
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
