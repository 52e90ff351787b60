"""Remove strings of many bytes that occurred earlier in a corpus.

Stretches of text that may hold a repeated string are dealt to shards, so that equal strings
meet. Each shard sorts its suffixes by induced sorting; neighbours in that order with a long
enough common prefix are equal strings, of which the earliest stays. Stretches that are equal
as a whole are reduced to the first of them before, see ``repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.llm.arrays import covered, mixed, rolling_hashes, spans, window_starts
from bibstats.llm.repeats import (
    Windows,
    bytes_of,
    join_places,
    make_spot,
    repeated_runs,
    run_variants,
    spot_start,
    spot_windows,
    spots_by_text,
    texts_with_variants,
    with_places,
)
from bibstats.llm.suffix_array import permuted_common_prefixes, suffix_array
from bibstats.llm.tables import staged

STRING_BYTES = 100
#: Bytes that a shard sorts, about.
SHARD_BYTES = 1 << 20
#: Stretches around one anchor that fit into a shard. More are compared by window hashes, which Spark can spread.
SHARD_VARIANTS = SHARD_BYTES // STRING_BYTES
_PHRASE_BYTES = 24


def repeats_in_shard(stretches: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``size`` bytes that occurred before, in this or an earlier stretch.

    Returned as runs of neighbouring string starts: (stretch, first start in it, number).
    """
    # 0xFF parts the stretches, as it is no part of UTF-8 text
    data = np.frombuffer(b"\xff".join([*stretches, b""]), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(x) + 1 for x in stretches])))
    order = suffix_array(data)
    groups = np.flatnonzero(permuted_common_prefixes(data, order, size)[order] < size)
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.concatenate((groups, [len(order)]))))
    later = np.zeros(len(data), bool)
    later[order[order != first]] = True
    # strings that run over the end of their stretch are none
    whole = np.zeros(len(data), bool)
    whole[window_starts(np.diff(offsets), size + 1)] = True
    later &= whole
    starts, ends, stretch = spans(later, offsets)
    return stretch, starts - offsets[stretch], ends - starts


def repeated_places(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Places (doc_id, spot) of all strings of ``size`` bytes that occurred before."""
    runs = repeated_runs(docs, Windows(bytes_of, size, min(_PHRASE_BYTES, size)))
    variants = run_variants(runs)
    place = F.struct("doc_id", "spot")
    firsts = variants.where("n_places > 1").select("anchor", "content", "first")
    copied = runs.join(firsts, ["anchor", "content"]).where(place != F.col("first")).select("doc_id", "spot")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, held in enumerate(batch.column(2).to_pylist()):
                text = batch.column(1)[i].as_py().encode()
                starts = [r["spot"] >> 32 for r in held]
                stretches = [text[s : s + (r["spot"] & 0xFF) - 1 + size] for s, r in zip(starts, held)]
                columns = [pa.array([r[k] for r in held], pa.int64()) for k in ("anchor", "n_variants", "spot")]
                owner = batch.column(0).take(pa.array([i] * len(held), pa.int64()))
                yield pa.RecordBatch.from_arrays([*columns, owner, pa.array(stretches, pa.binary())], ["anchor", "n_variants", "spot", "doc_id", "stretch"])

    schema = "anchor bigint, n_variants bigint, spot bigint, doc_id bigint, stretch binary"
    stretches = staged(texts_with_variants(docs, variants).mapInArrow(cut, schema), "stretches")
    total = stretches.agg(F.sum(F.length("stretch"))).first()[0] or 0
    n_shards = total // SHARD_BYTES + 1

    def sort_shard(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc_id", "spot"]).sort_values(["doc_id", "spot"], na_position="first")
        spots = group["spot"].to_numpy()
        stretch, start, n = repeats_in_shard(group["stretch"].tolist(), size)
        found = make_spot(spot_start(spots)[stretch] + start, spots[stretch] >> 8 & 0xFFFFFF, n)
        return pd.DataFrame({"doc_id": group["doc_id"].array.take(stretch), "spot": found})

    shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    few = stretches.where(F.col("n_variants") <= SHARD_VARIANTS).select("doc_id", "spot", "stretch", shard.alias("shard"))
    return copied.union(few.groupBy("shard").applyInPandas(sort_shard, "doc_id bigint, spot bigint")).union(
        repeats_by_hash(stretches.where(F.col("n_variants") > SHARD_VARIANTS), size)
    )


def repeats_by_hash(stretches: DataFrame, size: int) -> DataFrame:
    """Like the shards, but for anchors with any number of stretches: a row for each string, by its hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (anchor, spot, stretch) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)))):
                found = mixed(rolling_hashes(np.frombuffer(stretch, np.uint8), size)).view(np.int64)
                spots = make_spot((spot >> 32) + np.arange(len(found)), spot >> 8 & 0xFFFFFF, 1)
                owner = batch.column(2).take(pa.array(np.full(len(found), i)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), anchor)), pa.array(found), owner, pa.array(spots)], ["anchor", "hash", "doc_id", "spot"])

    rows = stretches.select("anchor", "spot", "doc_id", "stretch").mapInArrow(hashes, "anchor bigint, hash bigint, doc_id bigint, spot bigint")
    place = F.struct("doc_id", "spot")
    firsts = rows.groupBy("anchor", "hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    firsts = staged(firsts.drop("last"), "first-strings")
    return rows.join(firsts, ["anchor", "hash"]).where(place != F.col("first")).select("doc_id", "spot")


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Each row's doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text goes if a string of ``size`` bytes over it also starts earlier:
    in a document with a smaller id, or before in the same one. ``n_spans`` counts the gaps.
    Rows that agree in doc_id and text are one document. Of different texts with one id, the
    string that starts nearer to its text's start is the earlier. A null id comes first, and
    a null text has no bytes. A gap may cut a character, so the result is binary.
    """
    rows = join_places(with_places(docs), spots_by_text(repeated_places(docs, size)), "left")

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def remove(texts: pa.Array, spots: pa.Array) -> pa.Array:
        counts, kept = [], []
        for text, held in zip(texts.cast(pa.binary()), spots):
            text = text.as_py()
            n, n_spans = len(text), 0
            if held.is_valid:
                found = held.values.to_numpy()
                gone = covered(n, spot_start(found), spot_windows(found) - 1 + size)
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            counts.append((n, n - len(text), n_spans))
            kept.append(text)
        columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, 3).T]
        return pa.StructArray.from_arrays([*columns, pa.array(kept, pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("doc_id", remove("text", "spots").alias("found")).select("doc_id", "found.*")


def suffix_dedup_report(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes, gaps and the hash of what is kept for each row of ``docs``."""
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
