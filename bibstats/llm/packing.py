"""Pack documents into training sequences of a fixed length.

Best-fit decreasing with conflicts: no sequence holds two pieces of one source or of one
cluster of duplicates. Documents are dealt to shards by hash, and each shard packs its own
sequences, so shards keep their size while their number grows with the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a sequence, and documents and bytes of text that a shard packs together on average.
SEQUENCE_WORDS = 1024
SHARD_DOCS = 2000
SHARD_BYTES = 16 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


class Piece(NamedTuple):
    """A stretch of a text that fits into one sequence."""

    n_words: int
    doc: int
    number: int
    text: str


def text_pieces(doc: int, text: str, capacity: int) -> list[Piece]:
    """Cut a text after every ``capacity`` words; the pieces joined give the text again."""
    ends = [m.end() for m in _WORD.finditer(text)]
    cuts = [0, *ends[capacity - 1 : -1 : capacity], len(text)]
    counts = [capacity] * (len(cuts) - 2)
    return [
        Piece(n, doc, i, text[a:b]) for i, (n, a, b) in enumerate(zip([*counts, len(ends) - sum(counts)], cuts[:-1], cuts[1:]))
    ]


def best_fit(pieces: list[Piece], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """The bin of each piece and its place in it.

    ``sources`` and ``clusters`` number the source and the duplicate cluster of each document.
    Bins are ordered by the room they have left. The search starts at the tightest bin that
    holds a piece and goes on to the next until one has neither its source nor its cluster.
    """
    room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    sizes: list[int] = []
    placed = [(0, 0)] * len(pieces)
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k].n_words, k)):
        piece = pieces[k]
        source, cluster = 1 << sources[piece.doc], 1 << clusters[piece.doc]
        for at in range(bisect_left(room, (piece.n_words, -1)), len(room)):
            left, chosen = room[at]
            if not (held_sources[chosen] & source or held_clusters[chosen] & cluster):
                del room[at]
                break
        else:
            left, chosen = capacity, len(sizes)
            held_sources.append(0)
            held_clusters.append(0)
            sizes.append(0)
        placed[k] = (chosen, sizes[chosen])
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        sizes[chosen] += 1
        if left > piece.n_words:
            insort(room, (left - piece.n_words, chosen))
    return placed


def pack_documents(
    docs: DataFrame,
    cluster: Column | None = None,
    capacity: int = SEQUENCE_WORDS,
    shard_docs: int = SHARD_DOCS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Sequences of at most ``capacity`` words: a row for each piece of a document.

    Columns: ``sequence_id``, ``slot`` (the piece's place in the sequence), ``doc_id``,
    ``piece`` (its number in the document), ``n_words`` and ``text``. ``cluster`` names a
    document's group of duplicates, such as the ``group_id`` of ``near_dup.near_duplicate_groups``;
    by default equal texts form one. Null sources count as
    one source. A null or empty text is a piece without words. Every row of ``docs`` is
    packed, repeated ones too.
    """
    n_docs, n_bytes = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_shards = max(1, -(-n_docs // shard_docs), -(-n_bytes // shard_bytes))
    cluster = F.md5(F.coalesce("text", F.lit(""))) if cluster is None else cluster.cast("string")
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).alias("shard"),
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(cluster, F.lit("")).alias("cluster"),
    )

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "cluster", "text"], ignore_index=True)
        pieces = [p for i, t in enumerate(group["text"]) for p in text_pieces(i, t, capacity)]
        numbers = [pd.factorize(group[c])[0].tolist() for c in ("source", "cluster")]
        placed = best_fit(pieces, *numbers, capacity)
        ids = group["doc_id"].astype("Int64")
        return pd.DataFrame(
            {
                "sequence_id": [(int(key[0]) << 32) + b for b, _ in placed],
                "slot": [s for _, s in placed],
                "doc_id": ids.take([p.doc for p in pieces]).array,
                "piece": [p.number for p in pieces],
                "n_words": [p.n_words for p in pieces],
                "text": [p.text for p in pieces],
            }
        )

    schema = "sequence_id bigint, slot int, doc_id bigint, piece int, n_words int, text string"
    return rows.groupBy("shard").applyInPandas(pack, schema)
