"""Align the tokens of two tokenizers over the same texts.

Two tokens are linked when they share bytes of the text. The links are the product of two
incidence matrices, tokens of one tokenizer by bytes and bytes by tokens of the other. Where
both tokenizers end a token, a group ends: the smallest stretches that both spell in whole tokens.

The documents are worked on in chunks. Each chunk keeps a list of its distinct id pairs, which is
much shorter than its links; corpus-wide counts are looked up by that list, so the join that brings
them back never handles single links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.llm import tokenizers
from bibstats.llm.incidence import Rows, borders, product_sizes, row_products, spans, transposed_spans
from bibstats.llm.tables import staged

CHUNK_BYTES = 2 << 20


def _ids_as_text(n_ids: int) -> dict[str, np.ndarray]:
    """Every id in decimal, followed by each of the separators."""
    return {mark: np.array([f"{i}{mark}" for i in range(n_ids)], dtype=object) for mark in ",|;"}


class Aligner:
    """Aligns lists of texts; loaded once per task."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.a = tokenizers.byte_level(byte_level_path)
        self.b = tokenizers.pieces(pieces_path)
        self._text_a, self._text_b = _ids_as_text(self.a.n_ids), _ids_as_text(self.b.n_ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and ids per text for both tokenizers; no ids for a text that the second one does not spell exactly."""
        texts = [f" {t}" if t else "" for t in texts]
        b, n_b, same = self.b.encode(texts)
        if not same.all():
            b, n_b = b[np.repeat(same, n_b)], np.where(same, n_b, 0)
            texts = [t if ok else "" for t, ok in zip(texts, same)]
        a, n_a = self.a.encode(texts)
        return a, n_a, b, n_b

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Per text the numbers of tokens, groups and links and the groups as text, and for each link its text and id pair."""
        a, n_a, b, n_b = self.encode(texts)
        bytes_a, bytes_b = borders(self.a.n_bytes[a]), borders(self.b.n_bytes[b])
        row, col, _ = row_products(spans(bytes_a), transposed_spans(bytes_b))
        owner = np.repeat(np.arange(len(texts)), n_a)
        # Every text ends a token of both, so groups never cross texts.
        ends = np.zeros(bytes_a[-1] + 1, dtype=bool)
        ends[bytes_a[1:]] = True
        ends = bytes_b[1:][ends[bytes_b[1:]]]
        group_a, group_b = np.searchsorted(ends, bytes_a[1:]), np.searchsorted(ends, bytes_b[1:])
        size_b = np.bincount(group_b, minlength=len(ends))
        shared = product_sizes(
            Rows(np.arange(len(a) + 1), group_a), Rows(borders(size_b), np.arange(len(b)))
        )
        first_a = borders(n_a)
        shared = borders(shared)[first_a]
        last_a = np.diff(group_a, append=len(ends)) > 0
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(owner[last_a], minlength=len(texts)),
            "n_links": np.bincount(owner[row], minlength=len(texts)),
            "n_group_links": np.diff(shared),
            "groups": self._groups(a, b, group_a, group_b, last_a, borders(n_a + n_b)),
            "link_text": owner[row],
            "link_pair": a[row].astype(np.int64) * self.b.n_ids + b[col],
        }

    def _groups(self, a, b, group_a, group_b, last_a, first) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_b = np.diff(group_b, append=len(last_a) + 1) > 0
        words = np.empty(len(a) + len(b), dtype=object)
        # A group's first ids come after all ids of earlier groups, its second ids after its first ones.
        words[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = np.where(last_a, self._text_a["|"][a], self._text_a[","][a])
        words[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = np.where(last_b, self._text_b[";"][b], self._text_b[","][b])
        return ["".join(words[i:j].tolist())[:-1] for i, j in zip(first[:-1], first[1:])]


def _chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about ``chunk_bytes``: (first row, texts)."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        begun = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begun + chunk_bytes, "right")))
        yield first, texts.slice(first, last - first).to_pylist()
        first = last


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_groups(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """doc_id and groups: the alignment of every text, written ``a1,a2|b1;a3|b2,b3``.

    The ids of the first tokenizer stand before the bar, those of the second behind it. Null and empty texts,
    and texts that a tokenizer changes, have no groups.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, pieces_path)
        for batch in batches:
            for first, texts in _chunks(batch.column(1)):
                groups = aligner.align(texts)["groups"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, "doc_id bigint, groups string")


_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


def aligned_chunks(docs: DataFrame, byte_level_path: str, pieces_path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Aligned documents by chunk, and for each chunk one row without counts that lists its id pairs.

    ``pairs`` and ``n`` of a document say which pairs of its chunk's list it links, and how often; in the row
    of the list itself they hold the pairs (first id times the size of the second vocabulary, plus second id) and
    their links in the chunk.
    """

    def lists(owner: np.ndarray, n_rows: int, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_rows + 1)), pa.int32()), pa.array(values, pa.int64()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, pieces_path)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in _chunks(batch.column(1), chunk_bytes):
                got = aligner.align(texts)
                n_texts = len(texts)
                pairs, place, n = np.unique(got["link_pair"], return_inverse=True, return_counts=True)
                used, uses = np.unique(got["link_text"] * max(1, len(pairs)) + place, return_counts=True)
                owner, used = np.divmod(used, max(1, len(pairs)))
                # The chunk's own list comes as one more row.
                owner = np.concatenate((owner, np.full(len(pairs), n_texts)))
                ids = pa.concat_arrays([batch.column(0).slice(first, n_texts), pa.nulls(1, pa.int64())])
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in got["groups"]]
                columns = {
                    "chunk": pa.array(np.full(n_texts + 1, chunk)),
                    "is_list": pa.array(np.arange(n_texts + 1) == n_texts),
                    "doc_id": ids,
                    **{c: pa.array(np.append(got[c], 0), pa.int64()) for c in _COUNTS},
                    "groups_sha256": pa.array([*digests, ""], pa.string()),
                    "pairs": lists(owner, n_texts + 1, np.concatenate((used, pairs))),
                    "n": lists(owner, n_texts + 1, np.concatenate((uses, n))),
                }
                yield pa.RecordBatch.from_pydict(columns)
                chunk += 1

    schema = "chunk bigint, is_list boolean, doc_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, f"{schema}, groups_sha256 string, pairs array<bigint>, n array<bigint>")


def _listed_pairs(chunks: DataFrame) -> DataFrame:
    """chunk, place, pair and n of every entry in the chunks' lists of pairs."""
    entries = chunks.where("is_list").select("chunk", F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "entry"))
    return entries.select("chunk", "place", F.col("entry.pairs").alias("pair"), F.col("entry.n").alias("n"))


def pair_counts(chunks: DataFrame, n_second_ids: int) -> DataFrame:
    """pair, first_id, second_id, n_links and is_best: how often two ids are linked in all documents.

    ``is_best`` marks the pairs with the most links of their second id, ties included.
    """
    pairs = _listed_pairs(chunks).groupBy("pair").agg(F.sum("n").alias("n_links"))
    pairs = staged(pairs, "token-pairs").withColumn("first_id", F.floor(F.col("pair") / n_second_ids)).withColumn("second_id", F.col("pair") % n_second_ids)
    best = pairs.groupBy("second_id").agg(F.max("n_links").alias("most"))
    return pairs.join(best, "second_id").select("pair", "first_id", "second_id", "n_links", (F.col("n_links") == F.col("most")).alias("is_best"))


def _look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links; both tables belong to one chunk."""
    place = counts.column("place").to_numpy()
    total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    total[place], best[place] = counts.column("n_links").to_numpy(), counts.column("is_best").to_numpy()
    pairs, n = docs.column("pairs").combine_chunks(), docs.column("n").combine_chunks()
    used, uses = pairs.flatten().to_numpy(), n.flatten().to_numpy()
    first = borders(pairs.value_lengths().to_numpy())
    out = docs.drop_columns(["chunk", "pairs", "n"])
    for name, values in (("n_best", best[used] * uses), ("count_sum", total[used] * uses)):
        out = out.append_column(name, pa.array(np.diff(borders(values)[first]), pa.int64()))
    return out


def alignment_report(docs: DataFrame, byte_level_path: str, pieces_path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, n_group_links.

    ``n_best`` counts the links whose id pair is the commonest of its second id in all documents, and
    ``count_sum`` adds up the corpus-wide counts of all links. ``n_group_links`` counts the pairs of tokens that
    share a group. Null and empty texts, and texts that a tokenizer changes, have no tokens and zeros.
    Repeated rows and null ids count as documents of their own; other columns are ignored.
    """
    chunks = staged(aligned_chunks(docs, byte_level_path, pieces_path, chunk_bytes), "aligned")
    counts = pair_counts(chunks, tokenizers.pieces(pieces_path).n_ids)
    looked_up = _listed_pairs(chunks).join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "n_links", "is_best")
    aligned = chunks.where("not is_list").drop("is_list")
    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", groups_sha256 string, n_best bigint, count_sum bigint"
    report = aligned.groupBy("chunk").cogroup(looked_up.groupBy("of_chunk")).applyInArrow(_look_up, schema)
    return report.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
