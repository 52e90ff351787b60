"""Find benchmark items that leaked into documents, also with some of their words edited.

An item within ``k`` word edits of a stretch of text shares at least one of its ``k + 1``
pieces with it exactly. Piece hits are looked up by hash over all windows of a document, and
the text around a hit is verified with a bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bibstats.llm.arrays import plain_words, span_hashes, text_runs, window_starts
from bibstats.llm.edit_distance import best_stretch

#: Edited words allowed, as a share of an item's words.
ERROR_SHARE = 0.2
#: Benchmark texts that travel to the executors at once, in bytes; more are searched in further passes.
BLOCK_BYTES = 8 << 20
#: What an item takes beside its text, so that many short ones are bounded too.
ITEM_BYTES = 256
_FLAG_BITS = 22


class Leak(NamedTuple):
    """A stretch of a text that is an item up to some edits; positions count words from 0."""

    row: int
    item: int
    n_edits: int
    first_word: int
    n_words: int


class LeakFinder:
    """Search structure for one block of benchmark texts."""

    def __init__(self, items: list[str], error_share: float = ERROR_SHARE) -> None:
        self.items: list[list[int]] = []
        self.budgets: list[int] = []
        self.pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, item in enumerate(items):
            _, data, offsets = next(text_runs(pa.array([item])))
            words, _ = plain_words(data, offsets)
            budget = int(error_share * len(words))
            self.items.append(words.tolist())
            self.budgets.append(budget)
            if not len(words):
                continue
            cuts = np.linspace(0, len(words), budget + 2).astype(int)
            for start, end, key in zip(cuts[:-1], cuts[1:], span_hashes(words, cuts[:-1], cuts[1:]).tolist()):
                self.pieces[int(end - start)][key].append((i, int(start)))
        self.pieces = {size: dict(keys) for size, keys in self.pieces.items()}

    def find(self, texts: pa.Array) -> Iterator[Leak]:
        """The best stretch of each text for each item within its error budget."""
        flags = {}
        for size, keys in self.pieces.items():
            flags[size] = np.zeros(1 << _FLAG_BITS, bool)
            flags[size][np.fromiter(keys, np.uint64, len(keys)) >> np.uint64(64 - _FLAG_BITS)] = True
        for first_row, data, offsets in text_runs(texts):
            words, counts = plain_words(data, offsets)
            ends = np.cumsum(counts)
            near = defaultdict(list)
            for size, keys in self.pieces.items():
                at = window_starts(counts, size)
                hashes = span_hashes(words, at, at + size)
                maybe = flags[size][hashes >> np.uint64(64 - _FLAG_BITS)]
                for place, key in zip(at[maybe].tolist(), hashes[maybe].tolist()):
                    for item, offset in keys.get(key, ()):
                        near[int(np.searchsorted(ends, place, "right")), item].append(place - offset)
            for (text, item), starts in sorted(near.items()):
                leak = self._verify(words, int(ends[text] - counts[text]), int(ends[text]), item, sorted(starts))
                if leak:
                    yield Leak(first_row + text, item, *leak)

    def _verify(self, words: np.ndarray, first: int, end: int, item: int, starts: list[int]) -> tuple[int, int, int] | None:
        """Fewest edits, start and length over the merged surroundings of all hits."""
        pattern, budget = self.items[item], self.budgets[item]
        areas: list[list[int]] = []
        for start in starts:
            low, high = max(first, start - budget), min(end, start + len(pattern) + budget)
            if areas and low <= areas[-1][1]:
                areas[-1][1] = high
            else:
                areas.append([low, high])
        found = []
        for low, high in areas:
            edits, start, stop = best_stretch(pattern, words[low:high].tolist())
            if edits <= budget:
                found.append((edits, low + start - first, stop - start))
        return min(found, default=None)


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[Row]]:
    """The distinct items with a text, in blocks that hold half of ``block_bytes`` on average.

    Items are dealt by hash, so blocks hardly ever exceed ``block_bytes`` unless one item does.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text") + F.lit(ITEM_BYTES))).first()[0] or 0
    n_blocks = 1 if total <= block_bytes else -(-2 * total // block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for i in range(n_blocks if total else 0):
        found = items.where(block == i).collect()
        if found:
            yield found


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: (doc_id, item_id, n_edits, first_word, n_words).

    Words are compared without case and punctuation. For an item that a text holds several
    times the stretch with the fewest edits is given, the first of equal ones. Rows of
    ``docs`` are judged one by one, so repeated rows give repeated pairs. Null texts hold
    nothing, and items without words are never found. The edits allowed are rounded down, so
    items of one to four words are only found unchanged.
    """
    schema = "doc_id bigint, item_id bigint, n_edits int, first_word bigint, n_words int"
    pairs = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, block_bytes):
        finder, ids = LeakFinder([r.text for r in items]), [r.item_id for r in items]

        def search(batches: Iterator[pa.RecordBatch], finder=finder, ids=ids) -> Iterator[pa.RecordBatch]:
            kind = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_edits", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int32())])
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                rows = [(doc_ids[x.row], ids[x.item], *x[2:]) for x in finder.find(batch.column(1))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, kind)], schema=kind)

        pairs = pairs.union(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, schema))
    return pairs


def has_leak(finder: LeakFinder, text: Column | str) -> Column:
    """Whether a text column holds an item of ``finder``."""

    @F.arrow_udf("boolean")
    def leaks(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        found[[x.row for x in finder.find(texts)]] = True
        return pa.array(found)

    return leaks(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    for items in item_blocks(benchmark, block_bytes):
        docs = docs.where(~has_leak(LeakFinder([r.text for r in items]), "text"))
    return docs
