"""Group near-duplicate documents with ordered min-hash sketches and alignment.

A sketch takes the phrases of a text that are smallest under several random orders. Every two
phrases of one order make an entry, hashed in the order in which they stand in the text. Texts that
agree in an entry are candidates; a banded word alignment then decides. Copies of one text count as a single text throughout.
Candidates are first compared with the first or last text of their entry, which joins most
groups; then all candidates that are still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.llm.arrays import mixed, plain_words, span_hashes, text_runs
from bibstats.llm.edit_distance import banded_distance
from bibstats.llm.tables import staged

PHRASE_WORDS = 5
#: Random orders of a sketch, and the smallest phrases taken under each. With a fifth of the words edited, about a fifth
#: of the phrases stay in common; such texts then still agree in an entry in more than 95 of 100 cases.
ORDERS, PER_ORDER = 16, 4
#: Entries of a sketch.
SKETCH_SIZE = ORDERS * PER_ORDER * (PER_ORDER - 1) // 2
#: Least share of words that the alignment of two linked texts leaves unedited.
SIMILARITY = 0.8
#: Texts of one entry are compared in blocks of about this many bytes, so a task's memory stays bounded.
BLOCK_BYTES = 8 << 20
#: Counters of a text's word profile.
PROFILE_SIZE = 256


def ordered_min_hashes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sketch entries of each text that has words, a row for each such text.

    ``words`` holds the word hashes of all texts and ``counts`` their number in each. A
    repeated phrase is told apart by how often it occurred before; a text of under five words
    is one phrase.
    """
    counts = counts[counts > 0]
    n_phrases = np.maximum(counts - PHRASE_WORDS + 1, 1)
    first = np.cumsum(n_phrases) - n_phrases
    starts = np.repeat(np.cumsum(counts) - counts - first, n_phrases) + np.arange(n_phrases.sum())
    phrases = span_hashes(words, starts, starts + np.repeat(np.minimum(counts, PHRASE_WORDS), n_phrases))
    owner = np.repeat(np.arange(len(counts)), n_phrases)

    order = np.lexsort((phrases, owner))
    new = np.ones(len(order), bool)
    new[1:] = (phrases[order][1:] != phrases[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    at = np.arange(len(order))
    seen = np.empty(len(order), np.uint64)
    seen[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    phrases = mixed(phrases + seen * np.uint64(0x9E3779B97F4A7C15))

    def smallest(values: np.ndarray) -> np.ndarray:
        least = np.minimum.reduceat(values, first)
        places = np.flatnonzero(values == np.repeat(least, n_phrases))
        return places[np.searchsorted(owner[places], np.arange(len(counts)))]

    sketches = []
    seeds = np.random.RandomState(11).randint(1, 2**63 - 1, (ORDERS, 2)).astype(np.uint64)
    for flip, factor in seeds:
        values = (phrases ^ flip) * (factor | np.uint64(1))
        places = []
        for _ in range(PER_ORDER):
            places.append(smallest(values))
            values[places[-1]] = np.iinfo(np.uint64).max
        places[1] = np.where(n_phrases > 1, places[1], places[0])
        for i, j in combinations(range(PER_ORDER), 2):
            # a text with fewer phrases repeats its first entry
            one, two = np.where(n_phrases > j, (places[i], places[j]), places[:2])
            pair = mixed(phrases[np.minimum(one, two)] + factor) + phrases[np.maximum(one, two)]
            sketches.append(mixed(pair))
    return np.stack(sketches, axis=1)


def text_id(text: Column | str = "text") -> Column:
    """Id of a text, the same for all its copies and for no other text; a null is an empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: (text_id, keeper, sketch), ``keeper`` being its first document."""
    schema = "doc_id bigint, text_id binary, sketch array<bigint>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in text_runs(batch.column(2)):
                words, counts = plain_words(data, offsets)
                sizes.append(np.where(counts > 0, SKETCH_SIZE, 0))
                if len(words):
                    found.append(ordered_min_hashes(words, counts).view(np.int64).ravel())
            offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(pa.binary()), pa.ListArray.from_arrays(offsets, np.concatenate(found))],
                ["doc_id", "text_id", "sketch"],
            )

    sketched = docs.select(F.col("doc_id").cast("bigint"), text_id().alias("text_id"), "text").mapInArrow(sketch, schema)
    return sketched.groupBy("text_id").agg(F.min(F.struct("doc_id", "text_id")).alias("keeper"), F.first("sketch").alias("sketch"))


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (text_id, other) of distinct texts that agree in a sketch entry.

    All texts with an entry in common are paired with one of them: the smallest id or the
    largest, depending on the entry. Similar texts share many entries, so they meet in
    groups that hold nothing but their like.
    """
    entries = texts.select("text_id", F.explode(F.array_distinct("sketch")).alias("entry"))
    ends = entries.groupBy("entry").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low != high")
    ends = staged(ends.select("entry", F.when(F.col("entry") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("other")), "sketch-entries")
    return entries.join(ends, "entry").where("text_id != other").select("text_id", "other").distinct()


def candidate_words(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The word hashes (text_id, words) of every text in ``pairs``, 4 bytes a word."""
    needed = pairs.select("text_id").union(pairs.select("other")).distinct().join(texts, "text_id").select("keeper")
    rows = docs.select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_id().alias("text_id")).alias("keeper"), "text")
    rows = rows.join(needed, "keeper").select("keeper.text_id", "text")

    def word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for _, data, offsets in text_runs(batch.column(1)):
                words, counts = plain_words(data, offsets)
                codes += [x.astype(np.uint32).tobytes() for x in np.split(words, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.binary()), pa.array(codes, pa.binary())], ["text_id", "words"])

    return rows.mapInArrow(word_codes, "text_id binary, words binary").groupBy("text_id").agg(F.first("words").alias("words"))


def most_edits(one: np.ndarray | int, two: np.ndarray | int, similarity: float) -> np.ndarray:
    """Edits allowed between linked texts of ``one`` and ``two`` words."""
    return ((1 - similarity) * np.maximum(one, two) + 1e-9).astype(np.int64)


def least_edits(one: np.ndarray, two: np.ndarray) -> int:
    """A lower bound of the edits between two texts: no word that only one of them has can stay."""
    longest = max(len(one), len(two))

    def kept(text: np.ndarray, other: np.ndarray) -> int:
        known = np.zeros(1 << 16, bool)
        known[other & 0xFFFF] = True
        return np.count_nonzero(known[text & 0xFFFF])

    return longest - min(kept(one, two), kept(two, one))


def verified_links(pairs: DataFrame, words: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose word alignment leaves at least ``similarity`` of the longer text unedited."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), np.uint32) for x in (a, b))
                most = int(most_edits(len(a), len(b), similarity))
                linked.append(least_edits(a, b) <= most and banded_distance(a.tolist(), b.tolist(), most) is not None)
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(words, "text_id").join(words.toDF("other", "other_words"), "other")
    return both.select("text_id", "other", "words", "other_words").mapInArrow(align, "text_id binary, other binary")


def links_between_groups(
    entry: int, words: list[np.ndarray], sketches: np.ndarray, groups: np.ndarray, sides: np.ndarray | None, similarity: float
) -> list[tuple[int, int]]:
    """Links (i, j) that join the groups of texts with ``entry`` in common as far as their alignments allow.

    Two texts are aligned unless they are in one group by then, their word counts alone need too
    many edits, or they have a smaller entry in common too, where they meet as well. With
    ``sides``, only texts of different sides are compared. Texts whose entries are the most common
    go first: an original that all others were copied from joins them at once.
    """
    counts = np.array([len(x) for x in words])
    owner = np.repeat(np.arange(len(words)), counts)
    profiles = np.bincount(owner * PROFILE_SIZE + np.concatenate(words) % PROFILE_SIZE, minlength=len(words) * PROFILE_SIZE)
    profiles = profiles.reshape(len(words), PROFILE_SIZE).astype(np.int32)
    # Counters added up in fours differ by no more than the single ones, and are compared sooner.
    coarse = np.minimum(profiles.reshape(len(words), -1, 4).sum(axis=2), np.iinfo(np.int16).max // 2).astype(np.int16)
    _, place, times = np.unique(sketches, return_inverse=True, return_counts=True)
    order = np.argsort(-times[place].reshape(sketches.shape).sum(axis=1), kind="stable")

    groups, ahead, links = groups.copy(), np.ones(len(words), bool), []
    for i in order:
        ahead[i] = False
        most = most_edits(counts, counts[i], similarity)
        near = ahead & (groups != groups[i]) & (np.abs(counts - counts[i]) <= most)
        if sides is not None:
            near &= sides != sides[i]
        near = np.flatnonzero(near)
        for profile in (coarse, profiles):
            # an edit changes at most one counter up and one down
            apart = np.abs(profile[near] - profile[i]).sum(axis=1, dtype=np.int32) + np.abs(counts[near] - counts[i])
            near = near[apart <= 2 * most[near]]
        if not len(near):
            continue
        common = np.isin(sketches[near], sketches[i])
        near = near[np.where(common, sketches[near], np.iinfo(np.int64).max).min(axis=1) == entry]
        text = words[i].tolist()
        for j in near:
            if groups[j] == groups[i] or least_edits(words[i], words[j]) > most[j]:
                continue
            if banded_distance(text, words[j].tolist(), int(most[j])) is not None:
                links.append((i, j))
                groups[groups == groups[j]] = groups[i]
    return links


def remaining_links(texts: DataFrame, words: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (text_id, other) between the groups of ``texts`` (text_id, sketch, first), named by their ``first``.

    Every two texts that agree in a sketch entry and are in different groups are compared. The
    texts of a large entry are dealt to blocks, and every two blocks meet in a task of their own.
    """
    sized = words.select("text_id", F.length("words").alias("size")).join(texts, "text_id")
    entries = sized.select("text_id", "first", "size", F.explode(F.array_distinct("sketch")).alias("entry"))
    row_bytes = F.col("size") + 8 * SKETCH_SIZE + 4 * PROFILE_SIZE
    members = F.struct(F.bit_xor(F.xxhash64("text_id")), F.bit_xor(F.xxhash64(F.lit(1), "text_id")), F.count(F.lit(1)))
    mixed_entries = entries.groupBy("entry").agg(
        F.min("first").alias("low"), F.max("first").alias("high"), F.sum(row_bytes).alias("bytes"), members.alias("members")
    )
    # Of all entries that the same texts have in common, the smallest stands for the others.
    mixed_entries = mixed_entries.where("low != high").groupBy("members").agg(F.min(F.struct("entry", "bytes")).alias("entry")).select("entry.*")
    mixed_entries = mixed_entries.select("entry", F.ceil(F.col("bytes") / BLOCK_BYTES).alias("blocks"))
    mixed_entries = staged(mixed_entries, "near-duplicate-mixed-entries")
    rows = entries.select("text_id", "entry").join(mixed_entries, "entry").join(texts, "text_id").join(words, "text_id")
    rows = rows.withColumn("block", F.expr("pmod(xxhash64(text_id), blocks)")).withColumn("facing", F.explode(F.expr("sequence(0L, blocks - 1)")))
    rows = rows.select("entry", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"), "block", "first", "sketch", "words")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        entry, low, high = (x.as_py() for x in key)
        firsts = table["first"].combine_chunks()
        links = links_between_groups(
            entry,
            [np.frombuffer(x.as_py(), np.uint32) for x in table["words"]],
            table["sketch"].combine_chunks().flatten().to_numpy().reshape(len(table), -1),
            firsts.dictionary_encode().indices.to_numpy(),
            table["block"].to_numpy() if low != high else None,
            similarity,
        )
        one, two = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"text_id": firsts.take(pa.array(one)), "other": firsts.take(pa.array(two))})

    return rows.groupBy("entry", "low", "high").applyInArrow(compare, "text_id binary, other binary").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (text_id, other): the smallest text_id of each node's component as ``first``.

    Every round merges each node into the neighbour, or itself, that comes first in a new random
    order, and keeps only links between different merged nodes. At least a quarter of the nodes
    are expected to go each round, so later rounds cost little. The merges are then followed
    from the last round back to the first.
    """
    merges = []
    while not links.isEmpty():
        ranked = {node: F.struct(F.xxhash64(node, F.lit(len(merges))).alias("rank"), F.col(node).alias("node")) for node in ("text_id", "other")}
        ends = links.union(links.select("other", "text_id")).groupBy("text_id")
        merged = ends.agg(F.min(ranked["other"]).alias("near")).select("text_id", F.least("near", ranked["text_id"])["node"].alias("first"))
        merges.append(staged(merged, "near-duplicate-merges"))
        one, two = merges[-1].toDF("text_id", "one"), merges[-1].toDF("other", "two")
        links = links.join(one, "text_id").join(two, "other").where("one != two")
        links = staged(links.select(F.least("one", "two").alias("text_id"), F.greatest("one", "two").alias("other")).distinct(), "near-duplicate-links")
    if not merges:
        return links.select("text_id", F.col("other").alias("first"))
    firsts = merges.pop()
    while merges:
        later = firsts.toDF("first", "last")
        firsts = staged(merges.pop().join(later, "first", "left").select("text_id", F.coalesce("last", "first").alias("first")), "near-duplicate-firsts")
    smallest = staged(firsts.groupBy("first").agg(F.min("text_id").alias("smallest")), "near-duplicate-smallest")
    return firsts.join(smallest, "first").select("text_id", F.col("smallest").alias("first"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of every document: (doc, group_id, kept), a row for each row of ``docs``.

    ``doc`` has the doc_id and the text's id, ``group_id`` is the smallest doc_id in the
    group, and ``kept`` marks the document that has it. Exact copies are always in one
    group. Texts that share no phrase of five words are never linked, nor are texts without
    words except for copies. Rows that agree in doc_id and text are one document, so they are
    kept together. A null id sorts first.
    """
    texts = staged(distinct_texts(docs), "distinct-texts")
    pairs = staged(candidate_pairs(texts), "near-duplicate-pairs")
    words = staged(candidate_words(docs, texts, pairs), "near-duplicate-words")
    firsts = components(staged(verified_links(pairs, words, similarity), "near-duplicate-links"))
    texts = staged(texts.join(firsts, "text_id", "left").withColumn("first", F.coalesce("first", "text_id")), "near-duplicate-texts")
    left = staged(remaining_links(texts.drop("keeper"), words, similarity), "near-duplicate-links")
    joined = staged(components(left).toDF("first", "joined"), "near-duplicate-joined")
    texts = texts.join(joined, "first", "left").select("text_id", "keeper", F.coalesce("joined", "first").alias("first"))
    keepers = staged(texts.groupBy("first").agg(F.min("keeper").alias("keeper")), "near-duplicate-keepers")
    groups = staged(texts.select("text_id", "first").join(keepers, "first").select("text_id", "keeper"), "near-duplicate-groups")
    rows = docs.select(F.col("doc_id").cast("bigint"), text_id().alias("text_id")).join(groups, "text_id")
    doc = F.struct("doc_id", "text_id")
    return rows.select(doc.alias("doc"), F.col("keeper.doc_id").alias("group_id"), (doc == F.col("keeper")).alias("kept"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Every document's id, the smallest id in its group and whether it is the one to keep."""
    return near_duplicate_groups(docs).select("doc.doc_id", "group_id", "kept")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates of an earlier document, all columns unchanged."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc").alias("near_duplicate")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_id().alias("text_id")).alias("doc"))
    return rows.join(dropped, F.col("doc") == F.col("near_duplicate"), "left_anti").select("row.*")
