"""Quality rules: fixed limits on document statistics, then boosted trees over the same statistics.

The trees are grown with monotonic constraints: more symbols, repeated lines, repeated phrases
or capitals can only lower a text's score. They are fitted on a bounded sample of labelled
documents and flattened into arrays, which score a whole Arrow batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.llm.arrays import SPACES, covered, span_hashes, spans, text_runs, window_starts

#: Labelled documents used for fitting, at most.
SAMPLE_ROWS = 20_000
PHRASE_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Inputs of the trees, with the direction in which each may move the score (0: either).
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "mark_share": 0,
    "words_per_line": 0,
    "distinct_share": 0,
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()-"))
_LEADING = (np.arange(256) & 0xC0) != 0x80


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with an owner and a hash: is there another equal one, and is there an earlier one."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts (a column for each of ``COUNTS``) and tree inputs (``FEATURES``) of each text."""
    counts, inputs = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(FEATURES)))]
    for _, data, offsets in text_runs(texts):
        n = len(offsets) - 1
        in_word = ~SPACES[data]
        starts, ends, owner = spans(in_word, offsets)
        n_words = np.bincount(owner, minlength=n)
        words = span_hashes(data, starts, ends)

        lines, line_ends, line_owner = spans(data != 10, offsets)
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
        lines, line_ends, line_owner = lines[filled], line_ends[filled], line_owner[filled]
        _, later = _repeats(line_owner, span_hashes(data, lines, line_ends))
        n_lines = np.bincount(line_owner, minlength=n)
        n_dup_lines = np.bincount(line_owner[later], minlength=n)

        at = window_starts(n_words, PHRASE_WORDS)
        twice, _ = _repeats(owner[at], span_hashes(words, at, at + PHRASE_WORDS))
        n_repeat = np.bincount(owner[covered(len(words), at[twice], PHRASE_WORDS)], minlength=n)
        _, seen = _repeats(owner, words)
        n_distinct = n_words - np.bincount(owner[seen], minlength=n)

        word_chars = _sums(in_word & _LEADING[data], offsets)
        n_symbols = _sums(_SYMBOLS[data], offsets)
        counts.append(np.column_stack((n_words, word_chars, n_symbols, n_dup_lines, n_repeat)))
        per_word, per_char = 1 / np.maximum(n_words, 1), 1 / np.maximum(word_chars, 1)
        inputs.append(
            np.column_stack(
                (
                    np.log1p(n_words),
                    word_chars * per_word,
                    n_symbols * per_word,
                    n_dup_lines / np.maximum(n_lines, 1),
                    n_repeat * per_word,
                    _sums(_UPPER[data], offsets) * per_char,
                    _sums(_DIGITS[data], offsets) * per_char,
                    _sums(_MARKS[data], offsets) * per_char,
                    n_words / np.maximum(n_lines, 1),
                    n_distinct * per_word,
                )
            )
        )
    return np.concatenate(counts), np.concatenate(inputs)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth as arrays: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    prior: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row."""
        total = np.full(len(inputs), self.prior)
        rows = np.arange(len(inputs))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(inputs), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (inputs[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    directions: list[int],
    n_trees: int = 40,
    depth: int = 3,
    rate: float = 0.2,
    n_bins: int = 32,
    ridge: float = 1.0,
    least_rows: int = 10,
) -> BoostedTrees:
    """Gradient boosting on the logistic loss; ``directions`` bounds how a feature may move the score.

    A split that breaks its feature's direction is not taken, and the leaves below a split
    stay on their side of the middle between its two sides. Without both classes the
    result is the constant score of the labels at hand (0.5 for none).
    """
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    shape = (n_trees if 0 < labels.sum() < len(labels) else 0, inner)
    feature, limit, value = np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((shape[0], inner + 1))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(x) else x for x in inputs.T]
    bins = np.column_stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, inputs.T)])
    total = np.full(len(labels), prior)

    def weight(slope, curve, low, high):
        return np.clip(-slope / (curve + ridge), low, high)

    def gain(slope, curve, w):
        return -(slope * w + 0.5 * (curve + ridge) * w * w)

    for t in range(shape[0]):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - labels, p * (1 - p)
        open_nodes = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while open_nodes:
            node, rows, low, high = open_nodes.pop()
            g, h = slope[rows].sum(), curve[rows].sum()
            w = weight(g, h, low, high)
            if node >= inner:
                value[t, node - inner] = rate * w
                total[rows] += rate * w
                continue
            best, split = gain(g, h, w) + 1e-6, None
            for j, direction in enumerate(directions):
                if not len(cuts[j]):
                    continue
                size = len(cuts[j]) + 1
                left = [np.cumsum(np.bincount(bins[rows, j], x, size))[:-1] for x in (slope[rows], curve[rows], None)]
                lw, rw = weight(left[0], left[1], low, high), weight(g - left[0], h - left[1], low, high)
                gains = gain(left[0], left[1], lw) + gain(g - left[0], h - left[1], rw)
                fits = (left[2] >= least_rows) & (len(rows) - left[2] >= least_rows) & (direction * (rw - lw) >= 0)
                gains = np.where(fits, gains, -np.inf)
                k = int(gains.argmax())
                if gains[k] > best:
                    best, split = gains[k], (j, k, lw[k], rw[k])
            if split is None:
                open_nodes += [(2 * node + 1, rows, low, high), (2 * node + 2, rows[:0], low, high)]
                continue
            j, k, lw, rw = split
            feature[t, node], limit[t, node] = j, cuts[j][k]
            middle, goes_left = (lw + rw) / 2, bins[rows, j] <= k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            sides = bounds.get(directions[j], ((low, high), (low, high)))
            open_nodes += [(2 * node + 1, rows[goes_left], *sides[0]), (2 * node + 2, rows[~goes_left], *sides[1])]
    return BoostedTrees(prior, feature, limit, value)


_STATISTICS = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the trees on at most ``sample_rows`` labelled documents (``labels``: doc_id, quality 0 or 1).

    The sample is the labelled ids with the smallest hashes. Rows without an id or a label
    are left out of the fit.
    """
    sample = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    sample = sample.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)

    @F.arrow_udf("array<double>")
    def inputs(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)[1]
        offsets = np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, found.ravel())

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("place"), "quality", inputs("text").alias("inputs"))
        .orderBy("place", "quality")
        .limit(sample_rows)
        .collect()
    )
    x = np.array([r.inputs for r in rows], float).reshape(-1, len(FEATURES))
    return fit_boosted_trees(x, np.array([r.quality for r in rows], float), list(FEATURES.values()))


def quality_verdict(trees: BoostedTrees, text: Column | str, least_score: float = 0.5) -> Column:
    """Struct column with the counts, ``base_failed``, ``score`` and ``kept`` of a text column.

    A text fails the fixed limits with under 10 words, or with over a fifth of its words in
    repeated five-word phrases. Others are kept if their score reaches ``least_score``.
    A null text counts as one without words.
    """

    @F.arrow_udf(f"{_STATISTICS},base_failed:boolean,score:double,kept:boolean>")
    def verdict(texts: pa.Array) -> pa.Array:
        counts, inputs = text_statistics(texts)
        failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
        score = trees.score(inputs)
        columns = [*(pa.array(c) for c in counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= least_score))]
        return pa.StructArray.from_arrays(columns, [*COUNTS, "base_failed", "score", "kept"])

    return verdict(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's id, statistics, score and verdict; a row for each row of ``docs``."""
    trees = fit_quality_trees(docs, labels)
    found = docs.select("doc_id", quality_verdict(trees, "text").alias("found"))
    return found.select("doc_id", *[f"found.{c}" for c in (*COUNTS, "base_failed", "kept", "score")])


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, all columns unchanged."""
    trees = fit_quality_trees(docs, labels)
    return docs.where(quality_verdict(trees, "text")["kept"])
