"""Quality classifier: a sparse ensemble of rules over document statistics.

Short boosted trees propose conjunctive rules, a lasso logistic regression gives weights to
few of them, and the weighted rules become one Spark column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.llm.boosted_rules import fit_boosted_trees

#: Labelled documents used for fitting, at most.
SAMPLE_ROWS = 10_000


class Limit(NamedTuple):
    """One condition of a rule: a statistic above a limit, or else at most at it."""

    statistic: int
    above: bool
    limit: float


class RuleEnsemble(NamedTuple):
    """Weighted rules; the score is the logistic function of the sum of those that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Limit, ...], float], ...]


def document_statistics(text: str = "text") -> dict[str, Column]:
    """Statistics of a text column as Spark expressions; a null counts as an empty text."""
    t = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(t), F.lit(1))
    words, lines = F.split(t, r"\s+"), F.split(t, "\n")
    n_words = F.size(words)

    def share(pattern: str) -> Column:
        return (F.length(t) - F.length(F.regexp_replace(t, pattern, ""))) / chars

    return {
        "log_words": F.log1p(n_words.cast("double")),
        "chars_per_word": F.length(t) / n_words,
        "distinct_share": F.size(F.array_distinct(words)) / n_words,
        "repeated_line_share": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": n_words / F.size(lines),
        "symbol_share": share(r"[#*$%&|<>!@]+"),
        "upper_share": share(r"\p{Lu}+"),
        "digit_share": share(r"[0-9]+"),
        "mark_share": share(r"[.,;:?]+"),
    }


def tree_rules(inputs: np.ndarray, labels: np.ndarray) -> list[tuple[Limit, ...]]:
    """The distinct paths from the root to every node below it, over all boosted trees."""
    trees = fit_boosted_trees(inputs, labels, [0] * inputs.shape[1], n_trees=40, depth=3)
    found: dict[tuple[Limit, ...], None] = {}
    for features, limits in zip(trees.feature, trees.limit):
        paths = {0: ()}
        for node, (j, limit) in enumerate(zip(features, limits)):
            path = paths.get(node)
            if path is None or not np.isfinite(limit):
                continue
            for above in (False, True):
                paths[2 * node + 1 + above] = (*path, Limit(int(j), above, float(limit)))
        found |= dict.fromkeys(tuple(sorted(p)) for p in paths.values() if p)
    return list(found)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights by accelerated proximal gradient steps."""
    n, k = x.shape
    x = np.column_stack((np.ones(n), x))
    v = np.ones(k + 1)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 3.9 * n / np.linalg.norm(x.T @ (x @ v))
    weights = ahead = np.zeros(k + 1)
    pace = 1.0
    for _ in range(steps):
        moved = ahead - step * (x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y)) / n
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        weights, pace = moved, next_pace
    return float(weights[0]), weights[1:]


def fit_rule_ensemble(docs: DataFrame, labels: DataFrame, penalty: float = 0.001, sample_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit on at most ``sample_rows`` labelled documents, those with the smallest id hashes.

    Without documents of both classes the ensemble has no rules and scores every text with
    the share of good labels (0.5 without any).
    """
    sample = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    sample = sample.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    statistics = document_statistics()
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("place"), "quality", F.array(*statistics.values()).alias("inputs"))
        .orderBy("place", "quality")
        .limit(sample_rows)
        .collect()
    )
    x = np.array([r.inputs for r in rows], float).reshape(-1, len(statistics))
    y = np.array([r.quality for r in rows], float)
    if not 0 < y.sum() < len(y):
        share = (y.sum() + 0.5) / (len(y) + 1)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    rules = tree_rules(x, y)
    holds = np.column_stack([np.all([(x[:, j] > limit) == above for j, above, limit in rule], axis=0) for rule in rules])
    intercept, weights = lasso_logistic(holds.astype(float), y, penalty)
    return RuleEnsemble(intercept, tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def ensemble_score(ensemble: RuleEnsemble, statistics: list[Column]) -> Column:
    """The ensemble as a column expression over the columns of its statistics."""
    total = F.lit(ensemble.intercept)
    for rule, weight in ensemble.rules:
        holds = F.lit(True)
        for j, above, limit in rule:
            holds = holds & (statistics[j] > limit if above else statistics[j] <= limit)
        total = total + F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, by checksum, whose labels are never learned from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row's text from 0 to 1 (likely good), having learned without the held-out ids."""
    ensemble = fit_rule_ensemble(docs, labels.where(~is_held_out()))
    statistics = document_statistics()
    measured = docs.select("doc_id", *[c.alias(f"statistic_{n}") for n, c in statistics.items()])
    score = ensemble_score(ensemble, [F.col(f"statistic_{n}") for n in statistics])
    return measured.select("doc_id", is_held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
