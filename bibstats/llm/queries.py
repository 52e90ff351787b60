"""The corpus reports: one function of (spark, tables folder) for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibstats.llm import (
    alignment,
    boosted_rules,
    decontaminate,
    license_scan,
    mixing,
    near_dup,
    packing,
    rule_ensemble,
    suffix_dedup,
    window_dedup,
)
from bibstats.llm import line_dedup as shared_lines
from bibstats.sources.tables import read_table


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by fixed limits and boosted trees over its statistics."""
    return boosted_rules.quality_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the lines that several documents share from all but the first of them."""
    return shared_lines.line_dedup_report(read_table(spark, sf_dir, "documents"))


def license_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the license statements in every document."""
    return license_scan.scan_licenses(read_table(spark, sf_dir, "documents"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document with a sparse rule ensemble."""
    return rule_ensemble.classify_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain, up to a fifth of their words edited."""
    return decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all near-duplicate documents and mark the one of each group to keep."""
    return near_dup.near_duplicate_report(read_table(spark, sf_dir, "documents"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 35 and more words that occur more than once in the documents."""
    return window_dedup.window_dedup_report(read_table(spark, sf_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 100-byte string of the documents that occurred before."""
    return suffix_dedup.suffix_dedup_report(read_table(spark, sf_dir, "documents"))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by their target weights takes."""
    return mixing.mix_report(read_table(spark, sf_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in every document."""
    return alignment.alignment_report(read_table(spark, sf_dir, "documents"), *alignment.tokenizer_paths())
