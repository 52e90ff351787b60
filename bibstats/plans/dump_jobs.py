"""The batch jobs over an XML dump: parse once, then write the five reports.

A run reads ``dump_lines``, frames and parses its publication records once,
writes the accepted records as the ``publications`` Parquet table and the
rejected ones as ``quarantine`` beside it, and then computes each report from
the written table, so the reports share one parse and start from a short
lineage. Every report is a folder of tab-separated lines without header.

Output layout under the run's output folder::

    publications/                  accepted records (Parquet)
    quarantine/                    rejected records with their reason (Parquet)
    team_size_histogram/           n_authors<TAB>n_publications
    authorship_scores/             author<TAB>score
    filtered_team_size_histogram/  n_authors<TAB>n_publications
    author_team_stats/             author<TAB>min,max,mean,median
    filtered_author_team_stats/    author<TAB>min,max,mean,median
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibstats.operators import authors, histograms, releases
from bibstats.operators.contributors import with_contributors
from bibstats.plans.queries import JOURNALS, YEARS
from bibstats.session import run_folder
from bibstats.sources import dump, reports
from bibstats.sources.tables import read_dump_lines, read_release_lines

PUBLICATIONS = "publications"
QUARANTINE = "quarantine"
#: The numbers of each report, in order; its first column is the key.
MEASURES = {
    "team_size_histogram": ("n_publications",),
    "authorship_scores": ("score",),
    "filtered_team_size_histogram": ("n_publications",),
    "author_team_stats": ("min_size", "max_size", "mean_size", "median_size"),
    "filtered_author_team_stats": ("min_size", "max_size", "mean_size", "median_size"),
}
REPORTS = tuple(MEASURES)


def ingest_dump(lines: DataFrame, out_dir: str, mode: str = reports.DEFAULT_MODE) -> DataFrame:
    """Parse the dump once; write ``publications`` and ``quarantine`` under ``out_dir``.

    Returns the written publications table, read back. The parsed records are
    persisted for the two writes; a lost executor's share is recomputed from
    the lines, so the result stays whole.
    """
    spark = lines.sparkSession
    parsed = dump.parse_dump(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dump.accepted(parsed).write.mode(mode).parquet(f"{out_dir}/{PUBLICATIONS}")
        dump.rejected(parsed).write.mode(mode).parquet(f"{out_dir}/{QUARANTINE}")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/{PUBLICATIONS}")


def team_size_report(pubs: DataFrame) -> DataFrame:
    """Job 1: publications per exact team size."""
    return histograms.team_size_histogram(with_contributors(pubs))


def authorship_score_report(pubs: DataFrame) -> DataFrame:
    """Job 2: summed position-weighted credit per raw name."""
    return authors.authorship_scores(with_contributors(pubs))


def filtered_team_size_report(
    pubs: DataFrame, years: Iterable[object] = YEARS, journals: Iterable[object] = JOURNALS
) -> DataFrame:
    """Job 3: one pooled histogram over records of the chosen years OR journals."""
    return histograms.filtered_team_size_histogram(with_contributors(pubs), years=years, journals=journals)


def author_team_stats_report(pubs: DataFrame) -> DataFrame:
    """Job 4: team-size statistics per normalised name."""
    return authors.author_team_stats(with_contributors(pubs))


def filtered_author_team_stats_report(pubs: DataFrame, years: Iterable[object] = YEARS) -> DataFrame:
    """Job 5: team-size statistics per normalised name over the chosen years."""
    return authors.author_team_stats(with_contributors(pubs), years=years)


def author_team_size_count_report(pubs: DataFrame) -> DataFrame:
    """Authorships per raw name and team size."""
    return authors.author_team_size_counts(with_contributors(pubs))


def report_tables(pubs: DataFrame, years: Iterable[object] = YEARS, journals: Iterable[object] = JOURNALS) -> dict[str, DataFrame]:
    """The five reports over parsed publications, by name."""
    years, journals = list(years), list(journals)
    return {
        "team_size_histogram": team_size_report(pubs),
        "authorship_scores": authorship_score_report(pubs),
        "filtered_team_size_histogram": filtered_team_size_report(pubs, years, journals),
        "author_team_stats": author_team_stats_report(pubs),
        "filtered_author_team_stats": filtered_author_team_stats_report(pubs, years),
    }


def release_report_changes(
    old: DataFrame, new: DataFrame, years: Iterable[object] = YEARS, journals: Iterable[object] = JOURNALS
) -> DataFrame:
    """report, key, measure, old_value and new_value of every figure that differs between two releases' publications."""
    years, journals = list(years), list(journals)
    before, after = report_tables(old, years, journals), report_tables(new, years, journals)
    changes = [
        releases.changed_figures(before[name], after[name], measures).select(F.lit(name).alias("report"), "*")
        for name, measures in MEASURES.items()
    ]
    return reduce(DataFrame.unionByName, changes)


def run_all_reports(
    lines: DataFrame,
    out_dir: str,
    mode: str = reports.DEFAULT_MODE,
    years: Iterable[object] = YEARS,
    journals: Iterable[object] = JOURNALS,
) -> DataFrame:
    """Turn one dump into all five reports; returns the manifest (report, n_rows).

    Under the default mode the run fails before writing anything when
    ``out_dir`` exists. Any failed report raises, failing the run. Row counts
    come from the written folders, one line per report row.
    """
    spark = lines.sparkSession
    if mode == reports.DEFAULT_MODE and reports.path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    years, journals = list(years), list(journals)
    pubs = ingest_dump(lines, out_dir, mode)
    writers: dict[str, Callable[[DataFrame, str, str], None]] = {
        "team_size_histogram": reports.write_histogram,
        "authorship_scores": reports.write_scores,
        "filtered_team_size_histogram": reports.write_histogram,
        "author_team_stats": reports.write_team_stats,
        "filtered_author_team_stats": reports.write_team_stats,
    }
    manifest = []
    for name, report in report_tables(pubs, years, journals).items():
        path = f"{out_dir}/{name}"
        writers[name](report, path, mode)
        manifest.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(manifest, "report string, n_rows bigint")


# --------------------------------------------------------------------------- named runs
#
# Each named run reads ``dump_lines`` from a tables folder, writes its outputs
# into a fresh folder under the session's checkpoint root and returns its
# report as a DataFrame over the written publications table.


def _run(spark: SparkSession, base_dir: str, label: str) -> tuple[str, DataFrame]:
    out = run_folder(spark, label)
    return out, ingest_dump(read_dump_lines(spark, base_dir), out)


def dump_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 1 over the dump, written as a tab-separated report."""
    out, pubs = _run(spark, base_dir, "team-size-histogram")
    report = team_size_report(pubs)
    reports.write_histogram(report, f"{out}/team_size_histogram")
    return report


def dump_authorship_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 2 over the dump."""
    out, pubs = _run(spark, base_dir, "authorship-scores")
    report = authorship_score_report(pubs)
    reports.write_scores(report, f"{out}/authorship_scores")
    return report


def dump_filtered_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 3 over the dump, with the configured years and journals."""
    out, pubs = _run(spark, base_dir, "filtered-team-size-histogram")
    report = filtered_team_size_report(pubs)
    reports.write_histogram(report, f"{out}/filtered_team_size_histogram")
    return report


def dump_author_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 4 over the dump."""
    out, pubs = _run(spark, base_dir, "author-team-stats")
    report = author_team_stats_report(pubs)
    reports.write_team_stats(report, f"{out}/author_team_stats")
    return report


def dump_filtered_author_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 5 over the dump, with the configured years."""
    out, pubs = _run(spark, base_dir, "filtered-author-team-stats")
    report = filtered_author_team_stats_report(pubs)
    reports.write_team_stats(report, f"{out}/filtered_author_team_stats")
    return report


def dump_author_team_size_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorships per raw name and team size over the dump."""
    out, pubs = _run(spark, base_dir, "author-team-size-counts")
    report = author_team_size_count_report(pubs)
    reports.write_team_size_counts(report, f"{out}/author_team_size_counts")
    return report


def run_all_dump_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five reports from one parse, into a fresh run folder; the manifest."""
    return run_all_reports(read_dump_lines(spark, base_dir), run_folder(spark, "all-reports"))


def frame_dump_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text of every complete publication record of the dump."""
    return dump.frame_dump_records(read_dump_lines(spark, base_dir))


def dump_kind_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level records per file and kind, complete or cut off."""
    return dump.dump_kind_counts(read_dump_lines(spark, base_dir))


def parse_dump_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed publications of the dump, written with their quarantine."""
    return _run(spark, base_dir, "parse")[1]


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected publication records, written beside the parsed table."""
    out, _ = _run(spark, base_dir, "quarantine")
    return spark.read.parquet(f"{out}/{QUARANTINE}")


def _release(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_dump(read_release_lines(spark, base_dir), run_folder(spark, "new-release"))


def dump_release_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys added, removed or changed by the next release of the dump."""
    old = ingest_dump(read_dump_lines(spark, base_dir), run_folder(spark, "old-release"))
    return releases.release_changes(old, _release(spark, base_dir))


def release_figure_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of the five reports that the next release of the dump changes, to check before publishing it."""
    old = ingest_dump(read_dump_lines(spark, base_dir), run_folder(spark, "old-release"))
    return release_report_changes(old, _release(spark, base_dir))


def republished_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Works that the next release of the dump lists under several keys."""
    return releases.republished_works(_release(spark, base_dir))
