"""Named reports over a folder of bibliography tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the report as a lazy DataFrame. The default filter
parameters are the standard report configuration: years 1991 and 1993, the
journal ``Archive of Open Preprints`` and the months June, May and September.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibstats.operators import authors, contributors, graph, histograms, model, sketches, spans, venues, versions
from bibstats.session import checkpoint_root, run_folder
from bibstats.sources import by_year, reports
from bibstats.sources.tables import read_publications, read_record_updates

YEARS = ("1991", "1993")
JOURNALS = ("Archive of Open Preprints",)
MONTHS = ("June", "May", "September")


def _pubs(spark: SparkSession, base_dir: str) -> DataFrame:
    return contributors.with_contributors(read_publications(spark, base_dir))


def team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications per exact team size."""
    return histograms.team_size_histogram(_pubs(spark, base_dir))


def filtered_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled team-size histogram over the configured years OR journals."""
    return histograms.filtered_team_size_histogram(_pubs(spark, base_dir), years=YEARS, journals=JOURNALS)


def stored_year_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pooled histogram of the configured years OR journals, from a table stored by year that is read in part."""
    out = run_folder(spark, "publications-by-year")
    by_year.write_by_year(read_publications(spark, base_dir), out)
    return histograms.team_size_histogram(contributors.with_contributors(by_year.read_by_year(spark, out, YEARS, JOURNALS)))


def month_filtered_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size histogram over publications of the configured months."""
    return histograms.filtered_team_size_histogram(_pubs(spark, base_dir), months=MONTHS)


def binned_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size histogram rolled into right-closed bins, empty bins as 0."""
    return histograms.binned_team_size_histogram(_pubs(spark, base_dir))


def contributor_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contributor list and team size of every kept publication row."""
    return contributors.contributor_table(read_publications(spark, base_dir))


def authorship_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per contributor position."""
    return contributors.authorship_rows(read_publications(spark, base_dir))


def authorship_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position-weighted credit of every contributor position."""
    return contributors.authorship_credit(read_publications(spark, base_dir))


def normalized_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw contributor name to normalised name."""
    return contributors.normalized_names(read_publications(spark, base_dir))


def contributor_rule_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications dropped by the contributor rule, by kind."""
    return contributors.contributor_rule_drops(read_publications(spark, base_dir))


def authorship_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed credit per raw name."""
    return authors.authorship_scores(_pubs(spark, base_dir))


def normalized_authorship_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed credit per normalised name."""
    return authors.authorship_scores(_pubs(spark, base_dir), normalize=True)


def author_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size statistics per normalised name."""
    return authors.author_team_stats(_pubs(spark, base_dir))


def filtered_author_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size statistics per normalised name over the configured years."""
    return authors.author_team_stats(_pubs(spark, base_dir), years=YEARS)


def author_team_size_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions per raw name and team size."""
    return authors.author_team_size_counts(_pubs(spark, base_dir))


def top_authors_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 highest raw-name scores."""
    return authors.top_authors_by_score(_pubs(spark, base_dir))


def bottom_authors_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 lowest raw-name scores."""
    return authors.bottom_authors_by_score(_pubs(spark, base_dir))


def author_score_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and publications per raw name and year."""
    return authors.author_score_by_year(_pubs(spark, base_dir))


def top_authors_by_score_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best raw names of every year."""
    return authors.top_authors_by_score_per_year(_pubs(spark, base_dir))


def top_authors_by_mean_team_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 names with the largest mean team size among names with 5+ values."""
    return authors.top_authors_by_mean_team_size(_pubs(spark, base_dir))


def author_team_stats_by_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics per author and venue, plus the author's total."""
    return authors.author_team_stats_by_venue(_pubs(spark, base_dir))


def author_team_stats_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics per author and year."""
    return authors.author_team_stats_by_year(_pubs(spark, base_dir))


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised names with several raw spellings."""
    return authors.name_variants(_pubs(spark, base_dir))


def author_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of each author and year against the year before, to spot rising and fading authors."""
    return authors.author_score_trend(_pubs(spark, base_dir))


def publication_strata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, journal, conference and venue of every kept row."""
    return histograms.publication_strata(_pubs(spark, base_dir))


def histogram_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """One team-size histogram per year."""
    return histograms.stratified_histogram(_pubs(spark, base_dir), "year")


def histogram_by_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """One team-size histogram per journal."""
    return histograms.stratified_histogram(_pubs(spark, base_dir), "journal")


def histogram_by_conference(spark: SparkSession, base_dir: str) -> DataFrame:
    """One team-size histogram per conference."""
    return histograms.stratified_histogram(_pubs(spark, base_dir), "conference")


def histogram_by_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One team-size histogram per venue."""
    return histograms.stratified_histogram(_pubs(spark, base_dir), "venue")


def histogram_all_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms by year, journal and conference from one scan."""
    return histograms.histogram_all_dimensions(_pubs(spark, base_dir))


def binned_histogram_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned team-size histogram per year."""
    return histograms.stratified_binned_histogram(_pubs(spark, base_dir), "year")


def binned_histogram_by_venue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned team-size histogram per venue, to compare journals and conferences."""
    return histograms.stratified_binned_histogram(_pubs(spark, base_dir), "venue")


def binned_histogram_all_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned team-size histograms by year, journal and conference in one table."""
    return histograms.binned_histogram_all_dimensions(_pubs(spark, base_dir))


def yearly_team_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications and team-size statistics per year."""
    return histograms.yearly_team_size_stats(_pubs(spark, base_dir))


def venue_year_mean_team_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean team size and solo share per venue and year."""
    return histograms.venue_year_mean_team_size(_pubs(spark, base_dir))


def sampled_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size histogram estimated from a 10% sample of publications."""
    return histograms.sampled_team_size_histogram(_pubs(spark, base_dir))


def filter_by_year_or_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows of the configured years OR journals."""
    f = histograms.filter_publications(_pubs(spark, base_dir), years=YEARS, journals=JOURNALS)
    return f.select("pub_key", "pub_type", "n_authors")


def filter_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows of the configured years."""
    f = histograms.filter_publications(_pubs(spark, base_dir), years=YEARS)
    return f.select("pub_key", "pub_type", "n_authors")


def filter_by_year_journal_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows of the configured years, journals OR months."""
    f = histograms.filter_publications(_pubs(spark, base_dir), years=YEARS, journals=JOURNALS, months=MONTHS)
    return f.select("pub_key", "pub_type", "n_authors")


# --------------------------------------------------------------------------- versions and the change feed


def publication_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule."""
    return versions.validation_report(read_publications(spark, base_dir))


def duplicate_publication_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys on two or more rows, with distinct versions and mdate range."""
    return versions.duplicate_keys(read_publications(spark, base_dir))


def latest_publication_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per key, written as a table; returns the written table."""
    out = run_folder(spark, "latest-versions")
    versions.latest_versions(read_publications(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def apply_record_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The publications after the change feed, written as a table; returns the written table."""
    out = run_folder(spark, "merged")
    merged = versions.merge_updates(read_publications(spark, base_dir), read_record_updates(spark, base_dir))
    merged.write.parquet(out)
    return spark.read.parquet(out)


def record_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every record with its period of validity, written as a table."""
    out = run_folder(spark, "version-history")
    versions.version_history(read_record_updates(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def updated_team_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size histogram of the merged state."""
    merged = versions.merge_updates(read_publications(spark, base_dir), read_record_updates(spark, base_dir))
    return histograms.team_size_histogram(contributors.with_contributors(merged))


# --------------------------------------------------------------------------- sketches, model and exports


def approx_distinct_authors_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct normalised names per year."""
    return sketches.approx_distinct_authors_by_year(_pubs(spark, base_dir))


def approx_author_team_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile team size per normalised name."""
    return sketches.approx_author_team_size_quantiles(_pubs(spark, base_dir))


def author_team_stats_by_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size statistics per normalised name and decade, from a stored table of yearly summaries."""
    out = run_folder(spark, "yearly-summaries")
    spans.yearly_summaries(_pubs(spark, base_dir)).repartitionByRange("year", "author").write.parquet(out)
    return spans.team_stats_by_span(spark.read.parquet(out))


def heavy_hitter_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised names holding a noticeable share of all authorships."""
    return sketches.heavy_hitter_authors(_pubs(spark, base_dir))


def team_size_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team-size model trained before 2020 and evaluated per later year."""
    return model.evaluate_team_size_model(_pubs(spark, base_dir))


def tsv_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team-size histogram written as tab-separated lines, then read back as ``line``."""
    out = run_folder(spark, "tsv-export")
    reports.write_histogram(histograms.team_size_histogram(_pubs(spark, base_dir)), out)
    return reports.read_lines(spark, out)


BINNED_CSV_SCHEMA = "bin string, lower int, upper int, n_publications bigint"
AUTHOR_STATS_CSV_SCHEMA = (
    "author string, venue string, is_total boolean, min_size int, max_size int, mean_size double, median_size double"
)


def csv_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The binned team-size histogram written as one CSV file with header, then read back."""
    out = run_folder(spark, "csv-export")
    reports.write_csv(histograms.binned_team_size_histogram(_pubs(spark, base_dir)).orderBy("lower"), out)
    return reports.read_csv(spark, out, BINNED_CSV_SCHEMA).orderBy("lower")


def author_stats_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team-size statistics per author and venue as CSV files, then read back."""
    out = run_folder(spark, "author-stats-csv")
    reports.write_csv(authors.author_team_stats_by_venue(_pubs(spark, base_dir)), out, single_file=False)
    return reports.read_csv(spark, out, AUTHOR_STATS_CSV_SCHEMA)


# --------------------------------------------------------------------------- co-author network


def coauthor_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of the co-author network."""
    return graph.connected_components(_pubs(spark, base_dir))


def person_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorship scores per person, merging the names that home pages list together."""
    return graph.person_scores(read_publications(spark, base_dir))


def collaboration_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-author hops from the most prolific name."""
    return graph.collaboration_distance(_pubs(spark, base_dir))


def coauthor_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-walk centrality in the weighted co-author network."""
    return graph.coauthor_rank(_pubs(spark, base_dir))


def related_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journals and conferences that share authors."""
    return venues.related_venues(_pubs(spark, base_dir))
