"""Report sinks: tab-separated text folders and single CSV files.

The batch jobs write each report as a folder of ``key<TAB>value`` text lines
without a header, every file sorted by its key. Sorting happens within each
output partition, so writing never funnels a report through one task; a
report's files can be concatenated in any order and each stays sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MODE = "errorifexists"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    sort_by: Sequence[str | Column],
    mode: str = DEFAULT_MODE,
) -> None:
    """Write one text line per row, each output file sorted by ``sort_by``."""
    df.sortWithinPartitions(*sort_by).select(line.alias("value")).write.mode(mode).text(path)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def escaped(text: str | Column) -> Column:
    """Text that stays in its field and line: backslash, tab and line breaks as \\\\, \\t, \\n and \\r."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, name in (("\t", "t"), ("\n", "n"), ("\r", "r")):
        out = F.replace(out, F.lit(char), F.lit("\\" + name))
    return out


def unescaped(text: str | Column) -> Column:
    """The text that ``escaped`` was given."""

    def restored(part: Column) -> Column:
        for char, name in (("\t", "t"), ("\n", "n"), ("\r", "r")):
            part = F.replace(part, F.lit("\\" + name), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restored), "\\")


def histogram_line() -> Column:
    """``n_authors<TAB>n_publications``."""
    return F.concat(_text("n_authors"), F.lit("\t"), _text("n_publications"))


def score_line() -> Column:
    """``author<TAB>score``."""
    return F.concat(escaped("author"), F.lit("\t"), _text("score"))


def team_stats_line() -> Column:
    """``author<TAB>min,max,mean,median``."""
    stats = F.concat_ws(",", _text("min_size"), _text("max_size"), _text("mean_size"), _text("median_size"))
    return F.concat(escaped("author"), F.lit("\t"), stats)


def team_size_count_line() -> Column:
    """``author,N<TAB>count``."""
    return F.concat(escaped("author"), F.lit(","), _text("n_authors"), F.lit("\t"), _text("n_publications"))


def write_histogram(df: DataFrame, path: str, mode: str = DEFAULT_MODE) -> None:
    """A team-size histogram, lines sorted numerically by team size."""
    write_lines(df, path, histogram_line(), ["n_authors"], mode)


def write_scores(df: DataFrame, path: str, mode: str = DEFAULT_MODE) -> None:
    """Authorship scores, lines sorted by name."""
    write_lines(df, path, score_line(), ["author"], mode)


def write_team_stats(df: DataFrame, path: str, mode: str = DEFAULT_MODE) -> None:
    """Per-author team-size statistics, lines sorted by name."""
    write_lines(df, path, team_stats_line(), ["author"], mode)


def write_team_size_counts(df: DataFrame, path: str, mode: str = DEFAULT_MODE) -> None:
    """Authorships per name and team size, lines sorted by name then size."""
    write_lines(df, path, team_size_count_line(), ["author", "n_authors"], mode)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text report folder, as ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def parse_histogram_lines(lines: DataFrame) -> DataFrame:
    """Parse ``n_authors<TAB>n_publications`` lines back into a typed histogram."""
    parts = F.split(F.col("line"), "\t")
    return lines.select(
        F.get(parts, 0).cast("int").alias("n_authors"),
        F.get(parts, 1).cast("long").alias("n_publications"),
    )


#: Options for writing and reading that bring every text back as it was.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = DEFAULT_MODE, single_file: bool = True) -> None:
    """UTF-8 CSV with a header line in each file; fields holding a comma, quote or line break are quoted.

    An empty text is written as two quotes, a null as nothing. ``single_file`` brings all rows
    into one task, which suits small reports. Without it every task writes its own file, for
    reports of any size.
    """
    (df.coalesce(1) if single_file else df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report with a header line in each file against ``schema``.

    Only fields without quotes are null. Spark takes every text equal to ``nullValue`` for a
    null, so that is set to one that no report holds instead of the empty text.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue="\0null\0").schema(schema).csv(path)
