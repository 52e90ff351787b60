"""From XML dump files to published reports, in one command.

    spark-submit bibstats/plans/publish.py INPUT OUTPUT --encoding ISO-8859-1

Every run writes the parsed records and its five reports into a folder of its own under ``OUTPUT/runs``. A small
file in ``OUTPUT/published``, put there by a single rename when all reports are complete, names the run
that readers see. A failed run leaves no such file, so readers keep seeing the run before it and the command can simply be
started again. Folders of failed and replaced runs stay until someone clears them.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibstats.plans.dump_jobs import MEASURES, REPORTS, run_all_reports
from bibstats.plans.queries import JOURNALS, YEARS
from bibstats.sources import reports
from bibstats.sources.xml_files import read_xml_lines

#: What to do when the output folder has published reports: refuse, publish new ones in their place, or keep them.
MODES = ("error", "overwrite", "ignore")


def _publications_of(spark: SparkSession, output: str) -> list[str]:
    """Names of the files in ``OUTPUT/published``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output}/published")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def _publish(spark: SparkSession, output: str, number: int, run: str) -> None:
    """Name ``run`` as publication ``number``; fails if another run has taken that number meanwhile."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    written, target = hadoop.Path(f"{output}/runs/{run}/name"), hadoop.Path(f"{output}/published/{number:08d}")
    files = target.getFileSystem(conf)
    out = files.create(written, False)
    out.write(bytearray(run.encode()))
    out.close()
    files.mkdirs(target.getParent())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.makeQualified(target).toUri(), conf).rename(written, target, no_options)
    except Py4JJavaError as error:
        raise FileExistsError(f"another run published to {output} at the same time") from error


def publish_reports(
    spark: SparkSession,
    source: str,
    output: str,
    encoding: str = "UTF-8",
    mode: str = "error",
    years: Iterable[object] = YEARS,
    journals: Iterable[object] = JOURNALS,
) -> None:
    """Write all five reports over the XML files at ``source`` and publish them together in ``output``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}")
    earlier = _publications_of(spark, output)
    if earlier and mode == "error":
        raise FileExistsError(f"{output} already has published reports")
    if earlier and mode == "ignore":
        return
    run = uuid.uuid4().hex
    run_all_reports(read_xml_lines(spark, source, encoding), f"{output}/runs/{run}", years=years, journals=journals)
    _publish(spark, output, int(earlier[-1]) + 1 if earlier else 1, run)


def published_folder(spark: SparkSession, output: str) -> str:
    """The folder of the run whose reports are published in ``output``."""
    names = _publications_of(spark, output)
    if not names:
        raise FileNotFoundError(f"{output} has no published reports")
    return f"{output}/runs/{spark.read.text(f'{output}/published/{names[-1]}').first().value}"


def published_numbers(spark: SparkSession, output: str) -> DataFrame:
    """report, key, measure and value of every number in the published reports."""
    folder = published_folder(spark, output)

    def numbers(report: str) -> DataFrame:
        line = F.split("line", "\t")
        values = F.split(F.get(line, 1), ",")
        named = F.array(*[F.struct(F.lit(m).alias("measure"), F.get(values, i).cast("double").alias("value")) for i, m in enumerate(MEASURES[report])])
        rows = reports.read_lines(spark, f"{folder}/{report}")
        rows = rows.select(F.lit(report).alias("report"), reports.unescaped(F.get(line, 0)).alias("key"), F.explode(named).alias("number"))
        return rows.select("report", "key", "number.*")

    return reduce(DataFrame.unionByName, map(numbers, REPORTS))


def main(arguments: list[str] | None = None) -> None:
    """Run the command; any failure ends it with an error."""
    parser = argparse.ArgumentParser(description="Write and publish the five reports over XML dump files.")
    parser.add_argument("input", help="an XML file or a folder of them")
    parser.add_argument("output", help="folder for the reports")
    parser.add_argument("--encoding", default="UTF-8", help="how the files store characters")
    parser.add_argument("--mode", choices=MODES, default="error", help="what to do about published reports")
    parser.add_argument("--years", nargs="*", default=YEARS, help="years of the filtered reports")
    parser.add_argument("--journals", nargs="*", default=JOURNALS, help="journals of the filtered histogram")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("publish reports").getOrCreate()
    publish_reports(spark, chosen.input, chosen.output.rstrip("/"), chosen.encoding, chosen.mode, chosen.years, chosen.journals)


if __name__ == "__main__":
    main()
