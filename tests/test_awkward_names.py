"""Names with tabs, line breaks and rare separators, and tags that break at a line end."""

from __future__ import annotations

from pyspark.sql import functions as F

from bibstats.functions.columns import normalize_name
from bibstats.operators.contributors import with_contributors
from bibstats.sources import reports
from bibstats.sources.dump import parse_dump_publications


def test_scores_of_any_name_read_back(spark, tmp_path):
    names = ["plain", "a\tb", "a\nb", "a\r\nb", "back\\slash", "\\n", "\\\\t\n", ""]
    path = str(tmp_path / "scores")
    reports.write_scores(spark.createDataFrame([(n, 1.0) for n in names], "author string, score double"), path)
    lines = reports.read_lines(spark, path)
    assert lines.count() == len(names)
    read = lines.select(reports.unescaped(F.split("line", "\t")[0]).alias("author")).collect()
    assert sorted(r.author for r in read) == sorted(names)


def test_inner_space_before_a_final_line_separator_stays(spark):
    df = spark.createDataFrame([("A  ",), ("B \u0085",), (" C \n",)], "name string")
    assert [r[0] for r in df.select(normalize_name("name")).collect()] == ["a  ", "b \u0085", "c"]


def test_start_tag_that_breaks_after_its_name(spark):
    text = ["<bibliography>", "<article", 'key="a/1">', "<author>A</author></article><book", ' key="b/2"><editor>B</editor></book>', "</bibliography>"]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, text string")
    assert {r.pub_key for r in parse_dump_publications(lines).collect()} == {"a/1", "b/2"}
