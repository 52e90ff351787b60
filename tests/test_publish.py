"""The command from XML files to published reports. The records are made up for the test."""

from __future__ import annotations

import pytest

from bibstats.plans import publish
from bibstats.sources import reports

RECORD = '<article key="k/{n}"><author>{a}</author><author>Ann&#9;Lee</author><year>2020</year><journal>J</journal></article>\n'


def write_dump(path, names):
    body = "".join(RECORD.format(n=i, a=a) for i, a in enumerate(names))
    path.write_bytes(f'<?xml version="1.0"?>\n<bibliography>\n{body}<article key="k/bad"><author>X</title></article>\n</bibliography>'.encode("ISO-8859-1"))


def numbers(spark, output):
    return {(r.report, r.key, r.measure): r.value for r in publish.published_numbers(spark, output).collect()}


def test_reports_are_published_together_or_not_at_all(spark, tmp_path, monkeypatch):
    source, output = tmp_path / "dump.xml", str(tmp_path / "out")
    write_dump(source, ["Jörg", "Bo"])
    command = [str(source), output, "--encoding", "ISO-8859-1", "--years", "2020", "--journals"]

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(reports, "write_team_stats", fail)
        with pytest.raises(OSError):
            publish.main(command)
    with pytest.raises(FileNotFoundError):
        publish.published_folder(spark, output)

    publish.main(command)
    got = numbers(spark, output)
    assert got["team_size_histogram", "2", "n_publications"] == got["filtered_team_size_histogram", "2", "n_publications"] == 2
    assert got["authorship_scores", "Jörg", "score"] == 0.625 and got["authorship_scores", "Ann\tLee", "score"] == 0.75
    assert got["author_team_stats", "ann\tlee", "median_size"] == got["filtered_author_team_stats", "bo", "mean_size"] == 2
    assert len(got) == 1 + 3 + 1 + 12 + 12
    assert spark.read.parquet(f"{publish.published_folder(spark, output)}/quarantine").count() == 1

    with pytest.raises(FileExistsError):
        publish.main(command)
    write_dump(source, ["Cy"])
    publish.main([*command, "--mode", "ignore"])
    assert numbers(spark, output) == got
    publish.main([*command, "--mode", "overwrite"])
    assert numbers(spark, output)["team_size_histogram", "2", "n_publications"] == 1
    with pytest.raises(FileExistsError):
        publish._publish(spark, output, 2, publish.published_folder(spark, output).rsplit("/", 1)[1])
