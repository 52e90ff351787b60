"""Streaming jobs fed in pieces, stopped and restarted, against their batch answers.

The change feed of the odd tables is cut into files that arrive one after the
other; each run of a job processes what has arrived (one file per micro-batch)
and stops, and the next run restarts from the checkpoint. After the last file
and one more run with nothing new, every job's output must equal its DuckDB
reference SQL over the whole feed.
"""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import diff
from pyspark.errors import StreamingQueryException

from bibstats.operators.authors import author_team_stats
from bibstats.operators.contributors import with_contributors
from bibstats.plans.sql import reference_sql
from bibstats.sources import dump
from bibstats.sources.tables import read_dump_lines, read_publications, table_path
from bibstats.streaming import collaborations
from bibstats.streaming import feed as fs
from bibstats.streaming import ingest

PIECES = 4


def _feed_pieces(base: str, reverse: bool = False) -> list:
    table = pq.read_table(table_path(base, "record_updates"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("update_id", "ascending")]))
    step = -(-table.num_rows // PIECES)
    pieces = [table.slice(i * step, step) for i in range(PIECES)]
    return pieces[::-1] if reverse else pieces


def _arrive_and_run(pieces, folder, run) -> None:
    """Write the pieces two at a time, running the job after each arrival and once more at the end."""
    folder.mkdir()
    for i, piece in enumerate(pieces):
        pq.write_table(piece, folder / f"part-{i:03d}.parquet")
        if i % 2 == 1 or i == len(pieces) - 1:
            run()
    run()


def _feed(spark, folder):
    return fs.read_feed(spark, str(folder), max_files_per_trigger=1)


@pytest.mark.parametrize("reverse", [False, True])
def test_landing_and_quarantine_are_exactly_once(spark, odd_dir, tmp_path, reverse):
    feed_dir, out = tmp_path / "feed", str(tmp_path)

    def run():
        fs.land_changes(_feed(spark, feed_dir), f"{out}/landed", f"{out}/ck-landed").awaitTermination()
        fs.quarantine_late_changes(_feed(spark, feed_dir), f"{out}/late", f"{out}/ck-late").awaitTermination()

    _arrive_and_run(_feed_pieces(odd_dir, reverse), feed_dir, run)
    landed = spark.read.schema(fs.FEED_SCHEMA).parquet(f"{out}/landed")
    assert diff(landed, odd_dir, reference_sql("stream_deduplicated_updates")) is None
    late = spark.read.parquet(f"{out}/late")
    assert diff(late, odd_dir, reference_sql("stream_late_update_quarantine")) is None


def test_landing_with_a_redelivery_window(spark, odd_dir, tmp_path):
    feed_dir, out = tmp_path / "feed", str(tmp_path)

    def run():
        q = fs.land_changes(_feed(spark, feed_dir), f"{out}/landed", f"{out}/ck", redelivery_window="30 days")
        q.awaitTermination()

    _arrive_and_run(_feed_pieces(odd_dir), feed_dir, run)
    landed = spark.read.schema(fs.FEED_SCHEMA).parquet(f"{out}/landed")
    assert diff(landed, odd_dir, reference_sql("stream_deduplicated_updates")) is None


@pytest.mark.parametrize("reverse", [False, True])
def test_daily_counts_hold_all_on_time_changes(spark, odd_dir, tmp_path, reverse):
    feed_dir, out = tmp_path / "feed", str(tmp_path)

    def run():
        fs.daily_change_counts(_feed(spark, feed_dir), f"{out}/daily", f"{out}/ck").awaitTermination()

    _arrive_and_run(_feed_pieces(odd_dir, reverse), feed_dir, run)
    days = fs.read_daily_counts(spark, f"{out}/daily")
    assert diff(days, odd_dir, reference_sql("stream_daily_change_counts")) is None
    final = set(fs.read_daily_counts(spark, f"{out}/daily", final_only=True).collect())
    last = max(r.day for r in days.collect())
    assert final == {r for r in days.collect() if (last - r.day).days >= 2}
    published = fs.read_final_days(spark, f"{out}/daily").collect()
    assert sorted((r.day, r.op) for r in published) == sorted({(r.day, r.op) for r in final})
    if not reverse:
        assert set(published) == final


@pytest.mark.parametrize("reverse", [False, True])
def test_new_collaborations_are_reported_once(spark, odd_dir, tmp_path, reverse):
    feed_dir, out = tmp_path / "feed", str(tmp_path)
    pubs = read_publications(spark, odd_dir)

    def run():
        collaborations.new_collaborations(_feed(spark, feed_dir), pubs, f"{out}/pairs", f"{out}/ck").awaitTermination()

    _arrive_and_run(_feed_pieces(odd_dir, reverse), feed_dir, run)
    pairs = collaborations.read_new_collaborations(spark, f"{out}/pairs")
    assert diff(pairs, odd_dir, reference_sql("stream_new_collaborations")) is None
    assert pairs.count() > 0
    # Known pairs are written where they are listed, without a shuffle that would tell repeated ones apart.
    known = spark.read.parquet(f"{out}/pairs/known")
    assert known.count() > known.distinct().count()


def test_a_batch_that_fails_midway_loses_no_key(spark, odd_dir, tmp_path, monkeypatch):
    feed_dir, out = tmp_path / "feed", str(tmp_path)
    write, written = fs.write_batch, []

    def write_half(rows, table, batch_id):
        written.append(batch_id)
        if len(written) == 2:
            write(rows.where("update_id % 2 = 0"), table, batch_id)
            raise OSError("made-up failure")
        write(rows, table, batch_id)

    monkeypatch.setattr(fs, "write_batch", write_half)
    feed_dir.mkdir()
    for i, piece in enumerate(_feed_pieces(odd_dir)):
        pq.write_table(piece, feed_dir / f"part-{i}.parquet")
    with pytest.raises(StreamingQueryException):
        fs.current_publications(_feed(spark, feed_dir), f"{out}/current", f"{out}/ck").awaitTermination()
    fs.current_publications(_feed(spark, feed_dir), f"{out}/current", f"{out}/ck").awaitTermination()
    assert written == [0, 1, 1, 2, 3]
    assert diff(fs.read_current(spark, f"{out}/current"), odd_dir, reference_sql("stream_current_publications")) is None


def test_replaced_and_deleted_records_are_taken_back(spark, tmp_path):
    # Made-up changes of one key: a version, a newer one, a late older one and a delete.
    rows = [
        (1, "k", "upsert", "2026-01-01 00:00:00", "2026-01-01 00:00:01", "article", ["a", "b"]),
        (2, "k", "upsert", "2026-01-02 00:00:00", "2026-01-02 00:00:01", "article", ["c"]),
        (0, "k", "upsert", "2025-12-31 00:00:00", "2026-01-03 00:00:00", "article", ["z", "y", "x"]),
        (3, "k", "delete", "2026-01-04 00:00:00", "2026-01-04 00:00:01", None, None),
    ]
    src = spark.createDataFrame(
        rows, "update_id bigint, pub_key string, op string, c string, r string, pub_type string, authors array<string>"
    ).selectExpr(
        "update_id", "pub_key", "op", "timestamp(c) AS changed_at", "timestamp(r) AS received_at",
        "CAST(NULL AS date) AS mdate", "pub_type", "CAST(NULL AS string) AS title", "authors",
        "CAST(NULL AS array<string>) AS editors", "CAST(NULL AS array<string>) AS years",
        "CAST(NULL AS array<string>) AS journals", "CAST(NULL AS array<string>) AS booktitles",
    )
    feed_dir, out = tmp_path / "feed", str(tmp_path)
    feed_dir.mkdir()
    seen = []
    for i, row in enumerate(rows):
        pq.write_table(src.where(f"update_id = {row[0]}").toArrow(), feed_dir / f"p{i}.parquet")
        fs.live_totals(_feed(spark, feed_dir), f"{out}/live", f"{out}/ck").awaitTermination()
        scores = {r.author: r.score for r in fs.read_live_scores(spark, f"{out}/live").collect()}
        seen.append((scores, [tuple(r) for r in fs.read_live_histogram(spark, f"{out}/live").collect()]))
    # The late older version (id 0) changes nothing; the delete takes back the last kept version.
    assert seen == [({"a": 0.625, "b": 0.375}, [(2, 1)]), ({"c": 1.0}, [(1, 1)]), ({"c": 1.0}, [(1, 1)]), ({}, [])]


def test_incremental_ingest_parses_each_file_once(spark, small_dir, tmp_path):
    lines = pq.read_table(table_path(small_dir, "dump_lines"))
    names = pc.unique(lines["file_name"]).to_pylist()
    # A second made-up file: the same dump under another name, so records repeat across files.
    copy = lines.set_column(
        lines.schema.get_field_index("file_name"), "file_name", pc.binary_join_element_wise(lines["file_name"], "-copy.xml", "")
    )
    # The copy arrives in two parts that cut a record, then its first part arrives again.
    cut = copy.num_rows // 2
    pieces = [lines.filter(pc.equal(lines["file_name"], n)) for n in names] + [copy[:cut], copy[cut:], copy[:cut]]
    arrive, out = tmp_path / "arrive", str(tmp_path)

    def run():
        stream = ingest.read_arriving_lines(spark, str(arrive), max_files_per_trigger=1)
        ingest.incremental_dump_ingest(stream, f"{out}/tables", f"{out}/ck").awaitTermination()

    arrive.mkdir()
    for i, piece in enumerate(pieces):
        pq.write_table(piece, arrive / f"file-{i:03d}.parquet")
        run()
    run()
    every = spark.read.parquet(str(arrive)).distinct()
    expected = sorted(map(tuple, dump.parse_dump_publications(every).collect()), key=repr)
    got = sorted(map(tuple, ingest.read_ingested(spark, f"{out}/tables").collect()), key=repr)
    assert got == expected
    assert len(got) == 2 * read_dump_lines(spark, small_dir).transform(dump.parse_dump_publications).count()
    bad = sorted(map(tuple, ingest.read_ingested(spark, f"{out}/tables", "quarantine").collect()), key=repr)
    assert bad == sorted(map(tuple, dump.quarantine_bad_records(every).collect()), key=repr)
