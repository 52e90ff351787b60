"""Change-feed merge properties that SQL alone does not state."""

from __future__ import annotations

from pyspark.sql import functions as F

from bibstats.operators import versions
from bibstats.sources.tables import read_publications, read_record_updates


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_merge_is_idempotent(spark, odd_dir):
    pubs = read_publications(spark, odd_dir)
    feed = read_record_updates(spark, odd_dir)
    once = versions.merge_updates(pubs, feed).cache()
    twice = versions.merge_updates(once.drop("source", "update_id"), feed)
    cols = ["pub_key", *versions.FEED_COLUMNS]
    assert _rows(once.select(*cols)) == _rows(twice.select(*cols))
    once.unpersist()


def test_merge_ignores_redelivery_and_arrival_order(spark, odd_dir):
    pubs = read_publications(spark, odd_dir)
    feed = read_record_updates(spark, odd_dir)
    shuffled = feed.union(feed.where(F.col("update_id") % 3 == 0)).orderBy(F.rand(3))
    assert _rows(versions.merge_updates(pubs, feed)) == _rows(versions.merge_updates(pubs, shuffled))


def test_latest_version_prefers_newest_then_smallest_title(spark):
    schema = "pub_key string, mdate string, title string, authors array<string>"
    rows = [
        ("k", None, "a", ["x"]),
        ("k", "2020-01-01", "b", ["x"]),
        ("k", "2020-01-01", "c", ["x", "y"]),
        ("k", "2020-01-01", "b", ["x"]),
        ("j", "2019-01-01", None, ["x"]),
        ("j", "2019-01-01", "z", ["x"]),
    ]
    df = spark.createDataFrame(rows, schema).withColumn("mdate", F.col("mdate").cast("date"))
    got = {r.pub_key: (r.title, r.n_versions) for r in versions.latest_versions(df).collect()}
    assert got == {"k": ("b", 3), "j": ("z", 2)}


def test_version_history_holds_the_last_upsert_at_any_moment(spark, odd_dir):
    feed = read_record_updates(spark, odd_dir)
    by_key = {}
    for r in feed.collect():
        by_key.setdefault(r.pub_key, {})[r.changed_at, r.update_id] = (r.op, r.title)
    want = set()
    for key, changes in by_key.items():
        order = sorted(changes)
        for this, after in zip(order, [*order[1:], (None, None)]):
            if changes[this][0] == "upsert" and this[0] != after[0]:
                want.add((key, this[1], this[0], after[0], changes[this][1]))
    rows = versions.version_history(feed).select("pub_key", "update_id", "valid_from", "valid_to", "title").collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
