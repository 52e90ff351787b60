"""Allow or block web pages by their url.

Rules for hosts and listed single urls are entries of one list. A blocked Bloom filter of
the entries lets through the few lookups that may hit one; a hash join with the entries then
removes its false positives.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has at most this many 64-bit blocks, which bounds what is broadcast to a megabyte.
FILTER_BLOCKS = 1 << 16
BITS_PER_KEY = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


#: The site rules in force; the longest that fits a url decides.
SITE_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column | str) -> Column:
    """Host of a url in lower-case ASCII letters; empty for a null or a url without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path of a url, from the end of the host up to ``?`` or ``#``; empty like ``url_host``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column | str, path: Column | str) -> Column:
    """One spelling for the urls of a page: host and path, without scheme, query and fragment."""
    return F.concat(host, F.when(F.col(path) == "", "/").otherwise(F.col(path)))


def _block_and_mask(key: str) -> tuple[Column, Column]:
    bits = F.xxhash64(F.lit(1), key)
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(BITS_PER_KEY)
    ]
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)), reduce(Column.bitwiseOR, masks)


def bloom_filter(keys: DataFrame) -> DataFrame:
    """Blocked Bloom filter of the ``key`` column: a row (block, word) for each block with a key."""
    block, mask = _block_and_mask("key")
    return keys.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("word"))


def possible_hits(lookups: DataFrame, blocks: DataFrame) -> DataFrame:
    """The rows of ``lookups`` whose ``key`` may be in the filter; none that is in it gets lost."""
    block, mask = _block_and_mask("key")
    hits = lookups.withColumns({"block": block, "mask": mask}).join(F.broadcast(blocks), "block")
    return hits.where(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask")).drop("block", "mask", "word")


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES, default: str = "allow"
) -> DataFrame:
    """Host, path, deciding rule and verdict of every page; a row for each row of ``pages``.

    ``listed`` has the columns canonical_url and verdict. The longest fitting rule decides,
    then the listing of the url itself, then ``default``. Of contradicting entries for one key
    the later verdict in the alphabet holds, so "block" beats "allow". A null url has an empty
    host and path and the default verdict. Null listings are ignored.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    places = parts.select("host", "path").distinct()
    listed = listed.where("canonical_url IS NOT NULL").groupBy(F.col("canonical_url").alias("key"))
    listed = listed.agg(F.max("verdict").alias("listed_verdict"))
    entries = [F.struct(F.lit(r.host + r.path).alias("key"), F.lit(r.verdict).alias("rule_verdict")) for r in rules]
    site_rules = pages.sparkSession.range(1).select(F.inline(F.array(*entries))) if rules else None
    keys = listed.select("key")
    blocks = bloom_filter(keys.union(site_rules.select("key")) if rules else keys)

    own = possible_hits(places.withColumn("key", canonical_url("host", "path")), blocks).join(listed, "key")
    found = own.select("host", "path", F.lit(None).cast("struct<size:int,rule:string,verdict:string>").alias("rule"), "listed_verdict")
    if rules:
        suffixes = [F.substring_index("host", ".", -n) for n in sorted({r.host.count(".") + 1 for r in rules})]
        prefixes = [F.substring("path", 1, n) for n in sorted({len(r.path) for r in rules})]
        lookups = places.withColumn("key", F.explode(F.array_distinct(F.array(*[F.concat(s, p) for s in suffixes for p in prefixes]))))
        fitting = possible_hits(lookups, blocks).join(F.broadcast(site_rules), "key")
        rule = F.struct(F.length("key").alias("size"), F.col("key").alias("rule"), F.col("rule_verdict").alias("verdict"))
        found = found.union(fitting.select("host", "path", rule, F.lit(None).cast("string")))
    found = found.groupBy("host", "path").agg(F.max("rule").alias("best"), F.max("listed_verdict").alias("listed_verdict"))
    verdict = F.coalesce("best.verdict", "listed_verdict", F.lit(default))
    return parts.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict")
    )
