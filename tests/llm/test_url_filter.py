"""The url filter against a plain-Python judge over made-up urls."""

from __future__ import annotations

import itertools
import re

from bibstats.llm.url_filter import SITE_RULES, bloom_filter, judge_urls, possible_hits


def plain_verdict(url, listed):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    if best:
        return host, path, best.host + best.path, best.verdict
    return host, path, None, listed.get(host + (path or "/"), "allow")


def made_up_urls():
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "myexample.com", "com", "x.net", "net", "b.org", "É.org", "", "b.org:80"]
    paths = ["", "/", "/en/", "/en", "/es/1", "/fr/?q=://y.com/en/", "/de/#/en/", "?/en/", "/En/", "/x\ny"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    return [*urls, None, "", "no scheme", "://", "a://b://c/d", "http://" + "a." * 20_000 + "net/es/"]


def test_matches_plain_judge(spark):
    listed = {"b.org/": "block", "b.org/de/": "block", "x.net/": "block", "/": "block"}
    urls = made_up_urls() * 2
    pages = spark.createDataFrame([(i, u, "com/") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    listing = spark.createDataFrame([*listed.items(), ("b.org/", "allow"), (None, "block")], "canonical_url string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listing).collect()}
    assert got == {i: plain_verdict(u, listed) for i, u in enumerate(urls)}


def test_filter_loses_no_key_and_stops_most_others(spark):
    keys = spark.range(3000).selectExpr("concat('k', id) AS key")
    assert possible_hits(keys, bloom_filter(keys)).count() == 3000
    others = spark.range(20_000).selectExpr("concat('other', id) AS key")
    assert possible_hits(others, bloom_filter(keys)).count() < 600


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://b.org/")], "page_id long, url string")
    listing = spark.createDataFrame([], "canonical_url string, verdict string")
    assert judge_urls(pages.limit(0), listing).count() == 0
    assert judge_urls(pages, listing, rules=()).collect()[0].verdict == "allow"
