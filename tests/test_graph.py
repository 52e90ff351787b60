"""Co-author network algorithms against plain single-process versions."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from pathlib import Path

import numpy as np
import pytest

from bibstats.functions import normalize_name
from bibstats.operators import contributors, graph
from bibstats.plans import queries as q
from bibstats.session import checkpoint_root
from bibstats.sources.tables import read_publications


@pytest.fixture(scope="module")
def network(spark, small_dir):
    """Rows as lists of normalised names, and the weighted adjacency, built the slow way."""
    pubs = contributors.with_contributors(read_publications(spark, small_dir))
    rows = [r.n for r in pubs.select(F_names().alias("n")).collect()]
    adj = defaultdict(Counter)
    nodes = set()
    for names in rows:
        distinct = sorted(set(names))
        nodes.update(distinct)
        for a in distinct:
            for b in distinct:
                if a != b:
                    adj[a][b] += 1
    return rows, nodes, adj


def F_names():
    from pyspark.sql import functions as F

    return F.transform("contributors", lambda x: normalize_name(x))


def test_components(spark, small_dir, network):
    _, nodes, adj = network
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        label = min(seen)
        for x in seen:
            comp[x] = (label, len(seen))
    got = {r.author: (r.component, r.component_size) for r in q.coauthor_components(spark, small_dir).collect()}
    assert got == comp


def test_distance(spark, small_dir, network):
    rows, nodes, adj = network
    counts = Counter(a for names in rows for a in names)
    source = min(counts, key=lambda a: (-counts[a], a))
    dist = {source: 0}
    todo = deque([source])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    got = {r.author: r.distance for r in q.collaboration_distance(spark, small_dir).collect()}
    assert got == dist


def test_rank(spark, small_dir, network):
    _, nodes, adj = network
    order = sorted(nodes)
    idx = {a: i for i, a in enumerate(order)}
    v = len(order)
    m = np.zeros((v, v))
    weight = np.zeros(v)
    for a, nb in adj.items():
        for b, w in nb.items():
            m[idx[b], idx[a]] += w
            weight[idx[a]] += w
    r = np.full(v, 1.0 / v)
    for _ in range(1000):
        share = np.divide(r, weight, out=np.zeros(v), where=weight > 0)
        new = 0.15 / v + 0.85 * (m @ share + r[weight == 0].sum() / v)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row.author: row.rank for row in q.coauthor_rank(spark, small_dir).collect()}
    assert set(got) == set(order)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in order:
        assert abs(got[a] - r[idx[a]]) < 1e-9, a


def test_rank_settles_in_few_rounds_and_keeps_one_on_disk(spark, small_dir):
    pubs = contributors.with_contributors(read_publications(spark, small_dir))
    earlier = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("ranks-*"))
    assert graph.coauthor_rank(pubs, max_rounds=70).count() > 0
    (folder,) = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("ranks-*")) - earlier
    assert len(list(folder.iterdir())) == 1
