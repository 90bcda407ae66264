"""Graph jobs against brute-force versions on small hand-built and stored networks."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from flightstats.operators.graph import connected_components, pagerank, reachable_hops
from flightstats.plans import network
from flightstats.plans.sql import reference_sql
from tests.helpers import duckdb_rows

# A small directed network made up for the test, with a self loop, a dangling node (EEE), a second
# component and a repeated edge.
EDGES = [("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "AAA"), ("CCC", "EEE"), ("AAA", "AAA"),
         ("XXX", "YYY"), ("YYY", "ZZZ"), ("AAA", "BBB")]


def brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen, result = set(), {}
    for start in sorted(adj):
        if start in seen:
            continue
        comp, queue = [], deque([start])
        seen.add(start)
        while queue:
            v = queue.popleft()
            comp.append(v)
            for w in adj[v]:
                if w not in seen:
                    seen.add(w)
                    queue.append(w)
        for v in comp:
            result[v] = (min(comp), len(comp))
    return result


def brute_hops(edges, start):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    hops, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        for w in adj[v]:
            if w not in hops:
                hops[w] = hops[v] + 1
                queue.append(w)
    return hops


def brute_pagerank(weighted, damping=0.85):
    nodes = sorted({a for a, _, _ in weighted} | {b for _, b, _ in weighted})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in weighted:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    # Solve score = (1 - d)/N + d * P^T score exactly.
    a = np.eye(n) - damping * p.T
    score = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, score / score.sum()))


def test_components_match_union_find(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = brute_components(EDGES)
    assert got == {v: c for v, (c, _) in want.items()}


def test_hops_match_breadth_first_search(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    nodes = spark.createDataFrame([(v,) for e in EDGES for v in e], "node string")
    got = {r.node: r.hops for r in reachable_hops(df, "BBB", nodes).collect()}
    assert got == brute_hops(EDGES, "BBB")


def test_hops_from_unknown_start_is_empty(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    nodes = spark.createDataFrame([(v,) for e in EDGES for v in e], "node string")
    assert reachable_hops(df, "QQQ", nodes).count() == 0


def test_pagerank_matches_linear_solve(spark):
    weighted = [(a, b, float(w)) for (a, b), w in
                {e: EDGES.count(e) for e in EDGES}.items()]
    df = spark.createDataFrame(weighted, "src string, dst string, w double")
    got = {r.node: r.score for r in pagerank(df).collect()}
    want = brute_pagerank(weighted)
    assert set(got) == set(want)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def _stored_edges(source, where="TRUE"):
    sql = reference_sql("read_extracted_records").replace(
        "SELECT * FROM flights",
        f"SELECT origin, dest, cancelled FROM flights WHERE length(origin) = 3 AND length(dest) = 3 AND {where}",
    )
    return [(o, d) for o, d, _ in duckdb_rows(source, sql)[1]]


@pytest.fixture(params=["small", "odd"])
def stored(request, small_source, odd_source):
    return small_source if request.param == "small" else odd_source


def test_route_components_on_stored_tables(spark, stored):
    edges = _stored_edges(stored)
    want = brute_components(edges)
    got = {r.airport: (r.component, r.size) for r in network.route_network_components(spark, stored).collect()}
    assert got == want


def test_airport_hops_on_stored_tables(spark, stored):
    edges = _stored_edges(stored, "coalesce(cancelled <> 1, true)")
    all_edges = _stored_edges(stored)
    start = max(sorted({v for e in all_edges for v in e}),
                key=lambda v: sum(1 for e in all_edges for x in e if x == v))
    got = {r.airport: r.hops for r in network.airport_hops_from_origin(spark, stored, start).collect()}
    assert got == brute_hops(edges, start)


def test_airport_pagerank_on_stored_tables(spark, stored):
    edges = _stored_edges(stored)
    counts = defaultdict(float)
    for e in edges:
        counts[e] += 1
    want = brute_pagerank([(a, b, w) for (a, b), w in counts.items()])
    got = {r.airport: r.score for r in network.airport_pagerank(spark, stored).collect()}
    assert set(got) == set(want)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, abs=1e-10)
