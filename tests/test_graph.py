"""Graph operators against brute-force computations on small graphs and the test tables."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import graph as g


def brute_pagerank(edges, iterations=10, d=0.85):
    ids = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        nxt = np.zeros(n)
        for s, t in edges:
            nxt[idx[t]] += r[idx[s]] / out[idx[s]]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (nxt + dangling / n)
    return dict(zip(ids, r))


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


SMALL = [(1, 2), (2, 3), (3, 1), (4, 5), (6, 5), (7, 7 + 1), (9, 8), (10, 1)]


def edge_frame(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_pagerank_small_graph(spark):
    got = {r.id: r.rank for r in g.pagerank(edge_frame(spark, SMALL)).collect()}
    want = brute_pagerank(SMALL)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_small_graph(spark):
    got = {r.id: r.component for r in g.connected_components(edge_frame(spark, SMALL)).collect()}
    assert got == brute_components(SMALL)


def test_components_of_a_long_chain(spark, monkeypatch):
    rounds = []
    step = g._star_round
    monkeypatch.setattr(g, "_star_round", lambda links: rounds.append(1) or step(links))
    chain = [(i + 1, i) for i in range(5000)]
    got = g.connected_components(edge_frame(spark, chain)).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 5001)]
    assert len(rounds) <= 24


def test_components_with_self_loops_nulls_and_no_edges(spark):
    rows = [(1, 1), (None, 2), (3, None), (5, 4), (5, 4)]
    got = {r.id: r.component for r in g.connected_components(edge_frame(spark, rows)).collect()}
    assert got == {1: 1, 4: 4, 5: 4}
    assert g.connected_components(edge_frame(spark, [])).count() == 0


def test_degrees_law(spark):
    rows = g.degrees(edge_frame(spark, SMALL)).collect()
    assert sum(r.in_degree for r in rows) == sum(r.out_degree for r in rows) == len(SMALL)


def test_hot_vertices_are_salted_and_results_unchanged(spark):
    # A made-up star: vertex 1 follows and is followed by many others.
    star = [(1, i) for i in range(2, 400)] + [(i, 1) for i in range(2, 200)] + [(500, 501), (501, 502)]
    edges = edge_frame(spark, star)
    assert g._hot_vertices(edges.groupBy("src").agg(g.F.count(g.F.lit(1)).alias("n")), "src", "n", 8) == ([1], 6)
    got = {r.id: r.rank for r in g.pagerank(edges).collect()}
    want = brute_pagerank(star)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12
    comps = {r.id: r.component for r in g.connected_components(edges).collect()}
    assert comps == brute_components(star)
