"""Pairs within each number of links, against a breadth-first search."""

from __future__ import annotations

import random

from quarry.operators import graph
from quarry.operators.graph import separation


def searched(edges) -> dict:
    near: dict = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict = {}
    for start in near:
        seen, edge, step = {start}, {start}, 0
        while edge := {v for u in edge for v in near[u]} - seen:
            seen, step = seen | edge, step + 1
            found[step] = found.get(step, 0) + len(edge)
    total, out = 0, {}
    for step in sorted(found):
        total += found[step]
        out[step] = total // 2
    return out


def measured(spark, edges) -> dict:
    return {r.distance: r.pairs for r in separation(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}


def test_small_graphs_are_counted_exactly(spark):
    chain = [(1, 2), (2, 3), (3, 2), (3, 4), (4, 4), (4, 5), (9, 8), (9, 8)]
    assert measured(spark, chain) == searched(chain) == {1: 5, 2: 8, 3: 10, 4: 11}
    assert measured(spark, [(1, 1)]) == {}


def test_estimates_stay_close_with_a_vertex_linked_to_a_third(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(4000)] + [(0, v) for v in range(1, 3000, 3)]
    got, want = measured(spark, edges), searched(edges)
    assert max(got) <= max(want) and got[1] == want[1]
    assert all(abs(got[d] - want[d]) <= 0.1 * want[d] for d in got)
    assert want[max(got)] >= 0.9 * want[max(want)]
    assert list(got.values()) == sorted(got.values())


def test_whole_components_are_counted_exactly(spark):
    chains = [(10 * c + k, 10 * c + k + 1) for c in range(1500) for k in range(2)]
    assert measured(spark, chains) == {1: 3000, 2: 4500}


def test_little_is_stored_for_a_vertex_that_reaches_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "work_dir", lambda spark, purpose: str(tmp_path / purpose))
    rng = random.Random(7)
    measured(spark, [(rng.randrange(3000), rng.randrange(3000)) for _ in range(18000)])
    stored = sum(f.stat().st_size for f in (tmp_path / "separation" / "reach-3").glob("*.parquet"))
    assert 0 < stored < 3000 * 800
