"""Communities of a graph: modularity, connectedness and names."""

from __future__ import annotations

import random

from quarry.operators.graph import communities


def found(spark, edges) -> dict:
    return {r.id: r.community for r in communities(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}


def modularity(edges, community) -> float:
    links = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    ends: dict = {}
    for v in (v for link in links for v in link):
        ends[community[v]] = ends.get(community[v], 0) + 1
    inside = sum(community[a] == community[b] for a, b in links)
    return inside / len(links) - sum((n / (2 * len(links))) ** 2 for n in ends.values())


def test_planted_groups_are_found(spark):
    rng = random.Random(3)
    edges = [(10 * rng.randrange(20) + g * 1000, 10 * rng.randrange(20) + g * 1000) for g in range(8) for _ in range(120)]
    edges += [(10 * rng.randrange(20) + rng.randrange(8) * 1000, 10 * rng.randrange(20) + rng.randrange(8) * 1000) for _ in range(60)]
    planted = {v: v // 1000 for edge in edges for v in edge}
    got = found(spark, edges + edges[:50])
    assert set(got) == {v for a, b in edges if a != b for v in (a, b)}
    assert modularity(edges, got) >= 0.97 * modularity(edges, planted)
    for name in set(got.values()):
        inside = {v for v, c in got.items() if c == name}
        assert name == min(inside)
        reached, edge = {name}, {name}
        while edge := {w for a, b in edges for v, w in ((a, b), (b, a)) if v in edge and w in inside} - reached:
            reached |= edge
        assert reached == inside


def test_separate_links_and_no_links(spark):
    assert found(spark, [(1, 2), (4, 3), (3, 4), (5, 5)]) == {1: 1, 2: 1, 3: 3, 4: 3}
    assert found(spark, [(5, 5)]) == {}
