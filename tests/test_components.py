"""Connected components against union-find."""

from __future__ import annotations

import random

from geoheat.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_random_graph(spark):
    rng = random.Random(11)
    nodes = list(range(400))
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(100, 180)]           # a long chain
    ndf = spark.createDataFrame([(n,) for n in nodes], "node BIGINT")
    edf = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_no_edges(spark):
    ndf = spark.createDataFrame([(1,), (2,)], "node BIGINT")
    edf = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    assert {r.node: r.component for r in connected_components(ndf, edf).collect()} == {1: 1, 2: 2}
