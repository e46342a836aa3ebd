"""Connected components against a plain union-find, plus the small demo graph."""

from __future__ import annotations

import random

from adpulse.operators import graph


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _components(spark, edges, vertices=None, kind="string"):
    e = spark.createDataFrame(edges, "src {k}, dst {k}".format(k=kind))
    v = None if vertices is None else spark.createDataFrame([(x,) for x in vertices], "id " + kind)
    return {r.id: r.component for r in graph.connected_components(e, v).collect()}


def test_demo_graph_numeric_and_string(spark):
    verts = [1, 2, 5, 6, 7, 9, 16, 21, 44, 133, 138, 158]
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138),
             (5, 158), (7, 158)]
    got = _components(spark, edges, verts, kind="long")
    assert {v for v, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in got.items() if c == 5} == {5, 7, 158}
    as_text = _components(spark, [(str(a), str(b)) for a, b in edges], [str(v) for v in verts])
    assert as_text["7"] == "158" and as_text["1"] == "1"


def test_chain_cycle_hub_isolated(spark):
    chain = [("v{:04d}".format(i), "v{:04d}".format(i + 1)) for i in range(999)]
    random.Random(3).shuffle(chain)
    cycle = [("c1", "c2"), ("c2", "c3"), ("c3", "c1")]
    hub = [("h000", "h{:03d}".format(i)) for i in range(1, 200)]
    edges = chain + cycle + hub + [("z", "z")]
    verts = {x for e in edges for x in e}
    got = _components(spark, edges)
    assert got == union_find(verts, edges)
    assert set(got.values()) == {"v0000", "c1", "h000", "z"}


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(11)
    verts = ["n{}".format(i) for i in range(300)]
    edges = [(rnd.choice(verts), rnd.choice(verts)) for _ in range(220)]
    got = _components(spark, edges, verts)
    assert got == union_find(verts, edges)


def test_no_vertices(spark):
    assert _components(spark, []) == {}


def test_component_members(spark):
    comps = spark.createDataFrame([("a", "a"), ("c", "a"), ("b", "a"), ("d", "d")], "id string, component string")
    got = {r.component: (r.members, r.size) for r in graph.component_members(comps).collect()}
    assert got == {"a": (["a", "b", "c"], 3), "d": (["d"], 1)}
