"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from sieve.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def labels(spark, edges, kind="bigint"):
    got = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len(got) == len({r["node"] for r in got})
    return {r["node"]: r["component"] for r in got}


def test_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(7, 7), (900, 900), (None, 3), (4, None)] + edges[:5]
    assert labels(spark, edges) == union_find(edges)


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    assert set(labels(spark, list(zip(order, order[1:]))).values()) == {0}


def test_hub_and_text_nodes(spark):
    edges = [("hub", f"n{i:03d}") for i in range(300)] + [("x", "y")]
    assert labels(spark, edges, "string") == union_find(edges)


def test_no_edges(spark):
    assert labels(spark, []) == {}
