"""Connected components against a union-find, on shapes that are slow for plain label spreading."""

from __future__ import annotations

import random

from ledgerflow.operators.graph import connected_components


def _expected(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def _check(spark, nodes, edges):
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _expected(nodes, edges)


def test_long_chain_in_shuffled_order(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    _check(spark, order, list(zip(order, order[1:])))


def test_long_chain_in_ascending_order(spark):
    _check(spark, range(1000), [(i, i + 1) for i in range(999)])


def test_random_graph_with_repeats_and_loops(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    _check(spark, range(300), edges + edges[:20] + [(7, 7)])


def test_no_edges(spark):
    _check(spark, [3, 1], [])
