"""Graph operators over posting edges, as iterated joins and aggregations.

* :func:`connected_components` labels every node with the least node id of
  its component.  Edges are rewired in alternating star steps: a node links
  its larger neighbours to its smallest neighbour, then its smaller ones.
  Long chains fold up in a number of rounds that grows with the logarithm of
  their length.  Each round's edges are written to the shared folder, which
  keeps plans short and survives lost executors.
* :func:`reachable_within` runs a breadth-first search for a fixed number of
  hops from one source node, keeping the shortest hop count per node.

Both move only pairs of nodes and distinct edges; no adjacency list is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import discard, shared_folder, stored


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (a, b) in both directions, without self loops."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges as (a, b) with a > b."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("m").alias("b"))))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on exactly one root that hangs on nothing."""
    parents = edges.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    if not parents.filter(F.col("low") != F.col("high")).isEmpty():
        return False
    return edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = least node id in the node's connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Repeated
    edges and self loops change nothing; an edge with a NULL end links nothing.
    """
    spark = nodes.sparkSession
    current, path = stored(_downward(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), "edges")
    while not _is_stars(current):
        following, next_path = stored(_small_star(_large_star(current)), "edges")
        discard(spark, path)
        current, path = following, next_path
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )


def reachable_within(edges: DataFrame, source, max_hops: int) -> DataFrame:
    """(node, hops): nodes reachable from ``source`` by 1..max_hops directed edges, shortest hops."""
    shared_folder(edges.sparkSession)
    e = edges.filter(F.col("dst") != F.lit(source)).select("src", "dst").distinct().checkpoint(eager=True)
    frontier = e.filter(F.col("src") == F.lit(source)).select(F.col("dst").alias("node")).distinct()
    seen = frontier.withColumn("hops", F.lit(1))
    for hop in range(2, max_hops + 1):
        nxt = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        nxt = nxt.join(seen.select("node"), "node", "left_anti").checkpoint(eager=True)
        seen = seen.unionByName(nxt.withColumn("hops", F.lit(hop)))
        frontier = nxt
    return seen.groupBy("node").agg(F.min("hops").alias("hops"))
