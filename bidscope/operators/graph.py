"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.session import shared_dir


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges without loops and repeats, each stored once as (high, low)."""
    return edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).filter(
        F.col("high") != F.col("low")).distinct()


def _link_to_smallest(neighbours: DataFrame) -> DataFrame:
    """(node, other) rows to (other, smallest of the node's group) edges."""
    smallest = neighbours.groupBy("node").agg(F.min(F.least("node", "other")).alias("root"))
    return neighbours.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest of node and neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    linked = _link_to_smallest(both).filter(F.col("other") > F.col("node"))
    return _distinct_edges(linked.select(F.col("other").alias("src"), F.col("root").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    linked = _link_to_smallest(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    return _distinct_edges(
        linked.select(F.col("other").alias("src"), F.col("root").alias("dst")).unionByName(
            linked.select(F.col("node").alias("src"), F.col("root").alias("dst"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) to one row per node: (node, component).

    ``component`` is the smallest node that can be reached. Alternates large-star and
    small-star steps until the edge list no longer changes, which takes a number of
    rounds that grows with the logarithm of the graph, also for long chains. The
    minimum per node is combined before the shuffle and joined back, so a hub with
    very many neighbours is split like any skewed join key. Each round's edges go to
    the shared checkpoint folder. Edges with a NULL end are ignored; a node whose only
    edge is a loop is its own component.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    current, before = _distinct_edges(edges).checkpoint(), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("high").alias("node"), F.col("low").alias("_root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("_root", "node").alias("component"))
