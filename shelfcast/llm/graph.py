"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import shared_dir


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of one comparison block as stars: every node with its component's smallest node.

    Keeps who is connected with whom, in fewer edges than there are nodes.
    """
    nodes, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = places[:len(left)], places[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[new]]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node among it and its neighbours."""
    both = edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    if larger:
        both = both.unionByName(edges.select(F.col("a").alias("node"), F.col("b").alias("near")))
    # The checkpoint cuts the lineage, and leaves the join free to split a node with very many neighbours.
    least = both.groupBy("node").agg(F.min("near").alias("least")).checkpoint()
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = both.join(least, "node")
    if larger:
        moved = joined.where("near > node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        moved = joined.select(F.col("least").alias("a"), F.col("near").alias("b")).union(
            least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.where("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest reachable node.

    Alternates large-star and small-star steps until they change nothing.
    Nodes without an edge to another node are not returned.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                edges.select("a", "a").distinct())
        seen = state
        edges = _towards_smallest(_towards_smallest(edges, larger=True).checkpoint(), larger=False).checkpoint()
