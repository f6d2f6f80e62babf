"""Groups of linked things: connected components of large graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwork.llm.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, component.

    ``links`` has the long columns a and b, in any direction; a node linked
    with itself is its own component. In each step every node moves to its
    smallest neighbour, twice over, and the links move along; at least half
    of the nodes that still have links vanish. The links stay distributed,
    and a node with very many of them is split by Spark's skew join.
    """
    nodes = scratch.save(links.select("a", "b"))
    left, moves = shrunk(nodes), []
    while not (left := scratch.save(left)).isEmpty():
        first = scratch.save(left.groupBy("high").agg(F.min("low").alias("low")))
        second = first.select(F.col("high").alias("low"), F.col("low").alias("lower"))
        move = scratch.save(first.join(second, "low", "left").select("high", F.coalesce("lower", "low").alias("to")))
        moves.append(move)
        upper = left.join(move, "high").select(F.col("to").alias("a"), "low")
        left = shrunk(upper.join(move.withColumnRenamed("high", "low"), "low", "left").select("a", F.coalesce("to", "low").alias("b")))
    found = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    for move in moves:
        found = found.join(move.withColumnRenamed("high", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return scratch.save(found)


def shrunk(links: DataFrame) -> DataFrame:
    """Each link between different nodes once, from high to low."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def merged_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links and the smallest node each is connected with:
    as many rows as nodes, however many links there are."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[u] != root[v]).any():
        u, v = u[apart], v[apart]
        low = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]
