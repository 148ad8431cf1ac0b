"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, both long).

    Each round moves every node to the smallest node among itself and its
    neighbours and rewrites the links between the nodes that are left, so the
    graph shrinks by a constant factor until no link remains. "Smallest" is by
    a one-to-one scramble of the ids, which keeps chains of ascending ids from
    shrinking one node at a time. A component is named by a number of its own.
    Links with a null end and links from a node to itself are ignored.
    """
    links = stored(links.where("a <> b").select("a", "b"), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    placed = nodes.select("node", F.xxhash64("node").alias("at"))
    links = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(
            both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("b"))
            .select("at", F.least("at", "b").alias("to")),
            "moves",
        )
        placed = stored(
            placed.join(moves, "at", "left").select("node", F.coalesce("to", "at").alias("at")),
            "placed",
        )
        links = stored(
            links.join(moves.select(F.col("at").alias("a"), F.col("to").alias("a2")), "a")
            .join(moves.select(F.col("at").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "links",
        )
    return placed.select("node", F.col("at").alias("component"))


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest reachable index of each of ``n`` points linked by pairs ``(a[i], b[i])``."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        parent = np.arange(n)
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]
