"""Connected components of large graphs by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstat.llm.storage import stored


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges, and a hash that changes with any of them."""
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("node", "root")), F.lit(0))).first())


def _with_smallest(pairs: DataFrame, parts: int) -> DataFrame:
    """Pairs of ``node`` and ``root`` with the smallest root of the node.

    The roots of a node are dealt out in parts. Only one row for each part
    meets at the node, so one with very many neighbours is spread over tasks.
    """
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("root"), F.lit(parts)))
    smallest = (pairs.groupBy("node", "part").agg(F.min("root").alias("least"))
                .select("node", "part", F.min("least").over(Window.partitionBy("node")).alias("smallest")))
    return pairs.join(smallest, ["node", "part"]).drop("part")


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The smallest reachable node of every linked node: columns ``node`` and ``component``.

    Each pass points all neighbours of a node at the smallest of them, first
    towards larger and then towards smaller nodes, until nothing changes.
    """
    edges = stored(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before and now[0]:
        parts = int(now[0] ** 0.5 / 8) + 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        outward = (_with_smallest(both, parts).where("root > node")
                   .select(F.col("root").alias("node"), F.least("smallest", "node").alias("root")).distinct())
        inward = (_with_smallest(outward, parts)
                  .select(F.explode(F.array("node", "root")).alias("node"), F.col("smallest").alias("root"))
                  .where("node != root").distinct())
        edges = stored(inward, "edges")
        before, now = now, _state(edges)
    return edges.withColumnRenamed("root", "component")


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the labels of linked rows; a label is the smallest row of its component."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(labels, high, low)
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further
