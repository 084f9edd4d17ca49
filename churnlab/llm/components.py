"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that occurs in a link.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component``.

    Alternates two steps until nothing changes.  The first links every larger
    neighbour of a node to the smallest node around it, the second does the
    same with the smaller neighbours.  Both keep the components, the number
    of links never grows, and in the end each node is linked to the smallest
    node of its component alone.  Minima are combined before the shuffle, and
    a node with very many links is an ordinary skewed join.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    state = materialize(links.select(high.alias("u"), low.alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = materialize(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by at most one per node with the same components: each
    node is linked to the smallest node that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]
