"""Connected components of an undirected graph, by repeated contraction.

Each pass points every node at its least neighbour, replaces the edges by
those between the nodes pointed at, and goes on until no edge is left. "Least"
means least after an exclusive or with a number that changes with the pass, so
a chain of ascending ids contracts as fast as any other graph. The pointers
are then followed back from the last pass to the first.

Everything is a grouped minimum (combined before it is shuffled) or an
equi-join, whose skewed partitions Spark splits; no component is ever gathered
in one task or on the driver.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``, both BIGINT).

    Two nodes have the same root exactly when a path of edges joins them; the
    root is one of the component's nodes. Repeated edges, loops and edges with
    a null end are allowed and change nothing; a node whose only edges are
    loops or have a null end is left out.
    """
    order = random.Random(20)
    passes = []
    left = stored(spark, _plain(edges), "edges")
    while not left.isEmpty():
        mask = F.lit(order.getrandbits(63))
        ends = left.union(left.select("b", "a"))
        least = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("m"))
        to = stored(
            spark,
            least.select(
                F.col("a").alias("node"),
                F.least(F.col("m"), F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("parent"),
            ),
            "parents",
        )
        passes.append(to)
        moved = left.join(to.toDF("a", "pa"), "a").join(to.toDF("b", "pb"), "b")
        left = stored(spark, _plain(moved.select(F.col("pa").alias("a"), F.col("pb").alias("b"))), "edges")
    if not passes:
        return spark.createDataFrame([], "node long, root long")
    roots = passes.pop().toDF("node", "root")
    while passes:
        roots = (
            passes.pop()
            .join(roots.toDF("parent", "root"), "parent", "left")
            .select("node", F.coalesce("root", "parent").alias("root"))
        )
    return stored(spark, roots, "roots")


def _plain(edges: DataFrame) -> DataFrame:
    """Each edge once, from its lower to its higher end; loops and null ends go."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spanning_edges(pairs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer edges with the same components, for pairs found within one task.

    ``pairs`` (m by 2) holds indices below ``n``; the result ties every linked
    index to the least one of its component, at most ``n - 1`` edges in all.
    """
    low = np.arange(n)
    a, b = pairs[:, 0], pairs[:, 1]
    while True:
        least = np.minimum(low[a], low[b])
        before = low.copy()
        for ends in (a, b, before[a], before[b]):
            np.minimum.at(low, ends, least)
        low = low[low]
        if np.array_equal(low, before):
            break
    tied = np.flatnonzero(low != np.arange(n))
    return low[tied], tied
