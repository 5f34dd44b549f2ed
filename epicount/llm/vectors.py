"""Near-duplicate vectors of one label, found through an inverted multi-index.

Vectors are scaled to length one and cut in half; each half has its own small
codebook, and the pairs of nearest codewords form a grid of cells, in which
every vector has its place. To find its neighbours a vector visits cells from
the nearest on, merging the two halves' sequences of codewords by their joint
distance, until the cells left could hold no more than a set share of its
neighbours. In each cell all vectors are compared in double precision, block
by block, and only counts and a few connecting edges leave the task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import stored
from epicount.llm.components import connected_components, spanning_edges
from epicount.sources.tables import read_table

SAMPLE = 20_000  # vectors that the codebooks are fitted to, at most
PER_CELL = 64  # vectors of the largest label that a cell should hold
MOST_CODEWORDS = 512
BLOCK = 512  # vectors of a cell compared with as many others by one call


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype("f8")
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _squares(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of rows to codewords."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ words.T + (words * words).sum(1), 0)


def codebook(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """At most ``k`` codewords for the rows of ``x``, by k-means."""
    words = np.unique(x[rng.choice(len(x), min(k, len(x)), replace=False)], axis=0)
    for _ in range(rounds):
        own = _squares(x, words).argmin(1)
        sums = np.zeros_like(words)
        np.add.at(sums, own, x)
        used = np.bincount(own, minlength=len(words))
        words = np.where(used[:, None] > 0, sums / np.maximum(used, 1)[:, None], words)
    return np.unique(words, axis=0)


@dataclass
class MultiIndex:
    """Codebooks of both halves and how far a visit has to go."""

    words: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0  # squared distance to the farthest cell worth a visit

    def gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the least squared distance of each vector to each codeword's region.

        The region of the nearest codeword has distance zero; another begins at
        the plane midway between the two codewords.
        """
        half, found = self.words[0].shape[1], []
        for x, words in zip((vectors[:, :half], vectors[:, half:]), self.words):
            squares = _squares(x, words)
            nearest = squares.argmin(1)
            apart = np.sqrt(_squares(words, words))[nearest]
            gap = (squares - squares.min(1, keepdims=True)) / (2 * np.maximum(apart, 1e-12))
            gap[np.arange(len(x)), nearest] = 0
            found.append(gap * gap)
        return found

    def home(self, gaps: list[np.ndarray]) -> np.ndarray:
        """Number of the cell that each vector lies in."""
        return gaps[0].argmin(1) * len(self.words[1]) + gaps[1].argmin(1)

    def visits(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Cells in the order of their distance to one vector, as far as ``reach``."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        near, far = first[a].tolist(), second[b].tolist()
        queue = [(near[0] + far[0], 0, 0)]
        while queue and queue[0][0] <= self.reach:
            _, i, j = heapq.heappop(queue)
            yield int(a[i]) * len(b) + int(b[j])
            if j + 1 < len(far):
                heapq.heappush(queue, (near[i] + far[j + 1], i, j + 1))
            if not j and i + 1 < len(near):
                heapq.heappush(queue, (near[i + 1] + far[0], i + 1, 0))

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, least_cosine: float, recall: float) -> MultiIndex:
        """Fit the codebooks, and the reach at which the target recall is met.

        The reach is measured on made neighbours: each sampled vector is turned
        by the largest angle allowed, half of them in any direction and half
        within one half of the vector, and its distance to the cell it comes to
        lie in is noted. ``recall`` 1 visits every cell that could hold one.
        """
        rng = np.random.default_rng(11)
        half = -(-sample.shape[1] // 2)
        index = cls((codebook(sample[:, :half], codewords, rng), codebook(sample[:, half:], codewords, rng)))
        if recall >= 1:
            index.reach = 2 - 2 * least_cosine + 1e-9
            return index
        sides = rng.standard_normal(sample.shape)
        sides[::4, half:] = 0
        sides[1::4, :half] = 0
        sides -= np.einsum("ij,ij->i", sides, sample)[:, None] * sample
        sides /= np.maximum(np.linalg.norm(sides, axis=1, keepdims=True), 1e-12)
        turned = least_cosine * sample + np.sqrt(1 - least_cosine**2) * sides
        there, gaps, at = index.home(index.gaps(turned)), index.gaps(sample), np.arange(len(sample))
        n = len(index.words[1])
        index.reach = float(np.quantile(gaps[0][at, there // n] + gaps[1][at, there % n], recall)) + 1e-12
        return index


def near_vectors(
    spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.98, recall: float = 0.9999
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns per row vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links) and kept (whether that is its own). Vectors that are
    null, zero or hold null or non-finite components, and those without a
    label, have no links. Shorter vectors compare as if filled up with zeros.
    Equal vectors, repeated rows too, link with each other and are searched
    for once. An empty table gives an empty result.
    """
    fine = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)
    node = F.when(usable, F.xxhash64("label", "embedding"))
    rows = stored(spark, vectors.select("vec_id", node.alias("node")), "vectors")
    width, largest = _extent(vectors.where(usable))
    if not largest:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    points = stored(
        spark,
        vectors.where(usable).groupBy(node.alias("node")).agg(
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("n"),
        ),
        "points",
    )
    index = _index(points, width, largest, least_cosine, recall)
    found = stored(spark, _compared(spark, points, index, width, least_cosine), "links")
    roots = connected_components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = points.select("node", "first_id", "n").join(counts, "node", "left").join(roots, "node", "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
    )
    components = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_node = placed.join(components, "root").select("node", "n_links", "component_id")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(of_node, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _extent(vectors: DataFrame) -> tuple[int, int]:
    """Length of the longest vector and number of vectors of the largest label."""
    by_label = vectors.groupBy("label").agg(F.max(F.size("embedding")).alias("width"), F.count(F.lit(1)).alias("n"))
    most = by_label.agg(F.max("width"), F.max("n")).first()
    return most[0] or 0, most[1] or 0


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Unit vectors from a column of arrays, shorter ones filled up with zeros."""
    full = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        full[i, : len(row)] = row
    return unit(full) if len(full) else full


def _index(points: DataFrame, width: int, largest: int, least_cosine: float, recall: float) -> MultiIndex:
    share = SAMPLE / max(points.count(), 1)
    draw = F.xxhash64(F.lit("sample"), "node").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    sample = points.where(draw < share).select("node", "embedding").limit(SAMPLE).toPandas().sort_values("node")
    codewords = min(MOST_CODEWORDS, max(1, round((largest / PER_CELL) ** 0.5)))
    return MultiIndex.fit(_matrix(sample["embedding"], width), codewords, least_cosine, recall)


def _compared(
    spark: SparkSession, points: DataFrame, index: MultiIndex, width: int, least_cosine: float
) -> DataFrame:
    """Links of every point as node, n_links and a root it is connected to."""

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second = index.gaps(_matrix(batch["embedding"], width)) if len(batch) else ([], [])
            yield pd.DataFrame({
                "node": batch["node"],
                "cells": [list(index.visits(a, b)) for a, b in zip(first, second)],
                "lives": index.home([first, second]) if len(batch) else [],
            })

    # The first cell visited is the vector's own.
    visits = stored(
        spark,
        points.select("node", "embedding").mapInPandas(visit, "node long, cells array<int>, lives int")
        .join(points.select("node", "label", "n"), "node")
        .select("node", "label", "n", "lives", F.posexplode("cells").alias("turn", "cell")),
        "visits",
    )
    # A crowded cell is cut into blocks of those who live there and of those
    # who visit, and each pair of blocks is compared on its own.
    blocks = visits.groupBy("label", "cell").agg(
        F.ceil(F.sum((F.col("turn") == 0).cast("int")) / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("guests"),
    ).where("homes > 0")
    dealt = visits.join(blocks, ["label", "cell"])
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    guests = dealt.select(
        "node", "label", "cell", "n", "lives", F.lit(False).alias("home"), own("guests").alias("guest_block"),
        F.explode(upto("homes")).alias("home_block"),
    )
    homes = dealt.where("turn = 0").select(
        "node", "label", "cell", "n", "lives", F.lit(True).alias("home"), F.explode(upto("guests")).alias("guest_block"),
        own("homes").alias("home_block"),
    )
    pairs = guests.union(homes).join(points.select("node", "embedding"), "node")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        home = group["home"].to_numpy()
        nodes, weights = group["node"].to_numpy(), group["n"].to_numpy()
        vectors = _matrix(group["embedding"], width)
        residents, visitors = np.flatnonzero(home), np.flatnonzero(~home)
        near = vectors[visitors] @ vectors[residents].T >= least_cosine
        near &= nodes[visitors][:, None] != nodes[residents]
        numbers, place = np.unique(nodes, return_inverse=True)
        a, b = np.nonzero(near)
        # A visitor may be too far for its neighbour to visit it in turn; that
        # link is counted here for both.
        gaps = index.gaps(vectors[residents]) if len(a) else [np.zeros((0, 1))] * 2
        i, j = np.divmod(group["lives"].to_numpy()[visitors[a]], len(index.words[1]))
        alone = gaps[0][b, i] + gaps[1][b, j] > index.reach
        unmet = np.bincount(b[alone], weights[visitors[a[alone]]], len(residents)).astype("i8")
        missed = unmet > 0
        low, tied = spanning_edges(np.stack([place[visitors[a]], place[residents[b]]], 1), len(numbers))
        linked = near.any(1)
        return pd.DataFrame({
            "node": np.concatenate([nodes[visitors[linked]], nodes[residents[missed]], numbers[tied]]),
            "n_links": np.concatenate([(near @ weights[residents])[linked], unmet[missed], np.zeros(len(tied), np.int64)]),
            "root": np.concatenate([nodes[visitors[linked]], nodes[residents[missed]], numbers[low]]),
        })

    return pairs.groupBy("label", "cell", "guest_block", "home_block").applyInPandas(
        compare, "node long, n_links long, root long"
    )


def near_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every stored embedding."""
    return near_vectors(spark, read_table(spark, tables_dir, "embeddings"))
