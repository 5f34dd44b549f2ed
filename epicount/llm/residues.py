"""Hard negatives for contrastive training, chosen by exact integer scores.

For every anchor the most similar vectors of its own label are its positives;
its hard negatives are the best vectors of other labels whose score lies within
a band below the positive's. Near the edges of that band and between ties a
rounding error would change the choice, so scores must be exact.

They are exact because vectors become whole numbers and are multiplied in a
residue number system: one matrix product for each of several small primes, in
single precision with sums too small to be rounded, from whose remainders the
Chinese remainder theorem gives the signed score back.

Anchors and candidates are dealt into blocks, and each pair of blocks is one
task that returns its best few for each anchor; windows choose among those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.llm.common import stored

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
SCALE = 256  # a component becomes the whole number below this many times its value
SLICE = 1024  # components added up in single precision: 1,024 * 125 * 125 is below 2 ** 24
LARGEST = 1 << 56  # squared length from which a vector is left out
ANCHORS = 4096  # of one block
CANDIDATES = 16384  # of one block
TILE = 64  # anchors scored at a time
NEVER = np.iinfo("i8").min


def products(a: np.ndarray, b: np.ndarray, bound: int) -> np.ndarray:
    """Exact inner products (int64) of the rows of two matrices of whole numbers.

    No product may be farther from zero than ``bound``, which decides how many
    primes are needed.
    """
    whole, known = None, 1
    for prime in PRIMES:
        left, right = (_balanced(x, prime).astype("f4") for x in (a, b))
        rest = np.zeros((len(a), len(b)), "i8")
        for i in range(0, a.shape[1], SLICE):
            rest += (left[:, i : i + SLICE] @ right[:, i : i + SLICE].T).astype("i8")
        if whole is None:
            whole = rest % prime
        else:
            # The number below known * prime that has both remainders.
            whole += known * ((rest - whole) * pow(known, -1, prime) % prime)
        known *= prime
        if known > 2 * bound + 1:
            break
    return np.where(whole > known // 2, whole - known, whole)


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime - 1) / 2 to (prime - 1) / 2."""
    return (x + prime // 2) % prime - prime // 2


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of each row, earlier columns first among equals."""
    width = scores.shape[1]
    if width > n:
        # The n-th highest score of a row; what equals it is taken from the left.
        least = np.partition(np.where(allowed, scores, NEVER), width - n, axis=1)[:, width - n, None]
        above = allowed & (scores > least)
        level = allowed & (scores == least)
        room = n - above.sum(1, keepdims=True)
        allowed = above | (level & (np.cumsum(level, 1, dtype="i4") <= room))
    return np.nonzero(allowed)


def _compared(points: DataFrame, anchors: DataFrame, group: Column, compare: Callable, schema: str) -> DataFrame:
    """Call ``compare`` with every pair of a block of anchors and a block of points of one group."""
    counts = points.groupBy(group.alias("group")).agg(
        F.ceil(F.count(F.when(F.col("anchor"), 1)) / ANCHORS).cast("int").alias("a_blocks"),
        F.ceil(F.count(F.lit(1)) / CANDIDATES).cast("int").alias("c_blocks"),
    ).where("a_blocks > 0")
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = anchors.withColumn("group", group).join(counts, "group").withColumn("a", own("a_blocks")).withColumn("c", every("c_blocks"))
    right = points.withColumn("group", group).join(counts, "group").withColumn("c", own("c_blocks")).withColumn("a", every("a_blocks"))
    # Renamed to themselves, columns of both sides can be told apart although they stem from one table.
    left = left.toDF(*left.columns)
    return left.groupBy("group", "a", "c").cogroup(right.groupBy("group", "a", "c")).applyInPandas(compare, schema)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Whole numbers from a column of arrays, shorter ones filled up with zeros."""
    full = np.zeros((len(rows), width), "i8")
    for i, row in enumerate(rows):
        full[i, : len(row)] = row
    return full


def _chooser(width: int, bound: int, n: int, bands: Callable) -> Callable:
    """A function that returns the best ``n`` points of a block for each anchor and band.

    ``bands`` yields, for some anchors and all points with their scores, a
    number and a matrix of which points may be taken.
    """

    def choose(anchors: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values(["vec_id", "row"], na_position="last")
        a, b = _matrix(anchors["numbers"], width), _matrix(points["numbers"], width)
        found = [pd.DataFrame({"anchor": [], "band": [], "row": [], "score": []}, dtype="i8")]
        for i in range(0, len(a) if len(b) else 0, TILE):
            some = anchors.iloc[i : i + TILE]
            scores = products(a[i : i + TILE], b, bound)
            for band, allowed in bands(some, points, scores):
                at, of = _best(scores, allowed, n)
                found.append(pd.DataFrame({
                    "anchor": some["row"].to_numpy()[at], "band": band, "row": points["row"].to_numpy()[of], "score": scores[at, of],
                }))
        return pd.concat(found)

    return choose


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
    band: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best negatives within a band below each positive of each anchor.

    Takes ``vec_id``, ``embedding`` and ``label``; ``anchor`` says which rows
    are anchors. A row's score is the inner product with the anchor after each
    component x became floor(256 * x); higher scores come first, equal ones by
    vec_id. An anchor's positives are its first ``positives`` other rows of the
    same label; the negatives are the first ``negatives`` rows of other labels
    that score at least ``band[0]`` and at most ``band[1]`` percent of the
    positive. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows take no part if their label or vector is null, a component is null or
    not finite, or the vector is so long that scores could leave the range of a
    BIGINT (a length of about 2 ** 20). Shorter vectors compare as if filled up with
    zeros. Repeated rows are rows of their own. A null vec_id comes after all
    others. An empty table gives an empty result.
    """
    fine = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    scaled = lambda x: F.floor(x.cast("double") * SCALE)
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), 2))
    usable = F.col("label").isNotNull() & F.forall("embedding", fine) & (length < LARGEST)
    points = stored(
        spark,
        vectors.select("vec_id", "label", "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor")).where(usable).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", "anchor",
            F.transform("embedding", lambda x: scaled(x).cast("int")).alias("numbers"), length.alias("length"),
        ),
        "points",
    )
    width, bound = points.agg(F.max(F.size("numbers")), F.max("length")).first()
    width, bound = width or 0, int(bound or 0) + 1
    anchors = points.where("anchor").select("row", "label", "numbers")
    schema = "anchor long, band long, row long, score long"

    def alike(some: pd.DataFrame, points: pd.DataFrame, scores: np.ndarray):
        yield 0, some["row"].to_numpy()[:, None] != points["row"].to_numpy()

    low, high = band

    def below(some: pd.DataFrame, points: pd.DataFrame, scores: np.ndarray):
        numbers = some["code"].to_numpy()[:, None] != points["code"].to_numpy()
        wanted = np.full((len(some), positives), -1, "i8")
        for i, found in enumerate(some["scores"]):
            wanted[i, : len(found)] = found
        for i in range(positives):
            score = wanted[:, i, None]
            yield i + 1, numbers & (score >= 0) & (100 * scores >= low * score) & (100 * scores <= high * score)

    def first(rows: DataFrame, n: int) -> DataFrame:
        """The first rows of each anchor and band, numbered from 1."""
        names = points.select("row", "vec_id")
        order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
        return rows.join(names, "row").withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)

    near = _compared(points, anchors, F.col("label"), _chooser(width, bound, positives, alike), schema)
    near = stored(spark, first(near, positives), "positives")
    # Labels of any type become numbers, by which blocks of all labels are told apart.
    codes = stored(
        spark, points.select("label").distinct().select("label", F.monotonically_increasing_id().alias("code")), "labels"
    )
    coded = points.join(codes, "label")
    wanted = near.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("place", "score"))).score.alias("scores"))
    asking = coded.where("anchor").join(wanted, "row").select("row", "code", "numbers", "scores")
    far = _compared(coded, asking, F.lit(0), _chooser(width, bound, negatives, below), schema)
    far = first(far, negatives)
    pairs = near.select(
        "anchor", F.col("place").cast("long").alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).join(points.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return far.join(pairs, ["anchor", "band"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
