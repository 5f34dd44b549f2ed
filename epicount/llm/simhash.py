"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

The search meets in the middle: two 64-bit fingerprints at most ``max_bits``
apart share some value that is at most half as far from each of them. Every
distinct fingerprint therefore stands for all values (variants) within half
the distance, and fingerprints are brought together where a variant is equal.

Variants are not shuffled one by one. A fingerprint is sent once for every
possible beginning of its variants (their first bits), and the variants with
that beginning are made and matched in the task that receives it. Beginnings
that collect more than ``group_variants`` are lengthened and dealt out again; at full length only the few thousand fingerprints around one value
can meet, so every group is bounded whatever the data.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import spare_name, stored
from epicount.llm.components import connected_components, spanning_edges
from epicount.sources.tables import read_table

SEED = 42
BITS = 64
LEAST_WIDTH = 12  # bits of the shortest beginnings that variants are matched by
BLOCK = 1 << 16  # shingles hashed at a time, which bounds memory for long texts


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit number.

    The words of the text with A-Z lower-cased form shingles of ``shingle``
    consecutive words, repeats included (a shorter text is one shingle, a text
    without words gives 0). A bit is 1 if it is set in more than half of the
    shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        spans = zip(starts[i : i + BLOCK].tolist(), ends[i : i + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """:func:`fingerprint_of` as a column; rows go to Python a hundred at a time."""
    return F.udf(lambda t: fingerprint_of(t, shingle), "long", useArrow=False)(text)


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4, group_variants: int = 1 << 22
) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Takes ``doc_id`` and ``text``; returns per row of ``docs`` doc_id, simhash
    (BIGINT), root (BIGINT, the same for all documents of a group) and
    component_id (the smallest doc_id of the group). Texts without words have
    fingerprint 0 and link like any other. Repeated rows stay and share their
    group; a null doc_id is never the smallest, so a group of null ids has a
    null component_id. An empty table gives an empty result.
    """
    prints = stored(spark, docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("simhash")), "simhash")
    return grouped(spark, prints, max_bits, group_variants)


def grouped(spark: SparkSession, prints: DataFrame, max_bits: int = 4, group_variants: int = 1 << 22) -> DataFrame:
    """:func:`near_duplicates` from stored fingerprints (``doc_id`` and ``simhash``)."""
    distinct = stored(spark, prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(spark, links(spark, distinct.select("simhash"), max_bits, group_variants))
    rooted = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").drop("first_id"), "simhash").select(
        "doc_id", "simhash", "root", "component_id"
    )


def keep_first(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents left when each near-duplicate group keeps its smallest doc_id.

    All columns are kept. Of repeated rows of the kept document one stays.
    Documents without a doc_id cannot be named as the one to keep and are
    returned as they are.
    """
    mark = spare_name(docs, "simhash")
    marked = stored(spark, docs.withColumn(mark, fingerprint(F.col("text"), shingle)), "marked")
    groups = grouped(spark, marked.select("doc_id", F.col(mark).alias("simhash")), max_bits)
    kept = groups.where("doc_id = component_id").groupBy("root").agg(
        F.min("doc_id").alias("doc_id"), F.min("simhash").alias(mark)
    )
    first = marked.where("doc_id is not null").join(kept.drop("root"), ["doc_id", mark], "left_semi").dropDuplicates(["doc_id", mark])
    return first.select(docs.columns).union(marked.where("doc_id is null").select(docs.columns))


def links(spark: SparkSession, prints: DataFrame, max_bits: int, group_variants: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    Every edge joins two fingerprints within the distance, and any two within
    it are connected by edges; not every such pair has an edge of its own.
    ``max_bits`` must be even, so that all fingerprints sharing a variant are
    within the distance of each other.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even and not negative")
    radius = max_bits // 2
    # Beginnings are long enough for groups to have a quarter of that on average.
    n, width = prints.count(), LEAST_WIDTH
    while width < 24 and 4 * n * _ball(BITS, radius) > group_variants * 2**width:
        width += 1
    rows = prints.select("simhash", F.lit(0).cast("long").alias("start"), F.lit(radius).alias("flips"))
    rows, edges = _lengthen(rows, 0, width, radius), None
    while True:
        made = F.get(F.array(*[F.lit(_ball(BITS - width, k)) for k in range(radius + 1)]), F.col("flips"))
        counts = rows.groupBy("start").agg(F.sum(made).alias("variants"))
        crowded = stored(spark, counts.where(F.col("variants") > group_variants).select("start"), "crowded")
        if width == BITS or crowded.isEmpty():
            crowded = None
        ready = rows.join(crowded, "start", "left_anti") if crowded else rows
        found = ready.groupBy("start").applyInPandas(_matcher(width, max_bits), "a long, b long")
        edges = found if edges is None else edges.union(found)
        if crowded is None:
            return edges
        more = min(6, BITS - width)
        rows = _lengthen(rows.join(crowded, "start", "left_semi"), width, more, radius)
        width += more


def _ball(width: int, radius: int) -> int:
    """How many numbers of ``width`` bits lie within ``radius`` bits of one of them."""
    return sum(comb(width, k) for k in range(radius + 1))


def _masks(width: int, flips: int) -> list[int]:
    """All numbers of ``width`` bits with exactly ``flips`` ones."""
    return [sum(1 << i for i in ones) for ones in combinations(range(width), flips)]


def _lengthen(rows: DataFrame, done: int, more: int, radius: int) -> DataFrame:
    """Extend each beginning from ``done`` to ``done + more`` bits.

    ``flips`` is how many further bits of the fingerprint a variant may still
    change; a row is copied for every way to change up to that many of the
    next bits.
    """
    ways = F.array(*[F.lit(m).cast("long") for k in range(min(radius, more) + 1) for m in _masks(more, k)])
    following = F.shiftrightunsigned("simhash", BITS - done - more).bitwiseAND(F.lit((1 << more) - 1))
    return rows.select(
        "simhash", "start", "flips", F.explode(F.filter(ways, lambda m: F.bit_count(m) <= F.col("flips"))).alias("way")
    ).select(
        "simhash",
        F.shiftleft("start", more).bitwiseOR(following.bitwiseXOR(F.col("way"))).alias("start"),
        (F.col("flips") - F.bit_count("way")).alias("flips"),
    )


def _matcher(width: int, max_bits: int):
    """A function that links the fingerprints of one beginning of ``width`` bits."""
    rest = BITS - width
    masks = [np.array(_masks(rest, k), "u8") for k in range(min(max_bits // 2, rest) + 1)]

    def match(group: pd.DataFrame) -> pd.DataFrame:
        prints, flips = group["simhash"].to_numpy().view("u8"), group["flips"].to_numpy()
        low = prints & np.uint64((1 << rest) - 1)
        variants, owners = [], []
        for k, ways in enumerate(masks):
            able = np.flatnonzero(flips >= k)
            variants.append((low[able, None] ^ ways).ravel())
            owners.append(np.repeat(able, len(ways)))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant, kind="stable")
        variant, owner = variant[order], owner[order]
        # All owners of one variant are within the distance of each other, so
        # tying each to the next one loses no link.
        same = variant[1:] == variant[:-1]
        pairs = np.unique(np.stack([owner[:-1][same], owner[1:][same]], 1), axis=0)
        apart = np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]])
        a, b = spanning_edges(pairs[(apart > 0) & (apart <= max_bits)], len(prints))
        return pd.DataFrame({"a": prints[a].view("i8"), "b": prints[b].view("i8")})

    return match


def signature(simhash: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", signature(F.col("simhash")).alias("fingerprint"), "component_id")
