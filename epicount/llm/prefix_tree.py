"""The tree of all openings that conversations share.

Every sequence of first turns is a node; conversations that begin alike pass
through the same nodes and part where they differ. Serving or training on such
a tree handles a shared opening once; ``saved_tokens`` says what that saves.

Totals over subtrees are found by parallel tree contraction: leaves are merged
into their parents, and every other link of an unbranched chain is merged into
the one above, until the root is left. Going back the same way gives each merged
node its total. A tree of any shape takes a number of joins that grows with the
logarithm of its size; no subtree or conversation is held by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import count_words, passing_tables, stored

RUN = 64  # turns of a conversation that one row holds
DEPTH_BITS = 31


def numbered(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role`` and ``text`` of every turn, places from 1 without gaps.

    Turns are ordered by ``turn``, null first, then by role and text; null roles
    and texts become empty. Repeated rows are turns of their own. Rows without
    a conv_id are left out. A long conversation is sorted by several tasks.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("copy"),
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    laid_out = stored(
        spark,
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv_id", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
        ),
        "turns",
    )
    pieces = laid_out.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.expr("sum(n) over (partition by conv_id order by part rows between unbounded preceding and 1 preceding)")
    offsets = stored(
        spark, pieces.select("conv_id", "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift")), "pieces"
    )
    return laid_out.join(offsets, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("place"), "role", "text"
    )


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _runs(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Keys of all first turns of each conversation, ``RUN`` to a row.

    Takes ``conv_id``, ``place``, ``digest`` and ``words``; returns conv_id,
    block (from 0), run (an array of key and words) and before, the key of the
    last turn of the block above. Equal keys mean equal sequences up to there.
    """
    block = F.floor((F.col("place") - 1) / RUN).cast("long")
    turn = F.struct("place", "digest", "words")
    lists = turns.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def follow(keys: Column, turn: Column) -> Column:
        last = F.coalesce(F.get(keys, F.size(keys) - 1).key, F.lit(b""))
        return F.array_append(keys, F.struct(_digest(last, turn.digest).alias("key"), turn.words.alias("words")))

    none = F.array().cast("array<struct<key:binary,words:bigint>>")
    runs = stored(spark, lists.select("conv_id", "block", F.aggregate("turns", none, follow).alias("run")), "runs")
    if runs.where("block > 0").isEmpty():
        return runs.withColumn("before", F.lit(None).cast("binary"))
    # The blocks of a conversation are a shorter sequence of the same kind.
    last = F.element_at("run", -1).key
    shorter = runs.select(
        "conv_id", (F.col("block") + 1).alias("place"), last.alias("digest"), F.lit(0).cast("long").alias("words")
    )
    above = _runs(spark, shorter).select("conv_id", "block", F.posexplode("run").alias("i", "end")).select(
        "conv_id", (F.col("block") * RUN + F.col("i") + 1).alias("block"), F.col("end.key").alias("above")
    )
    whole = lambda key: F.when(F.col("above").isNull(), key).otherwise(_digest(F.col("above"), key))
    runs = stored(
        spark,
        runs.join(above, ["conv_id", "block"], "left").select(
            "conv_id", "block",
            F.transform("run", lambda x: F.struct(whole(x.key).alias("key"), x.words.alias("words"))).alias("run"),
        ),
        "whole-runs",
    )
    ends = runs.select("conv_id", (F.col("block") + 1).alias("block"), last.alias("before"))
    return runs.join(ends, ["conv_id", "block"], "left")


def _listed(ends: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node, in ascending order and joined by commas.

    Takes ``key`` and ``conv_id``. The ids of a node pass through one task as a
    stream, because the digest asks for their order; none are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sha = None, None
        for batch in batches:
            keys, found = [], []
            for key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if sha is not None and key == at:
                    sha.update(b",%d" % conv_id)
                    continue
                if sha is not None:
                    keys.append(at)
                    found.append(sha.hexdigest())
                at, sha = key, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pydict({"key": keys, "ends_sha256": found}, schema)
        if sha is not None:
            yield pa.RecordBatch.from_pydict({"key": [at], "ends_sha256": [sha.hexdigest()]}, schema)

    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    ordered = ends.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(digest, "key binary, ends_sha256 string")


def subtree_totals(spark: SparkSession, nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included.

    Takes ``node``, ``parent`` (null for a root), ``depth`` (any whole number
    that is larger than the parent's) and the values. By contraction in rounds,
    as the module describes.
    """
    with passing_tables(spark) as keep:
        live = stored(spark, nodes.select("node", "parent", "depth", *values), "live")
        rounds = []
        while True:
            children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n"))
            counted = stored(spark, live.join(children, "node", "left"), "counted")
            leaves, inner = counted.where("n is null"), counted.where("n is not null")
            rounds.append((leaves.select("node", *values), None))
            if inner.isEmpty():
                break
            # Rake: leaves are final and add their values to their parents.
            given = leaves.groupBy(F.col("parent").alias("node")).agg(
                F.count(F.lit(1)).alias("raked"), *[F.sum(v).alias(f"raked_{v}") for v in values]
            )
            more = lambda v: (F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v)
            raked = stored(
                spark,
                inner.join(given, "node", "left").select(
                    "node", "parent", "depth", *map(more, values), (F.col("n") - F.coalesce("raked", F.lit(0))).alias("n")
                ),
                "raked",
            )
            # Compress: an only child is merged into its parent. Of two links in
            # a row only one may go: the one with a certain bit of its depth set
            # goes where its parent has it not. Any link has such a bit; the one
            # taken is that of most links.
            only = raked.where("n = 1").select(
                F.col("node").alias("parent"), F.col("depth").alias("above"), *[F.col(v).alias(f"own_{v}") for v in values]
            )
            links = stored(spark, raked.join(only, "parent"), "links")
            differs = F.col("depth").bitwiseAND(F.bitwise_not("above"))
            counts = [F.sum(F.getbit(differs, F.lit(i)).cast("long")).alias(f"b{i}") for i in range(DEPTH_BITS)]
            able = [n or 0 for n in links.agg(*counts).first()]
            if not max(able):
                live = raked.drop("n")
                continue
            gone = links.where(F.getbit(differs, F.lit(able.index(max(able)))) == 1)
            rounds[-1] = (rounds[-1][0], gone.select("node", F.col("parent").alias("into"), *[f"own_{v}" for v in values]))
            taken = gone.select(F.col("parent").alias("node"), *[F.col(v).alias(f"raked_{v}") for v in values])
            moved = gone.select(F.col("node").alias("parent"), F.col("parent").alias("up"))
            live = stored(
                spark,
                raked.join(gone.select("node"), "node", "left_anti").join(taken, "node", "left")
                .select("node", "parent", "depth", *map(more, values))
                .join(moved, "parent", "left")
                .select("node", F.coalesce("up", "parent").alias("parent"), "depth", *values),
                "live",
            )
        # Back again: what was merged has its parent's total less what that had of its own.
        totals = None
        for leaves, gone in reversed(rounds):
            if gone is not None:
                back = gone.join(totals.withColumnRenamed("node", "into"), "into").select(
                    "node", *[(F.col(v) - F.col(f"own_{v}")).alias(v) for v in values]
                )
                leaves = leaves.union(back)
            totals = leaves if totals is None else stored(spark, totals.union(leaves), "totals")
        return keep(totals, "subtrees")


def prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns.

    Takes ``turns`` as :func:`numbered` gives them and ``conversations`` with
    every ``conv_id``, those without turns too. Nodes are named by the smallest
    conversation that begins so (``conv_id``) and their ``depth`` in turns; the
    root, at depth 0, is shared by all. Further columns: parent_conv_id,
    n_convs (conversations that begin so), n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (words that need not be handled
    again, in the subtree) and ends_sha256 (digest of the ids of conversations
    that end here). Without conversations there is no node.
    """
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = stored(spark, ids.distinct(), "conversations")
    sha = lambda column: F.unhex(F.sha2(F.col(column).cast("binary"), 256))
    digests = turns.select(
        "conv_id", "place", _digest(sha("role"), sha("text")).alias("digest"), count_words(F.col("text")).alias("words")
    )
    runs = stored(spark, _runs(spark, digests), "keys")
    passes = runs.select("conv_id", "block", "run", "before", F.posexplode("run").alias("i", "at")).select(
        "conv_id", (F.col("block") * RUN + F.col("i") + 1).alias("depth"), "at.key", "at.words",
        F.when(F.col("i") > 0, F.get("run", F.col("i") - 1).key)
        .otherwise(F.coalesce("before", F.lit(b""))).alias("parent_key"),
    )
    nodes = passes.groupBy("key", "parent_key", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(b"").alias("key"), F.lit(None).cast("binary").alias("parent_key"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "conv_id", "n_convs",
    )
    nodes = stored(spark, nodes.unionByName(root), "nodes")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    placed = stored(spark, nodes.join(parents, "parent_key", "left"), "placed")
    children = placed.where("depth > 0").groupBy("parent_key").agg(F.count(F.lit(1)).alias("n_children"))
    placed = stored(
        spark,
        placed.join(children.withColumnRenamed("parent_key", "key"), "key", "left").select(
            F.struct("conv_id", "depth").alias("node"),
            F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
            .alias("parent"),
            "key", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ).withColumn("n_leaves", (F.col("n_children") == 0).cast("long")),
        "tree",
    )
    totals = subtree_totals(spark, placed, ["n_leaves", "saved_tokens"])
    last = runs.groupBy("conv_id").agg(F.max(F.struct("block", F.element_at("run", -1).key.alias("key"))).key.alias("key"))
    ends = ids.join(last, "conv_id", "left").select(F.coalesce("key", F.lit(b"")).alias("key"), "conv_id")
    return (
        placed.drop("n_leaves", "saved_tokens").join(totals, "node").join(_listed(ends), "key", "left")
        .select(
            "node.conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
