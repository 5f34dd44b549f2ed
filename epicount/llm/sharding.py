"""Deal documents into shards of nearly equal byte size by a histogram sort.

Every document has a 64-bit key. The boundaries between shards are found by
counting the exact bytes per range of keys in all partitions, and then, only
inside the ranges that hold a boundary, in ever finer ranges, until each
boundary has its share of the bytes below it. The documents are exchanged once,
to the shard between whose boundaries their key lies.

The upper half of the key comes from the text, so copies of a text stay together.
Only groups of copies larger than ``LARGE_GROUP`` of a shard may be parted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import spare_name, stored
from epicount.sources.tables import read_table

TEXT_BITS = 32  # upper bits of a key, those that come from the text
LARGE_GROUP = 0.05  # of a shard's size, up to which equal texts share a shard
STEP = 10  # bits by which a range of keys is refined: 1,024 counts each
PIECE_BYTES = 64_000_000  # of a shard, numbered and written by one task
LEAST_PIECES = 16


def text_bytes(text: Column) -> Column:
    """Stored size of a text: its UTF-8 bytes and a line end; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _key() -> Column:
    """Upper half from the text, lower half from the id; ordered as a signed number."""
    low = F.lit((1 << 32) - 1)
    return F.xxhash64("text").bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low))


def boundaries(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The ``shards - 1`` keys at which a new shard starts.

    Takes ``key`` and ``size``. The bytes below each boundary are within
    ``tolerance`` of a shard's size of the exact share, or as near as groups
    of equal texts (up to ``LARGE_GROUP`` of a shard) and whole keys allow. The
    driver only sees up to 1,024 counts for each boundary and pass, and there
    are at most eight passes.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    # For each boundary: the bytes wanted below it, those known to lie below
    # the range that holds it, and that range (None: all keys).
    wanted = {j: (total * j / shards, 0, None) for j in range(1, shards)}
    found: dict[int, int] = {}
    bits = 64
    while wanted:
        finer = max(bits - STEP, TEXT_BITS if bits > TEXT_BITS else 0)
        ranges = {held for _, _, held in wanted.values()} - {None}
        inside = keys.where(F.shiftright("key", bits).isin(sorted(ranges))) if ranges else keys
        counts = inside.groupBy(F.shiftright("key", finer).alias("part")).agg(F.sum("size").alias("bytes")).collect()
        counts.sort()
        for j, (want, below, held) in list(wanted.items()):
            for part, size in counts:
                if held is not None and part >> (bits - finer) != held:
                    continue
                if below + size >= want:
                    break
                below += size
            else:
                found[j] = (1 << 63) - 1
                del wanted[j]
                continue
            over, under = below + size - want, want - below
            near = tolerance if finer != TEXT_BITS else max(tolerance, LARGE_GROUP)
            if min(over, under) <= tolerance * total / shards or size <= near * total / shards or not finer:
                found[j] = (part if under <= over else part + 1) << finer
                del wanted[j]
            else:
                wanted[j] = (want, below, part)
        bits = finer
    return [min(found[j], (1 << 63) - 1) for j in sorted(found)]


def sharded(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with the ``shard`` (0 to ``shards - 1``) and ``slot`` of every document.

    Slots number the documents of a shard from 0 without gaps. Null texts
    count one byte. Equal texts share a shard unless together they are larger
    than ``LARGE_GROUP`` of one; with an equal doc_id they always do.
    Input columns named shard or slot are replaced. An empty table gives an
    empty result.
    """
    keys = stored(spark, docs.select(_key().alias("key"), text_bytes(F.col("text")).alias("size")), "keys")
    starts = boundaries(keys, shards)
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(LEAST_PIECES, -(-total // (shards * PIECE_BYTES)))
    # A shard is numbered in pieces of any documents, so that no task has to
    # hold a shard or a group of copies.
    shard = sum((F.col("key") >= F.lit(s)).cast("int") for s in starts) if starts else F.lit(0)
    piece = F.pmod(F.xxhash64("key", "size"), F.lit(pieces)).cast("int")
    counts = keys.groupBy(shard.alias("shard"), piece.alias("piece")).agg(F.count(F.lit(1)).alias("n"))
    before = F.expr("sum(n) over (partition by shard order by piece rows between unbounded preceding and 1 preceding)")
    offsets = counts.select("shard", "piece", F.coalesce(before, F.lit(0)).alias("offset"))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    own = spare_name(docs, "own")
    placed = docs.select(
        F.struct(*kept).alias(own), _key().alias("key"), text_bytes(F.col("text")).alias("size")
    ).select(own, "key", shard.alias("shard"), piece.alias("piece"))
    within = F.expr("row_number() over (partition by shard, piece order by key)") - 1
    return placed.withColumn("within", within).join(offsets, ["shard", "piece"]).select(
        f"{own}.*", "shard", (F.col("offset") + F.col("within")).cast("long").alias("slot")
    )


def sharded_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharded(spark, docs).select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
