"""Mix sources to target weights by pivotal dependent rounding.

A source whose target is, say, 1.4 times its words needs every document once
and 0.4 of it once more. Rounding each fraction by itself would miss the target
by chance; here documents are paired instead. Of a pair, words are moved from
one document's fraction to the other's until one of the two is 0 or 1; the other
goes on to meet the next. The move is drawn so that each document keeps its
expected number of copies, and the words of the pair stay the same, so a source
ends within one document of its target.

Documents meet in small blocks; what is left of each block (one document at
most) meets in blocks again, and so on: a reduction tree over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.llm.common import count_words, spare_name, stored
from epicount.sources.tables import read_table

WEIGHTS = (3, 1, 2)
BLOCK = 64


def source_targets(
    sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS
) -> DataFrame:
    """Words wanted from each source: source, source_size, n and target.

    Takes ``source`` and ``size``. Sources in code-point order, null last, have
    the ``weights`` in turn and share ``share`` times all words. A target stops
    at ``most`` times its source's words, and the excess goes to the others by
    weight, until none is above its limit. There is one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = totals.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
    # Sources reach their limits in the order of limit over weight. With the
    # first of them at their limits, the level of the rest follows.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = limited.withColumn("level", rest / F.sum("weight").over(later))
    # The first source that the level does not lift to its limit sets the level
    # for all after it.
    free = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    common = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return level.select(
        "source", "source_size", "n",
        F.coalesce(F.least(F.col("limit"), common * F.col("weight")), F.col("limit")).alias("target"),
    )


def _rounded_block(items: Column, level: int) -> Column:
    """Let the documents of one block meet in turn.

    ``items`` are structs of key, mass (words) and part (fraction). Returns
    ``done`` (key and copy, 0 or 1) and ``left`` (the last open document).
    """
    done_type, item_type = "array<struct<key:long,copy:int>>", "struct<key:long,mass:double,part:double>"

    def meet(acc: Column, b: Column) -> Column:
        a = acc.left
        rise = F.least((1 - a.part) * a.mass, b.part * b.mass)  # words that can move to a
        fall = F.least(a.part * a.mass, (1 - b.part) * b.mass)  # and to b
        chance = F.xxhash64(F.lit(level), a.key, b.key).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
        moved = F.when(chance * (rise + fall) < fall, rise).otherwise(-fall)
        up = moved >= 0

        def settled(item: Column, copy: int, other: Column, part: Column) -> Column:
            return F.struct(
                F.concat(acc.done, F.array(F.struct(item.key.alias("key"), F.lit(copy).alias("copy")))).cast(done_type).alias("done"),
                F.struct(
                    other.key.alias("key"), other.mass.alias("mass"),
                    F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"),
                ).cast(item_type).alias("left"),
            )

        a_part, b_part = a.part + moved / a.mass, b.part - moved / b.mass
        return (
            F.when(a.isNull(), F.struct(acc.done.alias("done"), b.cast(item_type).alias("left")))
            .when(up & ((1 - a.part) * a.mass <= b.part * b.mass), settled(a, 1, b, b_part))
            .when(up, settled(b, 0, a, a_part))
            .when(a.part * a.mass <= (1 - b.part) * b.mass, settled(a, 0, b, b_part))
            .otherwise(settled(b, 1, a, a_part))
        )

    start = F.struct(F.array().cast(done_type).alias("done"), F.lit(None).cast(item_type).alias("left"))
    return F.aggregate(items, start, meet)


def copies(spark: SparkSession, items: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each item is taken: ``key, copies``.

    ``items`` has a unique ``key``, ``source`` and ``mass`` (words). Items
    without words are taken as often as the whole part of the source's ratio.
    """
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    of_source = targets.select(F.col("source").alias("of"), ratio.alias("ratio"), "n")
    start = stored(
        spark,
        items.join(of_source, F.col("source").eqNullSafe(F.col("of"))).select(
            "key", "source", F.col("mass").cast("double").alias("mass"), "n",
            F.floor("ratio").cast("int").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("part"),
        ),
        "copies",
    )
    left = start.where("part > 0 and mass > 0").select("key", "source", "mass", "part", "n")
    most = left.agg(F.max("n")).first()[0] or 0
    extra, level = None, 0
    while most:
        most, level = (-(-most // BLOCK) if most > 1 else 0), level + 1
        blocks = F.ceil(F.col("n") / BLOCK).cast("long")
        item = F.struct("key", "mass", "part")
        met = stored(
            spark,
            left.groupBy("source", blocks.alias("n"), F.pmod(F.xxhash64(F.lit(level), "key"), blocks).alias("block"))
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
            .select("source", "n", _rounded_block(F.col("items"), level).alias("met")),
            "rounding",
        )
        done = met.select(F.inline("met.done"))
        extra = done if extra is None else extra.union(done)
        left = met.select("source", "n", "met.left.*").select("key", "source", "mass", "part", "n")
        if most <= 1:
            # One open document per source: its fraction is a chance.
            chance = F.xxhash64(F.lit("last"), "key").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
            extra = extra.union(left.where("n = 1").select("key", (chance < F.col("part")).cast("int").alias("copy")))
            break
    if extra is None:
        return start.select("key", F.col("whole").alias("copies"))
    return start.join(extra, "key", "left").select(
        "key", (F.col("whole") + F.coalesce("copy", F.lit(0))).alias("copies")
    )


def mixed(spark: SparkSession, docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with the words of each text and how often the mix takes it.

    Takes ``doc_id``, ``text`` and ``source`` and adds ``size``, ``source_size``,
    ``target`` (of its source) and ``copies``; input columns of these names are
    replaced. Rows that agree in id, source and text are taken equally often.
    The choice depends on ids and texts alone, so reruns agree. Null texts have
    no words; an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    own, key = spare_name(docs, "own"), F.xxhash64("doc_id", "source", "text")
    items = stored(
        spark, docs.select(key.alias("key"), "source", count_words(F.col("text")).alias("size")), "sizes"
    )
    targets = stored(spark, source_targets(items, share, most), "targets")
    unique = items.groupBy("key", "source").agg(F.sum("size").alias("mass"))
    taken = copies(spark, unique, targets)
    of_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    rows = docs.select(F.struct(*kept).alias(own), key.alias("key"), count_words(F.col("text")).alias("size"))
    return rows.join(taken, "key").join(of_source, F.col(f"{own}.source").eqNullSafe(F.col("of"))).select(
        f"{own}.*", "size", "source_size", "target", "copies"
    )


def repeated(spark: SparkSession, docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every document as many times as it is taken, in the columns of ``docs``."""
    rows = mixed(spark, docs, share, most)
    times = spare_name(rows, "time")
    return rows.where("copies > 0").withColumn(times, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def mixed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(spark, docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
