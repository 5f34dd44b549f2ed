"""A total order over a result, numbered from one, without a single task."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicount.workspace import ensure_checkpoint_dir


def number_rows(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Add ``position``: 1 for the smallest ``key``, then 2, and so on.

    Strings compare by their UTF-8 bytes, so upper case sorts before lower
    case and a leading blank before letters. ``key`` must be unique.

    The rows are range-partitioned and sorted in parallel, then written to
    the checkpoint folder so that the layout is fixed (kept in memory while
    it is written, so the input is computed once). Each partition's row
    count (one small row per partition) gives its offset, and a row's
    position is its offset plus its place inside the partition. No step puts
    all rows in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    sorted_rows = (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    laid_out = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    per_part = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return laid_out.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + in_part + F.lit(1)).alias(position), *cols
    )
