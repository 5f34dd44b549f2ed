"""Where streams keep their results."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from epicount.sinks import publish_version, read_latest


class KeyedUpsert:
    """A ``foreachBatch`` sink that upserts a stream's updated rows by key.

    Micro-batch ``n`` reads the latest complete table version before
    ``n + 1``, replaces the rows whose key the batch updates and publishes
    the result as version ``n + 1``. A batch replayed after a failure finds
    its version published and leaves it, so the table never counts a batch
    twice. A query with a new checkpoint on an old table fails: its versions
    belong to another query. Use it with output mode ``update``, where every
    updated key arrives with its full new value.
    """

    def __init__(self, table_dir: str, key: list[str], schema: str):
        self.table_dir = table_dir
        self.key = key
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        updates = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            base = read_latest(spark, self.table_dir, self.schema, before=version)
            kept = base.join(updates.select(*self.key), self.key, "left_anti")
            query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            publish_version(kept.unionByName(updates.select(*base.columns)), self.table_dir, version, writer=query)
        finally:
            updates.unpersist()


def read_upserted(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The current content of a :class:`KeyedUpsert` table."""
    return read_latest(spark, table_dir, schema)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows committed by a streaming file sink at ``path``.

    Spark reads the sink's own log, so files of a batch that never
    committed are not seen.
    """
    return spark.read.schema(schema).parquet(path)
