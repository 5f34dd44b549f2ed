"""Tables published as numbered, immutable versions.

A table folder holds one ``v=<n>`` folder per version. A version is written
to a staging folder and renamed into place as a whole, so a writer stopped
half-way is never seen. A version number is given once: of two writers that
started from the same version, the second to publish fails instead of hiding
what the first one wrote.

Most tables are replaced by each version (:func:`read_latest`). Tables that
only grow publish just their new rows as a version and are read over all of
them (:func:`read_increments`).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from epicount.workspace import list_children, path_exists, read_marker, remove_own_folder, rename, write_marker

_VERSION = re.compile(r"v=(\d+)")


def version_path(table_dir: str, version: int) -> str:
    """The folder of one version."""
    return f"{table_dir.rstrip('/')}/v={version:010d}"


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Highest version number (below ``before`` if given), or None."""
    found = [int(m.group(1)) for m in map(_VERSION.fullmatch, list_children(spark, table_dir)) if m]
    return max((n for n in found if before is None or n < before), default=None)


def publish_version(
    df: DataFrame, table_dir: str, version: int, partition_by: tuple[str, ...] = (), writer: str | None = None
) -> str:
    """Write ``df`` as version ``version`` and return its path.

    An existing version raises FileExistsError. A ``writer`` that may repeat
    a step it has finished (a stream replaying a micro-batch) passes its own
    lasting name: its version then stays as it is.
    """
    spark = df.sparkSession
    path = version_path(table_dir, version)
    if path_exists(spark, path):
        if writer is not None and read_marker(spark, f"{path}/_WRITER") == writer:
            return path
        raise FileExistsError(f"version {version} of {table_dir} was published by another writer")
    staging = f"{table_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.partitionBy(*partition_by).parquet(staging)
        if writer is not None:
            write_marker(spark, f"{staging}/_WRITER", writer)
    except BaseException:
        remove_own_folder(spark, staging)
        raise
    rename(spark, staging, path)
    return path


def read_latest_versioned(
    spark: SparkSession, table_dir: str, schema: str, before: int | None = None
) -> tuple[int | None, DataFrame]:
    """(latest version or None, its content) from one listing.

    An absent table reads as an empty DataFrame of ``schema``.
    """
    version = latest_version(spark, table_dir, before)
    if version is None:
        return None, spark.createDataFrame([], schema)
    return version, spark.read.schema(schema).parquet(version_path(table_dir, version))


def read_latest(
    spark: SparkSession, table_dir: str, schema: str | None = None, before: int | None = None
) -> DataFrame | None:
    """The latest version as a DataFrame, or None if there is none.

    With ``schema``, an absent table reads as an empty DataFrame instead, and
    a present one is read without inferring its schema from the files.
    """
    version = latest_version(spark, table_dir, before)
    if version is None:
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(table_dir, version))


def read_versions(spark: SparkSession, table_dir: str, schema: str, first: int, last: int) -> DataFrame:
    """The rows of the versions from ``first`` to ``last`` together; no other folder is listed."""
    paths = [version_path(table_dir, n) for n in range(first, last + 1)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*paths).drop("v")


def read_increments(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all versions together; an absent table reads as empty."""
    if latest_version(spark, table_dir) is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table_dir)
    return rows.drop("v")
