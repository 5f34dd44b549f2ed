"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.workspace import remove_own_folder, work_dir

# What separates words: the blank and U+0009 to U+000D. In Python,
# ``bytes.split()`` splits UTF-8 text at exactly these.
BREAKS = r"[\x20\x09-\x0D]+"


# Folders written by :func:`stored` within each open :func:`passing_tables`.
_passing: list[list[str]] = []


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of shared storage and return the table read back.

    Later steps then read the written rows instead of computing them again,
    also after an executor is lost.
    """
    path = work_dir(spark, name)
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that :func:`stored` writes within the block when it ends.

    Yields a function that stores a result like :func:`stored` but keeps it.
    Nothing that reads the other tables may be used after the block.
    """
    made: list[str] = []
    _passing.append(made)

    def keep(df: DataFrame, name: str) -> DataFrame:
        _passing.pop()
        try:
            return stored(spark, df, name)
        finally:
            _passing.append(made)

    try:
        yield keep
    finally:
        _passing.pop()
        for path in made:
            remove_own_folder(spark, path)


def one_spaced(text: Column) -> Column:
    """The words of a text joined by one blank; null gives the empty string."""
    return F.coalesce(F.btrim(F.regexp_replace(text, BREAKS, " ")), F.lit(""))


def count_words(text: Column) -> Column:
    """Number of words of a text as BIGINT; null has none.

    Counts the places where a word starts: blanks and breaks are mapped to one
    character first, so no array of words is built.
    """
    spaced = one_spaced(text)
    return F.when(spaced == "", F.lit(0).cast("long")).otherwise(
        (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).cast("long")
    )


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
