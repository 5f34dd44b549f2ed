"""Quality rules of documents, judged together with the host they come from.

Each document is measured and checked against a few rules. The failures are
then counted per host. A host with few documents says little about itself, so
its failure rate is pulled towards that of all hosts by a beta prior whose two
parameters are fitted to the hosts' rates. Documents of a host that most likely
fails in general go with it, also where they pass the rules themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import stored
from epicount.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
LEAST_WEIGHT = 2.0  # of the prior, in documents: that of a uniform one
SYMBOLS = str.maketrans("", "", "#*$%&|<>")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice, first runs included.

    Runs are numbered exactly, by pairing the numbers of the two halves, so
    equal numbers mean equal runs. ``window`` must be a power of two.
    """
    n = len(words)
    if n <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    length = 1
    while length < window:
        if len(numbers) == n:
            return 0
        runs = np.unique(runs[:-length] * n + runs[length:], return_inverse=True)[1]
        length *= 2
    twice = np.bincount(runs)[runs] > 1
    if not twice.any():
        return 0
    edges = np.zeros(n + 1, np.int64)
    edges[: len(runs)] += twice
    edges[window : window + len(runs)] -= twice
    return int(np.count_nonzero(np.cumsum(edges)[:n]))


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; null counts as empty.

    ``n_dup_lines`` are lines with a word that equal an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.encode("utf-8").split()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8")),
        len(text) - len(text.translate(SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: Column) -> Column:
    """:func:`measure` as a struct column; rows go to Python a hundred at a time."""
    return F.udf(measure, ", ".join(f"{m} long" for m in MEASURES), useArrow=False)(text)


def host_rates(measured: DataFrame) -> DataFrame:
    """Failure rate of every host, shrunk by a beta prior fitted to all of them.

    Takes ``host`` and ``failed``; returns host, n_docs, n_failed and
    failure_rate. The prior has the mean of all documents, and the weight (in
    documents, at least two) at which its spread equals that of the hosts' own
    rates beyond what chance alone gives. A single host, or hosts that differ no more than
    by chance, get the common rate.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    common = hosts.agg(
        F.sum("n_docs").alias("n"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("sizes"),
        F.count(F.lit(1)).alias("k"),
    )
    # Method of moments: the variance between hosts, free of the part that
    # comes from their finite numbers of documents.
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.try_divide(
        F.col("squares") - F.col("n") * F.col("mean") * F.col("mean") - (F.col("k") - 1) * chance,
        F.col("n") - F.col("sizes") / F.col("n") - (F.col("k") - 1),
    )
    prior = common.select(
        "mean", F.greatest(F.try_divide(chance, F.greatest(spread, F.lit(1e-9))) - 1, F.lit(LEAST_WEIGHT)).alias("weight")
    )
    # One row of two numbers.
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host",
        "n_docs",
        "n_failed",
        F.coalesce(
            F.try_divide(F.col("n_failed") + F.col("weight") * F.col("mean"), F.col("n_docs") + F.col("weight")),
            F.col("mean"),
        ).alias("failure_rate"),
    )


def judged(spark: SparkSession, docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    Takes ``doc_id``, ``text`` and the column named by ``host``. ``base_failed``
    tells that a text has fewer than 20 words or that more than 30 percent of
    its words lie in repeated runs of eight. ``kept`` is true for texts that
    pass and whose host's shrunk failure rate is at most ``max_rate``. Documents
    without a host form one host. Repeated rows are each judged and counted; an
    empty table gives an empty result.
    """
    m = F.col("m")
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    measured = stored(
        spark,
        docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m")).select(
            "doc_id", "host", "m.*", failed.alias("failed")
        ),
        "measures",
    )
    verdicts = host_rates(measured).select(F.col("host").alias("of_host"), "failure_rate")
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "doc_id",
        *MEASURES,
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & (F.col("failure_rate") <= max_rate)).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def judged_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    return judged(spark, read_table(spark, tables_dir, "documents"))
