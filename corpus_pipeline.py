"""From raw documents to token ids, in five stages.

Texts without a language are left out; of near-duplicate texts the first stays;
long passages that an earlier document holds are cut; sources are mixed to
their target weights; and what is left is encoded. Every stage reads what the
one before has written, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm import bpe, languages, mixing, simhash, substrings
from epicount.llm.common import passing_tables, spare_name
from epicount.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in some language, each with its language.

    Null texts and texts without a letter go. Where ``lang`` is null it becomes
    the predicted one.
    """
    found = spare_name(docs, "found")
    marked = docs.withColumn(found, languages.language(F.col("text"), languages.fitted(docs)))
    known = F.coalesce("lang", F.col(found).lang_pred)
    return marked.where(~F.col(found).lang_pred.eqNullSafe(languages.UNKNOWN)).select(
        *[known.alias(c) if c == "lang" else c for c in docs.columns]
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return simhash.keep_first(spark, docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long passages that earlier ones hold."""
    cut = substrings.deduplicated(spark, docs)
    return cut.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources: documents left out, once or repeated."""
    return mixing.repeated(spark, docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return bpe.tokenized(docs.select("doc_id", "source", "lang", "text"), vocabulary).select(
        "doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("restores_text")
    )


STAGES = [
    ("language identification", with_language),
    ("near-duplicate removal", without_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("token encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    return applied(spark, read_table(spark, tables_dir, "documents"), tables_dir)


def applied(spark: SparkSession, docs: DataFrame, tables_dir: str = "") -> DataFrame:
    """Apply all stages to ``docs``; of all tables written on the way only the result stays."""
    with passing_tables(spark) as keep_result:
        for name, stage in STAGES[:-1]:
            with passing_tables(spark) as keep:
                docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        name, stage = STAGES[-1]
        return keep_result(stage(spark, docs, tables_dir), name.replace(" ", "-"))
