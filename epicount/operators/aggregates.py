"""Grouped sums of typed measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicount.functions import count_value, number_value


def project_measure(df: DataFrame, measure: str | Column, out: str, key: str = "location") -> DataFrame:
    """Reduce each row to its key and one measure (named ``out``)."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.select(F.col(key), m.alias(out))


def exact_sum(count: str | Column) -> Column:
    """Sum of a BIGINT column as BIGINT; fails where the total does not fit.

    Three parts of 21, 21 and 22 bits are summed as BIGINTs, none of which can
    overflow below 2**42 rows, and put together once per group. So no partial
    sum can wrap, whatever the session's ANSI mode.
    """
    c = F.col(count) if isinstance(count, str) else count
    part = F.lit((1 << 21) - 1).cast("bigint")
    low, middle, high = (
        F.sum(x).cast("decimal(19,0)")
        for x in (c.bitwiseAND(part), F.shiftright(c, 21).bitwiseAND(part), F.shiftright(c, 42))
    )
    step = F.lit(1 << 21).cast("decimal(7,0)")
    return as_bigint((high * step + middle) * step + low)


def as_bigint(total: Column) -> Column:
    """A whole decimal as BIGINT; fails where it does not fit."""
    fits = total.between(F.lit(-(2**63)).cast("decimal(19,0)"), F.lit(2**63 - 1).cast("decimal(19,0)"))
    return F.when(total.isNull() | fits, total.cast("bigint")).otherwise(
        F.raise_error(F.lit("a sum of counts exceeds BIGINT")).cast("bigint")
    )


def sum_counts(df: DataFrame, measure: str, out: str, key: str = "location") -> DataFrame:
    """Sum the integer measure per key over rows with a key and a valid count.

    Malformed counts and NULL keys are skipped. A key whose valid rows sum to
    zero is present with 0; a key without valid rows is absent. Spark adds a
    map-side partial sum, so a hot key never gathers its raw rows in one task.
    """
    return (
        project_measure(df, count_value(measure), "_v", key)
        .where(F.col(key).isNotNull() & F.col("_v").isNotNull())
        .groupBy(key)
        .agg(exact_sum("_v").alias(out))
    )


def sum_rates(df: DataFrame, measure: str, out: str, key: str = "location") -> DataFrame:
    """Sum the measure read as a double, fractions allowed, per key."""
    return (
        project_measure(df, number_value(measure), "_v", key)
        .where(F.col(key).isNotNull() & F.col("_v").isNotNull())
        .groupBy(key)
        .agg(F.sum("_v").alias(out))
    )
