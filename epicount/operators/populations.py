"""The population dimension: the latest usable row per location, and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicount.functions import number_value


def drop_incomplete(population_rows: DataFrame) -> DataFrame:
    """Keep split population lines with five or more fields and a non-blank value.

    Expects ``n_fields`` and ``population`` as made by
    :func:`epicount.sources.population_fields`; an empty population followed
    by an extra field is dropped too.
    """
    return population_rows.where(
        (F.col("n_fields") >= 5) & (F.trim(F.col("population")) != F.lit(""))
    )


def latest_population(
    populations: DataFrame,
    location: str = "location",
    seq: str = "seq",
    population: str = "population",
) -> DataFrame:
    """Per location, the highest-``seq`` row whose population is not blank.

    Returns location, seq, population (the winning text, unchanged) and
    population_value (that text trimmed and read as a finite number, NULL
    when it is not one; a non-numeric latest row still wins). Locations whose
    rows are all blank are absent. ``max_by`` has a partial form, so the
    file order is resolved with a map-side combine rather than a sort.
    """
    usable = populations.where(
        F.col(population).isNotNull() & (F.trim(F.col(population)) != F.lit(""))
    )
    winner = usable.groupBy(location).agg(
        F.max_by(F.struct(F.col(seq).alias("seq"), F.col(population).alias("population")), F.col(seq)).alias("_w")
    )
    return winner.select(
        F.col(location).alias("location"),
        F.col("_w.seq").alias("seq"),
        F.col("_w.population").alias("population"),
        number_value(F.col("_w.population")).alias("population_value"),
    )


def attach_population(facts: DataFrame, winners: DataFrame, on: str = "location") -> DataFrame:
    """Inner many-to-one join of fact rows with one dimension row per key.

    ``winners`` must hold at most one row per key, so no fact row is
    multiplied. Spark broadcasts the dimension when its measured size allows
    it and otherwise splits skewed partitions of the facts.
    """
    return facts.join(winners, on, "inner")
