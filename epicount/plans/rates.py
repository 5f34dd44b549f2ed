"""Rates per million inhabitants, and the population lookups behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.functions import number_value, rate_per
from epicount.operators import (
    DEFAULT_END,
    DEFAULT_START,
    attach_population,
    drop_headers,
    filter_date_range,
    latest_population,
    sum_counts,
    sum_rates,
)
from epicount.plans.sqltext import NOT_HEADER, sql_count, sql_date, sql_number, sql_winners
from epicount.sources import daily_reports, populations


def numeric_winners(pops: DataFrame) -> DataFrame:
    """The winning population per location, kept only when it is a number.

    Columns: location, population_value. At most one row per location, so
    joining it never multiplies fact rows.
    """
    return (
        latest_population(pops)
        .where(F.col("population_value").isNotNull())
        .select("location", "population_value")
    )


def rate_rows(
    reports: DataFrame,
    pops: DataFrame,
    measure: str = "new_cases",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per report row, ``measure / population * 1e6`` of its location.

    Headers are dropped; rows join the numeric winner on the exact location
    bytes; rows whose measure is not a finite number are skipped. ``rate`` is
    NULL where the population is 0. Columns: ``keep`` columns, location, rate.
    """
    facts = drop_headers(reports).select(*keep, "location", number_value(measure).alias("_v"))
    facts = facts.where(F.col("_v").isNotNull())
    joined = attach_population(facts, numeric_winners(pops))
    return joined.select(*keep, "location", rate_per("_v", "population_value").alias("rate"))


def per_million(
    reports: DataFrame,
    pops: DataFrame,
    measure: str = "new_cases",
    out: str = "cases_per_million",
) -> DataFrame:
    """``measure`` per million inhabitants, per location, over all report rows.

    Valid values are summed per location first, so that one row per location
    meets the population table; the sum is then divided once. It is NULL
    where the population is 0.
    """
    sums = sum_rates(drop_headers(reports), measure, "_sum")
    joined = attach_population(sums, numeric_winners(pops))
    return joined.select("location", rate_per("_sum", "population_value").alias(out))


def cases_per_million(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """Cases per million inhabitants per location (location, cases_per_million)."""
    return per_million(reports, pops, "new_cases", "cases_per_million")


def cases_per_million_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`cases_per_million` over ``daily_reports`` and ``populations``."""
    return cases_per_million(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def deaths_per_million(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """Deaths per million inhabitants per location (location, deaths_per_million)."""
    return per_million(reports, pops, "new_deaths", "deaths_per_million")


def deaths_per_million_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`deaths_per_million` over ``daily_reports`` and ``populations``."""
    return deaths_per_million(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def cases_per_million_in_range(
    reports: DataFrame, pops: DataFrame, start: object = DEFAULT_START, end: object = DEFAULT_END
) -> DataFrame:
    """Cases per million counting only report rows dated in ``[start, end]``."""
    return cases_per_million(filter_date_range(reports, start, end), pops)


def cases_per_million_in_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`cases_per_million_in_range` with the default range."""
    return cases_per_million_in_range(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def deaths_per_million_in_range(
    reports: DataFrame, pops: DataFrame, start: object = DEFAULT_START, end: object = DEFAULT_END
) -> DataFrame:
    """Deaths per million inhabitants per location over report dates in ``[start, end]``.

    The range is validated first; the rest is :func:`deaths_per_million` over
    the rows in range. Columns: location, deaths_per_million.
    """
    return deaths_per_million(filter_date_range(reports, start, end), pops)


def deaths_per_million_in_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`deaths_per_million_in_range` with the default range."""
    return deaths_per_million_in_range(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def rate_per_million(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """Per report row, new cases per million of its location, before summing.

    Columns: source_file, line_no, location, rate.
    """
    return rate_rows(reports, pops, "new_cases", keep=("source_file", "line_no"))


def rate_per_million_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`rate_per_million` over ``daily_reports`` and ``populations``."""
    return rate_per_million(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def top_locations_by_cases_per_million(reports: DataFrame, pops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the highest cases per million, ranked from 1.

    Ties go to the location first in byte order; NULL values are left out.
    ``orderBy(...).limit(k)`` plans as a distributed top-k: every task keeps
    only its own k best rows, so only k rows per task reach the final merge.
    Columns: rank, location, cases_per_million.
    """
    values = cases_per_million(reports, pops).where(F.col("cases_per_million").isNotNull())
    order = [F.col("cases_per_million").desc(), F.col("location").asc()]
    top = values.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "location", "cases_per_million"
    )


def top_locations_by_cases_per_million_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`top_locations_by_cases_per_million` with k = 10."""
    return top_locations_by_cases_per_million(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def cases_per_region(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """New cases and cases per million rolled up to the region of each location.

    Cases are summed per location first (valid counts, headers dropped, map-
    side combined), then joined to the winning population row, whose
    region_name and numeric population place the location in its region. A
    region's cases_per_million is its cases over the summed population of
    its reporting locations, times a million (NULL when that is 0).
    Columns: region_name, n_locations, total_cases, population,
    cases_per_million.
    """
    per_location = sum_counts(drop_headers(reports), "new_cases", "total_cases")
    winners = latest_population(pops).where(F.col("population_value").isNotNull())
    regions = winners.join(
        pops.select("location", "seq", "region_name"), ["location", "seq"]
    ).select("location", "region_name", "population_value")
    joined = per_location.join(regions, "location")
    return (
        joined.groupBy("region_name")
        .agg(
            F.count(F.lit(1)).alias("n_locations"),
            F.sum("total_cases").alias("total_cases"),
            F.sum("population_value").alias("population"),
        )
        .withColumn("cases_per_million", rate_per("total_cases", "population"))
    )


def cases_per_region_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`cases_per_region` over ``daily_reports`` and ``populations``."""
    return cases_per_region(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def lookup_population(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """Attach the winning population text to each report row with one.

    Columns: source_file, line_no, location, new_cases, population.
    """
    winners = latest_population(pops).select("location", "population")
    facts = drop_headers(reports).select("source_file", "line_no", "location", "new_cases")
    return attach_population(facts, winners).select(
        "source_file", "line_no", "location", "new_cases", "population"
    )


def lookup_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`lookup_population` over ``daily_reports`` and ``populations``."""
    return lookup_population(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def latest_population_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated dimension: location, seq, population, population_value."""
    return latest_population(populations(spark, tables_dir))


def locations_without_population(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """Reported locations with no usable population row, with their row counts.

    These are the locations the per-million queries silently leave out.
    Columns: location, n_rows.
    """
    counts = (
        drop_headers(reports)
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(latest_population(pops).select("location"), "location", "left_anti")


def locations_without_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`locations_without_population` over the landed tables."""
    return locations_without_population(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def unused_population_rows(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """Winning population rows whose location never reports.

    Columns: location, seq, population.
    """
    reported = drop_headers(reports).where(F.col("location").isNotNull()).select("location").distinct()
    winners = latest_population(pops).select("location", "seq", "population")
    return winners.join(reported, "location", "left_anti")


def unused_population_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`unused_population_rows` over the landed tables."""
    return unused_population_rows(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def population_conflicts(pops: DataFrame) -> DataFrame:
    """Locations whose non-blank population texts disagree (after trimming).

    Columns: location, n_rows, n_values, winner (the untrimmed text of the
    highest-seq non-blank row).
    """
    usable = pops.where(F.col("population").isNotNull() & (F.trim("population") != F.lit("")))
    per_loc = usable.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.trim("population")).alias("n_values"),
        F.max_by("population", "seq").alias("winner"),
    )
    return per_loc.where(F.col("n_values") >= 2)


def population_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`population_conflicts` over ``populations``."""
    return population_conflicts(populations(spark, tables_dir))


_RATE_ROWS = f"""
  SELECT r.source_file, r.line_no, r.location,
         {sql_number('r.new_cases')} / NULLIF(w.population_value, 0) * 1000000 AS rate,
         {sql_number('r.new_cases')} AS v, {sql_number('r.new_deaths')} AS vd,
         {sql_number('r.new_deaths')} / NULLIF(w.population_value, 0) * 1000000 AS rate_d,
         {sql_date('r.report_date')} AS d
  FROM daily_reports r JOIN ({sql_winners()}) w ON r.location = w.location
  WHERE r.location IS DISTINCT FROM 'location' AND w.population_value IS NOT NULL"""

CASES_PER_MILLION_SQL = f"""
SELECT location, SUM(rate) AS cases_per_million FROM ({_RATE_ROWS}) WHERE v IS NOT NULL GROUP BY location"""

DEATHS_PER_MILLION_SQL = f"""
SELECT location, SUM(rate_d) AS deaths_per_million FROM ({_RATE_ROWS}) WHERE vd IS NOT NULL GROUP BY location"""

CASES_PER_MILLION_IN_RANGE_SQL = f"""
SELECT location, SUM(rate) AS cases_per_million FROM ({_RATE_ROWS})
WHERE v IS NOT NULL AND d BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}' GROUP BY location"""

DEATHS_PER_MILLION_IN_RANGE_SQL = f"""
SELECT location, SUM(rate_d) AS deaths_per_million FROM ({_RATE_ROWS})
WHERE vd IS NOT NULL AND d BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}' GROUP BY location"""

RATE_PER_MILLION_SQL = f"""
SELECT source_file, line_no, location, rate FROM ({_RATE_ROWS}) WHERE v IS NOT NULL"""

TOP_LOCATIONS_BY_CASES_PER_MILLION_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, location, cases_per_million FROM (
  SELECT location, cases_per_million,
         row_number() OVER (ORDER BY cases_per_million DESC, location ASC) AS rank
  FROM ({CASES_PER_MILLION_SQL}) WHERE cases_per_million IS NOT NULL
) WHERE rank <= 10"""

LOOKUP_POPULATION_SQL = f"""
SELECT r.source_file, r.line_no, r.location, r.new_cases, w.population
FROM daily_reports r JOIN ({sql_winners()}) w ON r.location = w.location
WHERE r.location IS DISTINCT FROM 'location'"""

LATEST_POPULATION_PER_LOCATION_SQL = sql_winners()

LOCATIONS_WITHOUT_POPULATION_SQL = f"""
SELECT location, COUNT(*) AS n_rows FROM daily_reports
WHERE {NOT_HEADER} AND location IS NOT NULL
  AND location NOT IN (SELECT location FROM ({sql_winners()}))
GROUP BY location"""

UNUSED_POPULATION_ROWS_SQL = f"""
SELECT location, seq, population FROM ({sql_winners()}) w
WHERE NOT EXISTS (SELECT 1 FROM daily_reports r
                  WHERE r.location = w.location AND r.location IS DISTINCT FROM 'location')"""

POPULATION_CONFLICTS_SQL = """
SELECT location, COUNT(*) AS n_rows, COUNT(DISTINCT trim(population)) AS n_values,
       arg_max(population, seq) AS winner
FROM populations WHERE population IS NOT NULL AND trim(population) <> ''
GROUP BY location HAVING COUNT(DISTINCT trim(population)) >= 2"""

CASES_PER_REGION_SQL = f"""
WITH per_loc AS (
  SELECT location, CAST(SUM(v) AS BIGINT) AS total_cases
  FROM (SELECT location, {sql_count('new_cases')} AS v FROM daily_reports WHERE {NOT_HEADER})
  WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location
), regions AS (
  SELECT w.location, p.region_name, w.population_value
  FROM ({sql_winners()}) w JOIN populations p ON p.location = w.location AND p.seq = w.seq
  WHERE w.population_value IS NOT NULL
)
SELECT region_name, COUNT(*) AS n_locations, CAST(SUM(total_cases) AS BIGINT) AS total_cases,
       SUM(population_value) AS population,
       CAST(SUM(total_cases) AS DOUBLE) / NULLIF(SUM(population_value), 0) * 1000000 AS cases_per_million
FROM per_loc JOIN regions USING (location)
GROUP BY region_name"""
