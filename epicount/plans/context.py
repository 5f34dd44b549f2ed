"""Reports next to what is known of their places: populations over time, regions, usual counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.functions import count_value, strict_date
from epicount.operators import attach_population, drop_headers, exact_sum, exclude_aggregates, latest_population
from epicount.plans.series import daily_case_sums
from epicount.plans.sqltext import NOT_HEADER, sql_count, sql_date, sql_has_label, sql_winners
from epicount.sources import daily_reports, populations


def population_as_of_report_year(reports: DataFrame, people: DataFrame) -> DataFrame:
    """Each report row with the population known for its year.

    That is the latest estimate not from a later year; of several for one year
    the last in file order. Each location's estimates become one row with its
    history, so the join adds no rows whatever the number of estimates, and the
    year is looked up within the row. Rows without an estimate are left out.
    Columns: source_file, line_no, report_date, location, new_cases,
    population_year, population (text, unchanged).
    """
    year = F.trim("population_year")
    dated = people.where(year.rlike("^[0-9]+$") & (F.trim("population") != "")).select(
        "location", year.try_cast("int").alias("year"), "seq", "population"
    ).where("year is not null")
    latest = dated.groupBy("location", "year").agg(F.max_by("population", "seq").alias("population"))
    history = latest.groupBy("location").agg(F.sort_array(F.collect_list(F.struct("year", "population"))).alias("history"))
    rows = drop_headers(reports).select(
        "source_file", "line_no", strict_date("report_date").alias("report_date"), "location", "new_cases"
    ).where("report_date is not null")
    known = F.filter("history", lambda estimate: estimate.year <= F.year("report_date"))
    joined = attach_population(rows, history).withColumn("estimate", F.get(known, F.size(known) - 1))
    return joined.where("estimate is not null").select(
        "source_file", "line_no", "report_date", "location", "new_cases",
        F.col("estimate.year").alias("population_year"), "estimate.population",
    )


def population_as_of_report_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`population_as_of_report_year` over ``daily_reports`` and ``populations``."""
    return population_as_of_report_year(daily_reports(spark, tables_dir), populations(spark, tables_dir))


POPULATION_AS_OF_REPORT_YEAR_SQL = f"""
SELECT source_file, line_no, report_date, r.location, new_cases, year AS population_year, population
FROM (SELECT *, row_number() OVER () AS row_id FROM (
        SELECT source_file, line_no, {sql_date('report_date')} AS report_date, location, new_cases
        FROM daily_reports WHERE {NOT_HEADER}) WHERE report_date IS NOT NULL) r
JOIN (SELECT location, seq, population, TRY_CAST(trim(population_year) AS INTEGER) AS year FROM populations
      WHERE regexp_full_match(trim(population_year), '[0-9]+') AND trim(population) <> '') p
  ON r.location = p.location AND p.year <= year(r.report_date)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY year DESC, seq DESC) = 1
"""


def cases_by_region_and_week_with_subtotals(reports: DataFrame, people: DataFrame) -> DataFrame:
    """New cases by region and week, with subtotals for both and a grand total.

    Cases are summed per location and week before the regions are joined, and
    all levels come from one pass over those sums. ``level`` tells subtotals
    from regions without a name. Columns: level (region_week, region, week or
    total), region_name, week_start, new_cases.
    """
    rows = exclude_aggregates(drop_headers(reports)).where("location is not null").select(
        "location", F.date_trunc("week", strict_date("report_date")).cast("date").alias("week_start"),
        count_value("new_cases").alias("cases"),
    ).where("week_start is not null and cases is not null")
    weekly = rows.groupBy("location", "week_start").agg(exact_sum("cases").alias("cases"))
    regions = people.where(F.trim("population") != "").groupBy("location").agg(
        F.max_by(F.coalesce("region_name", F.lit("")), "seq").alias("region_name")
    )
    keys = [F.col("region_name"), F.col("week_start")]
    levels = attach_population(weekly, regions).groupingSets([keys, keys[:1], keys[1:], []], *keys).agg(
        F.grouping_id(*keys).alias("absent"), exact_sum("cases").alias("new_cases")
    )
    names = F.array(*map(F.lit, ("region_week", "region", "week", "total")))
    return levels.where("new_cases is not null").select(
        F.get(names, F.col("absent").cast("int")).alias("level"), "region_name", "week_start", "new_cases"
    )


def cases_by_region_and_week_with_subtotals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`cases_by_region_and_week_with_subtotals` over ``daily_reports`` and ``populations``."""
    return cases_by_region_and_week_with_subtotals(daily_reports(spark, tables_dir), populations(spark, tables_dir))


CASES_BY_REGION_AND_WEEK_WITH_SUBTOTALS_SQL = f"""
WITH r AS (
  SELECT coalesce(p.region_name, '') AS region_name, CAST(date_trunc('week', d) AS DATE) AS week_start, n
  FROM (SELECT location, {sql_date('report_date')} AS d, {sql_count('new_cases')} AS n FROM daily_reports
        WHERE {NOT_HEADER} AND NOT {sql_has_label()}) f
  JOIN (SELECT w.location, q.region_name FROM ({sql_winners()}) w JOIN populations q USING (seq)) p USING (location)
  WHERE d IS NOT NULL AND n IS NOT NULL)
SELECT 'region_week' AS level, region_name, week_start, CAST(sum(n) AS BIGINT) AS new_cases FROM r GROUP BY 2, 3
UNION ALL SELECT 'region', region_name, NULL, CAST(sum(n) AS BIGINT) FROM r GROUP BY 2
UNION ALL SELECT 'week', NULL, week_start, CAST(sum(n) AS BIGINT) FROM r GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, CAST(sum(n) AS BIGINT) FROM r HAVING count(*) > 0
"""


def implausible_case_counts(reports: DataFrame, k: float = 20) -> DataFrame:
    """Rows whose new cases are far out of line with the location's other rows.

    Far means more than ``k`` times the median distance (at least 1) from the
    location's median. Equal counts of a location are counted together first,
    so both exact medians see each value once. Columns: source_file, line_no,
    location, new_cases, median_cases, spread.
    """
    rows = drop_headers(reports).select(
        "source_file", "line_no", "location", count_value("new_cases").alias("new_cases")
    ).where("location is not null and new_cases is not null")
    values = rows.groupBy("location", "new_cases").agg(F.count(F.lit(1)).alias("n"))
    median = lambda value: F.percentile(value, F.lit(0.5), F.col("n"))
    medians = values.groupBy("location").agg(median(F.col("new_cases")).alias("median_cases"))
    distance = F.abs(F.col("new_cases") - F.col("median_cases"))
    spreads = values.join(medians, "location").groupBy("location", "median_cases").agg(
        F.greatest(median(distance), F.lit(1.0)).alias("spread")
    )
    return attach_population(rows, spreads).where(distance > F.lit(float(k)) * F.col("spread")).select(
        "source_file", "line_no", "location", "new_cases", "median_cases", "spread"
    )


def implausible_case_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`implausible_case_counts` over ``daily_reports``."""
    return implausible_case_counts(daily_reports(spark, tables_dir))


IMPLAUSIBLE_CASE_COUNTS_SQL = f"""
WITH r AS (SELECT source_file, line_no, location, {sql_count('new_cases')} AS new_cases FROM daily_reports
           WHERE {NOT_HEADER} AND location IS NOT NULL),
v AS (SELECT * FROM r WHERE new_cases IS NOT NULL),
m AS (SELECT location, CAST(median(new_cases) AS DOUBLE) AS median_cases FROM v GROUP BY 1),
s AS (SELECT location, median_cases, greatest(median(abs(new_cases - median_cases)), 1.0) AS spread
      FROM v JOIN m USING (location) GROUP BY 1, 2)
SELECT source_file, line_no, location, new_cases, median_cases, spread FROM v JOIN s USING (location)
WHERE abs(new_cases - median_cases) > 20 * spread
"""


def warning_periods_per_location(reports: DataFrame, people: DataFrame, level: float = 500) -> DataFrame:
    """Periods in which a location's seven-day cases per million stood at or above ``level``.

    Every calendar day from a location's first to its last report counts, with
    or without rows. Columns: location, first_day, last_day, n_days, peak_rate.
    """
    usable = latest_population(people).where("population_value > 0").select("location", "population_value")
    daily = attach_population(daily_case_sums(reports), usable)
    span = daily.groupBy("location", "population_value").agg(F.min("report_date").alias("a"), F.max("report_date").alias("b"))
    calendar = span.select("location", "population_value", F.explode(F.sequence("a", "b")).alias("report_date"))
    every = calendar.join(daily.drop("population_value"), ["location", "report_date"], "left").withColumn(
        "day", F.unix_date("report_date")
    )
    in_time = Window.partitionBy("location").orderBy("day")
    cases = F.sum(F.coalesce("daily_cases", F.lit(0)).cast("decimal(19,0)")).over(in_time.rangeBetween(-6, 0)).cast("double")
    rated = every.select("location", "report_date", "day", (cases / F.col("population_value") * 1000000).alias("rate"))
    # Within an unbroken run the day and the number of the row grow alike.
    run = F.col("day") - F.row_number().over(in_time)
    return rated.where(F.col("rate") >= level).withColumn("run", run).groupBy("location", "run").agg(
        F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("rate").alias("peak_rate"),
    ).drop("run")


def warning_periods_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`warning_periods_per_location` over ``daily_reports`` and ``populations``."""
    return warning_periods_per_location(daily_reports(spark, tables_dir), populations(spark, tables_dir))


WARNING_PERIODS_PER_LOCATION_SQL = f"""
WITH d AS (
  SELECT location, d, sum(n) AS n, any_value(population_value) AS people
  FROM (SELECT location, {sql_date('report_date')} AS d, {sql_count('new_cases')} AS n FROM daily_reports WHERE {NOT_HEADER})
  JOIN ({sql_winners()}) USING (location)
  WHERE d IS NOT NULL AND n IS NOT NULL AND population_value > 0 GROUP BY 1, 2),
c AS (SELECT location, people, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY 1, 2),
r AS (SELECT c.location, c.day, coalesce(sum(d.n), 0)::DOUBLE / c.people * 1000000 AS rate
      FROM c LEFT JOIN d ON d.location = c.location AND d.d BETWEEN c.day - 6 AND c.day GROUP BY 1, 2, c.people),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS run FROM r WHERE rate >= 500)
SELECT location, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, max(rate) AS peak_rate
FROM g GROUP BY location, run
"""
