"""Daily series per location and what is derived from them.

Every series first reduces report rows to one row per (date, location) with a
map-side combine, so a location that holds a large share of the rows never
sends them to one task. The windows that follow run over those daily rows
only: at most one row per day per location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.functions import count_value, strict_date
from epicount.operators import as_bigint, drop_headers, exact_sum
from epicount.plans.sqltext import NOT_HEADER, sql_count, sql_date
from epicount.sources import daily_reports

# Relative standard deviation asked of the distinct-count sketch; the error
# stays well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of n,
# ten times inside a 1% rank bound while keeping each location's sketch small.
QUANTILE_ACCURACY = 1000


def dated_rows(reports: DataFrame) -> DataFrame:
    """Non-header rows with a real date and a location, counts typed.

    Columns: report_date (DATE), location, new_cases, new_deaths (BIGINT or
    NULL where malformed).
    """
    rows = drop_headers(reports).select(
        strict_date("report_date").alias("report_date"),
        "location",
        count_value("new_cases").alias("new_cases"),
        count_value("new_deaths").alias("new_deaths"),
    )
    return rows.where(F.col("report_date").isNotNull() & F.col("location").isNotNull())


def daily_totals_per_location(reports: DataFrame) -> DataFrame:
    """All partial reports and revisions of a day and location added up.

    A malformed count drops only itself; a sum without a valid value is NULL.
    Columns: report_date, location, new_cases, new_deaths.
    """
    return (
        dated_rows(reports)
        .groupBy("report_date", "location")
        .agg(exact_sum("new_cases").alias("new_cases"), exact_sum("new_deaths").alias("new_deaths"))
    )


def daily_totals_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`daily_totals_per_location` over ``daily_reports``."""
    return daily_totals_per_location(daily_reports(spark, tables_dir))


def _by_location_in_time() -> Window:
    return Window.partitionBy("location").orderBy("report_date")


def cumulative_cases_per_location(reports: DataFrame) -> DataFrame:
    """Running totals of new cases and deaths per location by report day.

    Malformed counts count as 0. Columns: report_date, location, daily_cases,
    daily_deaths, cumulative_cases, cumulative_deaths.
    """
    daily = (
        dated_rows(reports)
        .groupBy("report_date", "location")
        .agg(
            F.coalesce(exact_sum("new_cases"), F.lit(0).cast("bigint")).alias("daily_cases"),
            F.coalesce(exact_sum("new_deaths"), F.lit(0).cast("bigint")).alias("daily_deaths"),
        )
    )
    upto = _by_location_in_time().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "report_date",
        "location",
        "daily_cases",
        "daily_deaths",
        as_bigint(F.sum(F.col("daily_cases").cast("decimal(19,0)")).over(upto)).alias("cumulative_cases"),
        as_bigint(F.sum(F.col("daily_deaths").cast("decimal(19,0)")).over(upto)).alias("cumulative_deaths"),
    )


def cumulative_cases_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`cumulative_cases_per_location` over ``daily_reports``."""
    return cumulative_cases_per_location(daily_reports(spark, tables_dir))


def daily_case_sums(reports: DataFrame) -> DataFrame:
    """Per (date, location), the sum of valid new cases (rows without one skipped)."""
    return (
        dated_rows(reports)
        .where(F.col("new_cases").isNotNull())
        .groupBy("report_date", "location")
        .agg(exact_sum("new_cases").alias("daily_cases"))
    )


def doubling_days_per_location(reports: DataFrame) -> DataFrame:
    """Days in which a location's cumulative cases doubled up to its last report.

    They are counted from the latest reported date on which cumulative cases
    were at most half of today's. NULL when the total is not positive or no such
    date exists. Columns: location, last_date, total_cases, doubling_days.
    """
    everything = Window.partitionBy("location")
    upto = _by_location_in_time().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cases = F.col("daily_cases").cast("decimal(19,0)")
    running = daily_case_sums(reports).select(
        "location", "report_date", F.sum(cases).over(upto).alias("_sofar"), F.sum(cases).over(everything).alias("_total")
    )
    half = F.when((F.col("_total") > 0) & (F.col("_sofar") * 2 <= F.col("_total")), F.col("report_date"))
    ends = running.groupBy("location").agg(
        F.max("report_date").alias("last_date"), F.max("_total").alias("_total"), F.max(half).alias("_half_date")
    )
    return ends.select(
        "location",
        "last_date",
        as_bigint(F.col("_total")).alias("total_cases"),
        F.date_diff("last_date", "_half_date").alias("doubling_days"),
    )


def doubling_days_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`doubling_days_per_location` over ``daily_reports``."""
    return doubling_days_per_location(daily_reports(spark, tables_dir))


def reporting_gaps_per_location(reports: DataFrame) -> DataFrame:
    """Runs of days without any report between two reported days of a location.

    A row reports its location for its date whatever its counts hold. Columns:
    location, gap_start, gap_end (the first and last missing day), n_days.
    """
    reported = dated_rows(reports).select("location", "report_date").distinct()
    following = reported.withColumn("_next", F.lead("report_date").over(_by_location_in_time()))
    return following.where(F.date_diff("_next", "report_date") > 1).select(
        "location",
        F.date_add("report_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.date_diff("_next", "report_date") - 1).alias("n_days"),
    )


def reporting_gaps_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`reporting_gaps_per_location` over ``daily_reports``."""
    return reporting_gaps_per_location(daily_reports(spark, tables_dir))


def _per_day(week: Window) -> Column:
    """A week's ``daily_cases`` over seven; seven BIGINTs always fit a decimal."""
    return F.sum(F.col("daily_cases").cast("decimal(19,0)")).over(week).cast("double") / F.lit(7.0)


def rolling_7day_average_cases(reports: DataFrame) -> DataFrame:
    """Seven-day rolling average of daily new cases per location.

    The window covers the seven calendar days ending on the row's day; days
    without rows count as 0, so the sum is always divided by 7.
    Columns: report_date, location, daily_cases, avg_7d.
    """
    daily = daily_case_sums(reports).withColumn("_day", F.unix_date("report_date"))
    week = Window.partitionBy("location").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "report_date",
        "location",
        "daily_cases",
        _per_day(week).alias("avg_7d"),
    )


def rolling_7day_average_cases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`rolling_7day_average_cases` over ``daily_reports``."""
    return rolling_7day_average_cases(daily_reports(spark, tables_dir))


def growth_7day_per_location(reports: DataFrame) -> DataFrame:
    """Week-over-week growth of each location's seven-day average of new cases.

    For a day with reports, avg_7d covers that day and the six before it and
    prev_avg_7d the seven days before those (days without rows count as 0);
    growth is avg_7d / prev_avg_7d - 1, NULL where prev_avg_7d is 0. Both
    averages are range windows over the daily sums, one row per day and
    location. Columns: report_date, location, avg_7d, prev_avg_7d, growth.
    """
    daily = daily_case_sums(reports).withColumn("_day", F.unix_date("report_date"))
    by_day = Window.partitionBy("location").orderBy("_day")
    cur = _per_day(by_day.rangeBetween(-6, 0))
    prev = F.coalesce(_per_day(by_day.rangeBetween(-13, -7)), F.lit(0.0))
    averaged = daily.select("report_date", "location", cur.alias("avg_7d"), prev.alias("prev_avg_7d"))
    return averaged.withColumn(
        "growth", F.when(F.col("prev_avg_7d") != 0, F.col("avg_7d") / F.col("prev_avg_7d") - F.lit(1.0))
    )


def growth_7day_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`growth_7day_per_location` over ``daily_reports``."""
    return growth_7day_per_location(daily_reports(spark, tables_dir))


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def weekly_new_cases_per_location(reports: DataFrame) -> DataFrame:
    """Weekly sums of new cases and deaths per location, weeks from Monday.

    Columns: week_start, location, new_cases, new_deaths.
    """
    return (
        dated_rows(reports)
        .withColumn("week_start", week_start("report_date"))
        .groupBy("week_start", "location")
        .agg(exact_sum("new_cases").alias("new_cases"), exact_sum("new_deaths").alias("new_deaths"))
    )


def weekly_new_cases_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`weekly_new_cases_per_location` over ``daily_reports``."""
    return weekly_new_cases_per_location(daily_reports(spark, tables_dir))


def weekly_deaths_per_case(reports: DataFrame) -> DataFrame:
    """Deaths over cases per location and Monday-based week.

    Rows need a real date, a location and both counts valid (as for
    deaths_per_case); deaths_per_case is NULL when the week's cases are zero
    or negative. Columns: week_start, location, new_cases, new_deaths,
    deaths_per_case.
    """
    rows = dated_rows(reports).where(F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull())
    weekly = (
        rows.withColumn("week_start", week_start("report_date"))
        .groupBy("week_start", "location")
        .agg(exact_sum("new_cases").alias("new_cases"), exact_sum("new_deaths").alias("new_deaths"))
    )
    return weekly.withColumn(
        "deaths_per_case",
        F.when(
            F.col("new_cases") > 0,
            F.try_divide(F.col("new_deaths").cast("double"), F.col("new_cases").cast("double")),
        ),
    )


def weekly_deaths_per_case_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`weekly_deaths_per_case` over ``daily_reports``."""
    return weekly_deaths_per_case(daily_reports(spark, tables_dir))


def peak_day_per_location(reports: DataFrame) -> DataFrame:
    """Each location's day with the most new cases (earliest on ties).

    A plain aggregation: the maximum of (daily sum, minus the day number)
    picks the largest sum and then the earliest day, with a partial form.
    Columns: location, peak_date, peak_cases, n_days.
    """
    daily = daily_case_sums(reports)
    best = F.max(F.struct(F.col("daily_cases"), (-F.unix_date("report_date")).alias("neg_day")))
    per_loc = daily.groupBy("location").agg(best.alias("_best"), F.count(F.lit(1)).alias("n_days"))
    return per_loc.select(
        "location",
        F.date_from_unix_date(-F.col("_best.neg_day")).alias("peak_date"),
        F.col("_best.daily_cases").alias("peak_cases"),
        "n_days",
    )


def peak_day_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`peak_day_per_location` over ``daily_reports``."""
    return peak_day_per_location(daily_reports(spark, tables_dir))


def approx_distinct_locations_per_day(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct locations per report day, with the exact row count.

    A HyperLogLog++ sketch per day merges across tasks, so a day's locations
    are never gathered in one place. Columns: report_date, n_locations, n_rows.
    """
    return (
        dated_rows(reports)
        .groupBy("report_date")
        .agg(
            F.approx_count_distinct("location", rsd).alias("n_locations"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def approx_distinct_locations_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`approx_distinct_locations_per_day` over ``daily_reports``."""
    return approx_distinct_locations_per_day(daily_reports(spark, tables_dir))


def approx_daily_cases_quantiles(reports: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each location's daily sums.

    Columns: location, n_days (exact), median_cases, p90_cases.
    """
    q = F.percentile_approx("daily_cases", [0.5, 0.9], accuracy)
    per_loc = daily_case_sums(reports).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_days"), q.alias("_q")
    )
    return per_loc.select(
        "location", "n_days", F.col("_q")[0].alias("median_cases"), F.col("_q")[1].alias("p90_cases")
    )


def approx_daily_cases_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`approx_daily_cases_quantiles` over ``daily_reports``."""
    return approx_daily_cases_quantiles(daily_reports(spark, tables_dir))


_DATED = f"""
  SELECT {sql_date('report_date')} AS report_date, location,
         {sql_count('new_cases')} AS c, {sql_count('new_deaths')} AS d
  FROM daily_reports WHERE {NOT_HEADER}"""

_DATED_ROWS = f"SELECT * FROM ({_DATED}) WHERE report_date IS NOT NULL AND location IS NOT NULL"

DAILY_TOTALS_PER_LOCATION_SQL = f"""
SELECT report_date, location, CAST(SUM(c) AS BIGINT) AS new_cases, CAST(SUM(d) AS BIGINT) AS new_deaths
FROM ({_DATED_ROWS}) GROUP BY report_date, location"""

CUMULATIVE_CASES_PER_LOCATION_SQL = f"""
SELECT report_date, location, daily_cases, daily_deaths,
       CAST(SUM(daily_cases) OVER w AS BIGINT) AS cumulative_cases,
       CAST(SUM(daily_deaths) OVER w AS BIGINT) AS cumulative_deaths
FROM (
  SELECT report_date, location, CAST(coalesce(SUM(c), 0) AS BIGINT) AS daily_cases,
         CAST(coalesce(SUM(d), 0) AS BIGINT) AS daily_deaths
  FROM ({_DATED_ROWS}) GROUP BY report_date, location
) WINDOW w AS (PARTITION BY location ORDER BY report_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_DAILY_CASES = f"""
  SELECT report_date, location, CAST(SUM(c) AS BIGINT) AS daily_cases
  FROM ({_DATED_ROWS}) WHERE c IS NOT NULL GROUP BY report_date, location"""

DOUBLING_DAYS_PER_LOCATION_SQL = f"""
WITH daily AS ({_DAILY_CASES}), running AS (
  SELECT a.location, a.report_date, SUM(b.daily_cases) AS sofar
  FROM daily a JOIN daily b ON a.location = b.location AND b.report_date <= a.report_date
  GROUP BY a.location, a.report_date
), last AS (
  SELECT location, MAX(report_date) AS last_date, CAST(SUM(daily_cases) AS BIGINT) AS total_cases
  FROM daily GROUP BY location)
SELECT location, last_date, total_cases,
       CAST(last_date - (SELECT MAX(r.report_date) FROM running r
                         WHERE r.location = last.location AND 2 * r.sofar <= total_cases AND total_cases > 0)
            AS INTEGER) AS doubling_days
FROM last"""

REPORTING_GAPS_PER_LOCATION_SQL = f"""
WITH reported AS (SELECT DISTINCT location, report_date AS d FROM ({_DATED_ROWS})),
missing AS (
  SELECT location, d FROM (
    SELECT location, CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d
    FROM reported GROUP BY location)
  EXCEPT SELECT location, d FROM reported)
SELECT location, MIN(d) AS gap_start, MAX(d) AS gap_end, CAST(COUNT(*) AS INTEGER) AS n_days
FROM (SELECT location, d, d - CAST(row_number() OVER (PARTITION BY location ORDER BY d) AS INTEGER) AS run FROM missing)
GROUP BY location, run"""

ROLLING_7DAY_AVERAGE_CASES_SQL = f"""
SELECT a.report_date, a.location, a.daily_cases, SUM(b.daily_cases) / 7.0 AS avg_7d
FROM ({_DAILY_CASES}) a JOIN ({_DAILY_CASES}) b
  ON a.location = b.location AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
GROUP BY a.report_date, a.location, a.daily_cases"""

WEEKLY_NEW_CASES_PER_LOCATION_SQL = f"""
SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, location,
       CAST(SUM(c) AS BIGINT) AS new_cases, CAST(SUM(d) AS BIGINT) AS new_deaths
FROM ({_DATED_ROWS}) GROUP BY 1, 2"""

PEAK_DAY_PER_LOCATION_SQL = f"""
SELECT location, report_date AS peak_date, daily_cases AS peak_cases, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY daily_cases DESC, report_date ASC) AS rn,
         COUNT(*) OVER (PARTITION BY location) AS n_days
  FROM ({_DAILY_CASES})
) WHERE rn = 1"""

WEEKLY_DEATHS_PER_CASE_SQL = f"""
SELECT week_start, location, new_cases, new_deaths,
       CASE WHEN new_cases > 0 THEN CAST(new_deaths AS DOUBLE) / CAST(new_cases AS DOUBLE) END AS deaths_per_case
FROM (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, location,
         CAST(SUM(c) AS BIGINT) AS new_cases, CAST(SUM(d) AS BIGINT) AS new_deaths
  FROM ({_DATED_ROWS}) WHERE c IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)"""

GROWTH_7DAY_PER_LOCATION_SQL = f"""
SELECT report_date, location, avg_7d, prev_avg_7d,
       CASE WHEN prev_avg_7d <> 0 THEN avg_7d / prev_avg_7d - 1 END AS growth
FROM (
  SELECT a.report_date, a.location,
         SUM(CASE WHEN b.report_date >= a.report_date - 6 THEN b.daily_cases ELSE 0 END) / 7.0 AS avg_7d,
         SUM(CASE WHEN b.report_date < a.report_date - 6 THEN b.daily_cases ELSE 0 END) / 7.0 AS prev_avg_7d
  FROM ({_DAILY_CASES}) a JOIN ({_DAILY_CASES}) b
    ON a.location = b.location AND b.report_date BETWEEN a.report_date - 13 AND a.report_date
  GROUP BY a.report_date, a.location)"""
