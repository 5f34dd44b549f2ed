"""Per-location totals of counts: cases, deaths, ranges and requested ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.functions import AGGREGATE_LABELS, count_value, strict_date
from epicount.operators import (
    DEFAULT_END,
    DEFAULT_START,
    EARLIEST_DATE,
    LATEST_DATE,
    drop_headers,
    exclude_aggregates,
    exclude_year,
    exact_sum,
    filter_date_range,
    number_rows,
    range_rule_violation,
    sum_counts,
    sum_rates,
)
from epicount.plans.sqltext import NOT_HEADER, sql_count, sql_date, sql_has_label, sql_number
from epicount.sources import daily_reports, range_requests


def total_cases(
    reports: DataFrame,
    *,
    include_aggregates: bool = False,
    year: int = 2019,
    labels: Iterable[str] = AGGREGATE_LABELS,
) -> DataFrame:
    """Total new cases per location, leaving out rows dated in ``year``.

    Without ``include_aggregates``, rows whose location carries an aggregate
    label (World, International) are left out too. Rows with an unreadable
    date stay; rows with no location or a malformed count are skipped.
    Columns: location, total_cases.
    """
    rows = exclude_year(drop_headers(reports), year)
    if not include_aggregates:
        rows = exclude_aggregates(rows, labels)
    return sum_counts(rows, "new_cases", "total_cases")


def total_cases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`total_cases` over ``daily_reports``, aggregate labels left out."""
    return total_cases(daily_reports(spark, tables_dir))


def total_cases_with_aggregates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`total_cases` over ``daily_reports``, aggregate labels kept."""
    return total_cases(daily_reports(spark, tables_dir), include_aggregates=True)


def order_results_by_location(totals: DataFrame, key: str = "location") -> DataFrame:
    """Number result rows from 1 in ascending byte order of ``key``.

    Columns: position, then the input columns unchanged.
    """
    return number_rows(totals, key)


def order_results_by_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total_cases over ``daily_reports`` with its position in byte order."""
    return order_results_by_location(total_cases(daily_reports(spark, tables_dir)))


def deaths_in_range(reports: DataFrame, start: object = DEFAULT_START, end: object = DEFAULT_END) -> DataFrame:
    """Total new deaths per location over report dates in ``[start, end]``.

    The bounds are validated before anything is read. Unreadable dates are
    never in range. Columns: location, total_deaths.
    """
    rows = filter_date_range(drop_headers(reports), start, end)
    return sum_counts(rows, "new_deaths", "total_deaths")


def deaths_in_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`deaths_in_range` over ``daily_reports`` with the default range."""
    return deaths_in_range(daily_reports(spark, tables_dir))


def total_cases_in_range(reports: DataFrame, start: object = DEFAULT_START, end: object = DEFAULT_END) -> DataFrame:
    """Total new cases per location over report dates in ``[start, end]``."""
    rows = filter_date_range(drop_headers(reports), start, end)
    return sum_counts(rows, "new_cases", "total_cases")


def total_cases_in_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`total_cases_in_range` over ``daily_reports``, default range."""
    return total_cases_in_range(daily_reports(spark, tables_dir))


def sum_counts_per_location(reports: DataFrame) -> DataFrame:
    """Integer sum of valid new cases per location; no date or label filter."""
    return sum_counts(drop_headers(reports), "new_cases", "sum_new_cases")


def sum_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`sum_counts_per_location` over ``daily_reports``."""
    return sum_counts_per_location(daily_reports(spark, tables_dir))


def sum_rates_per_location(reports: DataFrame) -> DataFrame:
    """Double sum of new cases per location, fractional values accepted."""
    return sum_rates(drop_headers(reports), "new_cases", "sum_new_cases")


def sum_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`sum_rates_per_location` over ``daily_reports``."""
    return sum_rates_per_location(daily_reports(spark, tables_dir))


def deaths_per_case(reports: DataFrame) -> DataFrame:
    """Per location, total deaths over total cases, on rows with both valid.

    ``deaths_per_case`` is NULL when total cases are zero or negative.
    Columns: location, total_cases, total_deaths, deaths_per_case.
    """
    rows = drop_headers(reports).select(
        "location",
        count_value("new_cases").alias("_c"),
        count_value("new_deaths").alias("_d"),
    )
    sums = (
        rows.where(F.col("location").isNotNull() & F.col("_c").isNotNull() & F.col("_d").isNotNull())
        .groupBy("location")
        .agg(exact_sum("_c").alias("total_cases"), exact_sum("_d").alias("total_deaths"))
    )
    return sums.withColumn(
        "deaths_per_case",
        F.when(
            F.col("total_cases") > 0,
            F.try_divide(F.col("total_deaths").cast("double"), F.col("total_cases").cast("double")),
        ),
    )


def deaths_per_case_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`deaths_per_case` over ``daily_reports``."""
    return deaths_per_case(daily_reports(spark, tables_dir))


def validate_range_requests(requests: DataFrame) -> DataFrame:
    """Each stored request with the first range rule it breaks.

    Columns: request_id, is_valid, reason (NULL when valid).
    """
    reason = range_rule_violation("start_date", "end_date")
    return requests.select("request_id", reason.alias("reason")).select(
        "request_id", F.col("reason").isNull().alias("is_valid"), "reason"
    )


def validate_range_requests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`validate_range_requests` over ``range_requests``."""
    return validate_range_requests(range_requests(spark, tables_dir))


def deaths_for_requested_ranges(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Total new deaths per location for every valid stored range request.

    Report rows are first reduced to one row per (date, location) with a
    map-side combine. Each valid request is expanded into its days (at most
    the hundred days the range rules allow) and equi-joined on the date, so
    the range join never pairs a request with rows outside its days. Sums are
    dealt by location before, so a task holds the totals of its own places only.
    Columns: request_id, location, total_deaths.
    """
    valid = requests.where(range_rule_violation("start_date", "end_date").isNull())
    days = valid.select(
        "request_id",
        F.explode(F.sequence(strict_date("start_date"), strict_date("end_date"))).alias("report_date"),
    )
    # No valid request reaches beyond these days.
    daily = (
        filter_date_range(drop_headers(reports), EARLIEST_DATE, LATEST_DATE)
        .select(
            "report_date",
            "location",
            count_value("new_deaths").alias("_d"),
        )
        .where(F.col("report_date").isNotNull() & F.col("location").isNotNull() & F.col("_d").isNotNull())
        .groupBy("report_date", "location")
        .agg(exact_sum("_d").alias("_deaths"))
    )
    return (
        days.join(daily.repartition("location"), "report_date")
        .groupBy("request_id", "location")
        .agg(exact_sum("_deaths").alias("total_deaths"))
    )


def deaths_for_requested_ranges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`deaths_for_requested_ranges` over the stored requests."""
    return deaths_for_requested_ranges(range_requests(spark, tables_dir), daily_reports(spark, tables_dir))


def requested_deaths_then_and_now(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Deaths of every valid range request as known when it was made, and now.

    Report rows are first summed per (date, location, load time); each request
    then meets only the sums of its own days, dealt by location so that a task
    holds the totals of its own places only. Columns: request_id, location,
    deaths_then (rows loaded until the request was made), deaths_now, revision
    (what later reports added).
    """
    valid = requests.where(range_rule_violation("start_date", "end_date").isNull())
    days = valid.select(
        "request_id",
        "requested_at",
        F.explode(F.sequence(strict_date("start_date"), strict_date("end_date"))).alias("report_date"),
    )
    loads = (
        filter_date_range(drop_headers(reports), EARLIEST_DATE, LATEST_DATE)
        .select("report_date", "location", "loaded_at", count_value("new_deaths").alias("_d"))
        .where(F.col("location").isNotNull() & F.col("_d").isNotNull())
        .groupBy("report_date", "location", "loaded_at")
        .agg(exact_sum("_d").alias("_deaths"))
    )
    known = F.when(F.col("loaded_at") <= F.col("requested_at"), F.col("_deaths"))
    sums = (
        days.join(loads.repartition("location"), "report_date")
        .groupBy("request_id", "location")
        .agg(
            F.coalesce(exact_sum(known), F.lit(0).cast("bigint")).alias("deaths_then"),
            exact_sum("_deaths").alias("deaths_now"),
        )
    )
    return sums.withColumn("revision", F.col("deaths_now") - F.col("deaths_then"))


def requested_deaths_then_and_now_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`requested_deaths_then_and_now` over the stored requests."""
    return requested_deaths_then_and_now(range_requests(spark, tables_dir), daily_reports(spark, tables_dir))


_YEAR_KEPT = f"coalesce(year({sql_date('report_date')}) <> 2019, true)"

TOTAL_CASES_SQL = f"""
SELECT location, CAST(SUM(v) AS BIGINT) AS total_cases FROM (
  SELECT location, {sql_count('new_cases')} AS v FROM daily_reports
  WHERE {NOT_HEADER} AND {_YEAR_KEPT} AND NOT {sql_has_label()}
) WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location"""

TOTAL_CASES_WITH_AGGREGATES_SQL = f"""
SELECT location, CAST(SUM(v) AS BIGINT) AS total_cases FROM (
  SELECT location, {sql_count('new_cases')} AS v FROM daily_reports
  WHERE {NOT_HEADER} AND {_YEAR_KEPT}
) WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location"""

_IN_DEFAULT_RANGE = f"{sql_date('report_date')} BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'"

DEATHS_IN_RANGE_SQL = f"""
SELECT location, CAST(SUM(v) AS BIGINT) AS total_deaths FROM (
  SELECT location, {sql_count('new_deaths')} AS v FROM daily_reports
  WHERE {NOT_HEADER} AND {_IN_DEFAULT_RANGE}
) WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location"""

TOTAL_CASES_IN_RANGE_SQL = f"""
SELECT location, CAST(SUM(v) AS BIGINT) AS total_cases FROM (
  SELECT location, {sql_count('new_cases')} AS v FROM daily_reports
  WHERE {NOT_HEADER} AND {_IN_DEFAULT_RANGE}
) WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location"""

SUM_COUNTS_SQL = f"""
SELECT location, CAST(SUM(v) AS BIGINT) AS sum_new_cases FROM (
  SELECT location, {sql_count('new_cases')} AS v FROM daily_reports WHERE {NOT_HEADER}
) WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location"""

DEATHS_PER_CASE_SQL = f"""
SELECT location, CAST(SUM(c) AS BIGINT) AS total_cases, CAST(SUM(d) AS BIGINT) AS total_deaths,
       CASE WHEN SUM(c) > 0 THEN CAST(SUM(d) AS DOUBLE) / CAST(SUM(c) AS DOUBLE) END AS deaths_per_case
FROM (
  SELECT location, {sql_count('new_cases')} AS c, {sql_count('new_deaths')} AS d
  FROM daily_reports WHERE {NOT_HEADER}
) WHERE location IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL GROUP BY location"""

_REQUEST_REASON = f"""
CASE WHEN {sql_date('start_date')} IS NULL OR {sql_date('end_date')} IS NULL THEN 'bad_format'
     WHEN {sql_date('start_date')} < DATE '2019-12-31' THEN 'start_too_early'
     WHEN {sql_date('end_date')} > DATE '2020-04-08' THEN 'end_too_late'
     WHEN {sql_date('start_date')} > {sql_date('end_date')} THEN 'start_after_end' END"""

VALIDATE_RANGE_REQUESTS_SQL = f"""
SELECT request_id, reason IS NULL AS is_valid, reason
FROM (SELECT request_id, {_REQUEST_REASON} AS reason FROM range_requests)"""

DEATHS_FOR_REQUESTED_RANGES_SQL = f"""
WITH req AS (
  SELECT request_id, {sql_date('start_date')} AS s, {sql_date('end_date')} AS e
  FROM range_requests WHERE ({_REQUEST_REASON}) IS NULL
), rows AS (
  SELECT {sql_date('report_date')} AS d, location, {sql_count('new_deaths')} AS v
  FROM daily_reports WHERE {NOT_HEADER}
)
SELECT request_id, location, CAST(SUM(v) AS BIGINT) AS total_deaths
FROM req JOIN rows ON rows.d BETWEEN req.s AND req.e
WHERE location IS NOT NULL AND v IS NOT NULL
GROUP BY request_id, location"""

REQUESTED_DEATHS_THEN_AND_NOW_SQL = f"""
WITH req AS (
  SELECT request_id, requested_at, {sql_date('start_date')} AS s, {sql_date('end_date')} AS e
  FROM range_requests WHERE ({_REQUEST_REASON}) IS NULL
), rows AS (
  SELECT {sql_date('report_date')} AS d, location, loaded_at, {sql_count('new_deaths')} AS v
  FROM daily_reports WHERE {NOT_HEADER}
)
SELECT request_id, location,
       CAST(coalesce(SUM(v) FILTER (loaded_at <= requested_at), 0) AS BIGINT) AS deaths_then,
       CAST(SUM(v) AS BIGINT) AS deaths_now,
       CAST(coalesce(SUM(v) FILTER (loaded_at > requested_at), 0) AS BIGINT) AS revision
FROM req JOIN rows ON rows.d BETWEEN req.s AND req.e
WHERE location IS NOT NULL AND v IS NOT NULL
GROUP BY request_id, location"""

SUM_RATES_SQL = f"""
SELECT location, SUM(v) AS sum_new_cases FROM (
  SELECT location, {sql_number('new_cases')} AS v
  FROM daily_reports WHERE {NOT_HEADER}
) WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY location"""

ORDER_RESULTS_BY_LOCATION_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(location)) AS position, location, total_cases
FROM ({TOTAL_CASES_SQL})"""
