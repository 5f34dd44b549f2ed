"""Audits of the landed feeds: copies, lateness, file quality, name variants.

The audits are staged aggregations. Each stage groups by a key that the next
stage's key is a prefix of, with a map-side combine at every stage, so a
file, day or location holding a large share of all rows is reduced inside
its tasks before anything is shuffled.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicount.functions import count_value, has_label, is_header, strict_date, utc_day
from epicount.operators import defect_flags, drop_headers, exact_sum, latest_population, quarantine_reports
from epicount.plans.sqltext import NOT_HEADER, sql_count, sql_date, sql_has_label, sql_winners
from epicount.sinks import publish_version, read_latest
from epicount.sources import daily_reports, populations
from epicount.workspace import work_dir

REPORT_COLUMNS = (
    "source_file",
    "line_no",
    "loaded_at",
    "report_date",
    "location",
    "new_cases",
    "new_deaths",
    "total_cases",
    "total_deaths",
)


def aggregate_vs_location_sums(reports: DataFrame) -> DataFrame:
    """Per report day, World's new cases against the sum over plain locations.

    Plain locations carry neither aggregate label. Columns: report_date,
    world_cases, location_cases, difference (NULL when either side is).
    """
    rows = drop_headers(reports).select(
        strict_date("report_date").alias("report_date"), "location", count_value("new_cases").alias("_c")
    )
    rows = rows.where(
        F.col("report_date").isNotNull() & F.col("location").isNotNull() & F.col("_c").isNotNull()
    )
    per_day = rows.groupBy("report_date").agg(
        exact_sum(F.when(F.col("location") == F.lit("World"), F.col("_c"))).alias("world_cases"),
        exact_sum(F.when(~has_label("location"), F.col("_c"))).alias("location_cases"),
    )
    return per_day.withColumn("difference", F.col("world_cases") - F.col("location_cases"))


def aggregate_vs_location_sums_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`aggregate_vs_location_sums` over ``daily_reports``."""
    return aggregate_vs_location_sums(daily_reports(spark, tables_dir))


def reported_totals_mismatch(reports: DataFrame) -> DataFrame:
    """Per location, summed new cases against the largest reported total.

    Columns: location, sum_new_cases, max_reported_total, difference.
    """
    rows = drop_headers(reports).where(F.col("location").isNotNull())
    per_loc = rows.groupBy("location").agg(
        exact_sum(count_value("new_cases")).alias("sum_new_cases"),
        F.max(count_value("total_cases")).alias("max_reported_total"),
    )
    return per_loc.withColumn("difference", F.col("max_reported_total") - F.col("sum_new_cases"))


def reported_totals_mismatch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`reported_totals_mismatch` over ``daily_reports``."""
    return reported_totals_mismatch(daily_reports(spark, tables_dir))


def repeated_report_keys(reports: DataFrame) -> DataFrame:
    """(date, location) pairs reported on two or more rows.

    n_rows counts rows (exact copies included), n_files distinct files and
    n_lines distinct (file, line) pairs. Three stacked aggregations replace
    two distinct counts, which would otherwise expand every row.
    Columns: report_date, location, n_rows, n_files, n_lines.
    """
    rows = drop_headers(reports).select(
        strict_date("report_date").alias("report_date"), "location", "source_file", "line_no"
    )
    rows = rows.where(F.col("report_date").isNotNull() & F.col("location").isNotNull())
    per_line = rows.groupBy("report_date", "location", "source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_file = per_line.groupBy("report_date", "location", "source_file").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_lines")
    )
    per_key = per_file.groupBy("report_date", "location").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_lines").alias("n_lines"),
    )
    return per_key.where(F.col("n_rows") >= 2)


def repeated_report_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`repeated_report_keys` over ``daily_reports``."""
    return repeated_report_keys(daily_reports(spark, tables_dir))


def _line_block() -> Column:
    """The block of 64 neighbouring line numbers that a line belongs to."""
    return F.shiftright("line_no", 6)


def _line_bit() -> Column:
    """The line's own bit among those of its block; lines without a number share one."""
    place = F.coalesce(F.col("line_no").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def files_with_repeated_lines(reports: DataFrame) -> DataFrame:
    """The files (``source_file``) with a line number on more than one row, each once.

    Lines are counted and marked in blocks of 64, so neighbouring lines are
    put together inside their task and hardly anything is shuffled.
    """
    blocks = reports.groupBy("source_file", _line_block().alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(_line_bit()).alias("_lines")
    )
    return blocks.where(F.col("_rows") > F.bit_count("_lines")).select("source_file").distinct()


def split_by_repeated_lines(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of files whose lines all differ in number, and rows of the other files."""
    # One name per file that landed twice goes to every task.
    repeated = F.broadcast(files_with_repeated_lines(reports).withColumnRenamed("source_file", "_file"))
    same_file = F.col("source_file").eqNullSafe(F.col("_file"))
    return reports.join(repeated, same_file, "left_anti"), reports.join(repeated, same_file, "left_semi")


def dedupe_relanded_rows(reports: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): copies of re-landed lines go.

    Copies are identical in every column, so any one of them may stay. Rows
    with the same content at another file or line are separate reports and
    all stay. Headers are kept. Only files that hold a line number twice are
    compared row by row; the rows of all others stay where they are.
    """
    single, repeated = split_by_repeated_lines(reports.select(*REPORT_COLUMNS))
    return single.unionByName(repeated.distinct())


def dedupe_relanded_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated ``daily_reports`` as a new table and read it back."""
    table = work_dir(spark, "deduplicated_reports")
    publish_version(dedupe_relanded_rows(daily_reports(spark, tables_dir)), table, 1)
    return read_latest(spark, table)


def late_rows_per_load_day(reports: DataFrame, late_days: int = 7) -> DataFrame:
    """Per UTC load day, how many rows arrived more than ``late_days`` late.

    Columns: load_day, n_rows, n_dated, n_late, max_lag_days (NULL when no
    row of the day has a real date; rows dated after their load day count
    with a negative lag).
    """
    rows = drop_headers(reports).select(
        utc_day("loaded_at").alias("load_day"), strict_date("report_date").alias("_d")
    )
    lag = F.datediff("load_day", "_d")
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_d").alias("n_dated"),
        F.count(F.when(lag > F.lit(late_days), F.lit(1))).alias("n_late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def late_rows_per_load_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`late_rows_per_load_day` with the default allowance of 7 days."""
    return late_rows_per_load_day(daily_reports(spark, tables_dir))


def source_file_quality(reports: DataFrame) -> DataFrame:
    """Per landed file: distinct lines, malformed lines and landings.

    n_lines and n_bad_lines count distinct non-header line numbers; a line
    is bad with an unreadable date, a NULL or blank location, or a malformed
    new_cases or new_deaths. n_landings is the most rows sharing one line
    number (headers included). Lines are marked by a bit in blocks of 64, so a
    task holds one entry per block and a file with a large share of the rows is
    spread over many tasks; rows per line are counted only in files that hold
    a line number twice.
    Columns: source_file, loaded_at, n_lines, n_bad_lines, n_landings.
    """
    bad = F.col("bad_date") | F.col("bad_location") | F.col("bad_new_cases") | F.col("bad_new_deaths")
    data_line = ~is_header("location")
    marked = defect_flags(reports).select(
        "source_file",
        "loaded_at",
        _line_block().alias("_block"),
        F.when(data_line, _line_bit()).alias("_data"),
        F.when(bad, _line_bit()).alias("_bad"),
    )
    per_block = marked.groupBy("source_file", "_block").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.coalesce(F.bit_or("_data"), F.lit(0)).alias("_data"),
        F.coalesce(F.bit_or("_bad"), F.lit(0)).alias("_bad"),
    )
    per_file = per_block.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum(F.bit_count("_data")).alias("n_lines"),
        F.sum(F.bit_count(F.col("_data").bitwiseAND(F.col("_bad")))).alias("n_bad_lines"),
    )
    _, repeated = split_by_repeated_lines(reports.select("source_file", "line_no"))
    landings = (
        repeated.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(F.col("source_file").alias("_file")).agg(F.max("_copies").alias("_landings"))
    )
    return per_file.join(landings, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file", "loaded_at", "n_lines", "n_bad_lines", F.coalesce("_landings", F.lit(1)).alias("n_landings")
    )


def source_file_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`source_file_quality` over ``daily_reports``."""
    return source_file_quality(daily_reports(spark, tables_dir))


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """NFC form, outer white space trimmed, then full Unicode lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def location_name_variants(reports: DataFrame) -> DataFrame:
    """Location spellings that differ only in case, outer blanks or composition.

    Rows are first counted per exact spelling (map-side combined), so the
    Python normalisation runs once per distinct spelling, never per row.
    Columns: normalized, n_variants, variants (byte order), n_rows.
    """
    spellings = (
        drop_headers(reports)
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grouped = (
        spellings.withColumn("normalized", normalized_name("location"))
        .groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.array_sort(F.collect_list("location")).alias("variants"),
            F.sum("_n").alias("n_rows"),
        )
    )
    return grouped.where(F.col("n_variants") >= 2)


def location_name_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`location_name_variants` over ``daily_reports``."""
    return location_name_variants(daily_reports(spark, tables_dir))


def match_locations_to_populations(reports: DataFrame, pops: DataFrame) -> DataFrame:
    """The population row each reported location spelling belongs to.

    A spelling matches the winning population of the same bytes (``exact``),
    else of the same name up to case, outer blanks and composition
    (``normalized``; the highest seq among several), else none. Names are
    normalised once per distinct spelling. Columns: location, match_kind,
    population_location, population, n_rows.
    """
    spellings = (
        drop_headers(reports)
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("_name", normalized_name("location"))
    )
    winners = latest_population(pops).where(F.col("location").isNotNull())
    winner = F.struct("seq", F.col("location").alias("name"), "population")
    exact = winners.select("location", winner.alias("_exact"))
    similar = winners.groupBy(normalized_name("location").alias("_name")).agg(F.max(winner).alias("_similar"))
    found = F.coalesce("_exact", "_similar")
    return (
        spellings.join(exact, "location", "left")
        .join(similar, "_name", "left")
        .select(
            "location",
            F.when(F.col("_exact").isNotNull(), "exact")
            .when(F.col("_similar").isNotNull(), "normalized")
            .otherwise("none")
            .alias("match_kind"),
            found["name"].alias("population_location"),
            found["population"].alias("population"),
            "n_rows",
        )
    )


def match_locations_to_populations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`match_locations_to_populations` over the landed tables."""
    return match_locations_to_populations(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def quarantine_malformed_reports(reports: DataFrame) -> DataFrame:
    """Non-header rows with a defect, flagged per defect.

    Columns: source_file, line_no, bad_date, bad_location, bad_new_cases,
    bad_new_deaths.
    """
    return quarantine_reports(drop_headers(reports)).select(
        "source_file", "line_no", "bad_date", "bad_location", "bad_new_cases", "bad_new_deaths"
    )


def quarantine_malformed_reports_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table for ``daily_reports`` and read it back."""
    table = work_dir(spark, "quarantine")
    publish_version(quarantine_malformed_reports(daily_reports(spark, tables_dir)), table, 1)
    return read_latest(spark, table)


AGGREGATE_VS_LOCATION_SUMS_SQL = f"""
SELECT report_date, world_cases, location_cases, world_cases - location_cases AS difference FROM (
  SELECT report_date,
         CAST(SUM(CASE WHEN location = 'World' THEN c END) AS BIGINT) AS world_cases,
         CAST(SUM(CASE WHEN NOT {sql_has_label()} THEN c END) AS BIGINT) AS location_cases
  FROM (SELECT {sql_date('report_date')} AS report_date, location, {sql_count('new_cases')} AS c
        FROM daily_reports WHERE {NOT_HEADER})
  WHERE report_date IS NOT NULL AND location IS NOT NULL AND c IS NOT NULL
  GROUP BY report_date)"""

REPORTED_TOTALS_MISMATCH_SQL = f"""
SELECT location, s AS sum_new_cases, m AS max_reported_total, m - s AS difference FROM (
  SELECT location, CAST(SUM({sql_count('new_cases')}) AS BIGINT) AS s,
         MAX({sql_count('total_cases')}) AS m
  FROM daily_reports WHERE {NOT_HEADER} AND location IS NOT NULL GROUP BY location)"""

REPEATED_REPORT_KEYS_SQL = f"""
SELECT report_date, location, COUNT(*) AS n_rows, COUNT(DISTINCT source_file) AS n_files,
       COUNT(DISTINCT (source_file, line_no)) AS n_lines
FROM (SELECT {sql_date('report_date')} AS report_date, location, source_file, line_no
      FROM daily_reports WHERE {NOT_HEADER})
WHERE report_date IS NOT NULL AND location IS NOT NULL
GROUP BY report_date, location HAVING COUNT(*) >= 2"""

DEDUPE_RELANDED_ROWS_SQL = """
SELECT DISTINCT source_file, line_no, loaded_at, report_date, location, new_cases, new_deaths,
       total_cases, total_deaths
FROM daily_reports"""

LATE_ROWS_PER_LOAD_DAY_SQL = f"""
SELECT load_day, COUNT(*) AS n_rows, COUNT(d) AS n_dated,
       COUNT(CASE WHEN load_day - d > 7 THEN 1 END) AS n_late,
       CAST(MAX(load_day - d) AS INTEGER) AS max_lag_days
FROM (SELECT DATE '1970-01-01' + CAST(floor(epoch(loaded_at) / 86400) AS INTEGER) AS load_day,
             {sql_date('report_date')} AS d
      FROM daily_reports WHERE {NOT_HEADER})
GROUP BY load_day"""

_BAD_ROW = f"""({sql_date('report_date')} IS NULL OR location IS NULL OR trim(location) = ''
   OR {sql_count('new_cases')} IS NULL OR {sql_count('new_deaths')} IS NULL)"""

SOURCE_FILE_QUALITY_SQL = f"""
WITH per_line AS (
  SELECT source_file, line_no, MAX(loaded_at) AS loaded_at, COUNT(*) AS copies,
         bool_and(location IS NOT DISTINCT FROM 'location') AS header,
         bool_or({_BAD_ROW}) AS bad
  FROM daily_reports GROUP BY source_file, line_no
)
SELECT source_file, MAX(loaded_at) AS loaded_at,
       COUNT(CASE WHEN NOT header THEN 1 END) AS n_lines,
       COUNT(CASE WHEN NOT header AND bad THEN 1 END) AS n_bad_lines,
       MAX(copies) AS n_landings
FROM per_line GROUP BY source_file"""

QUARANTINE_MALFORMED_REPORTS_SQL = f"""
SELECT source_file, line_no, bad_date, bad_location, bad_new_cases, bad_new_deaths FROM (
  SELECT source_file, line_no,
         {sql_date('report_date')} IS NULL AS bad_date,
         (location IS NULL OR trim(location) = '') AS bad_location,
         {sql_count('new_cases')} IS NULL AS bad_new_cases,
         {sql_count('new_deaths')} IS NULL AS bad_new_deaths
  FROM daily_reports WHERE {NOT_HEADER})
WHERE bad_date OR bad_location OR bad_new_cases OR bad_new_deaths"""

# DuckDB's trim removes spaces only, where the query strips all outer white
# space; the two agree on feeds whose outer blanks are spaces.
MATCH_LOCATIONS_TO_POPULATIONS_SQL = f"""
WITH w AS (SELECT *, lower(trim(nfc_normalize(location))) AS name FROM ({sql_winners()}) WHERE location IS NOT NULL),
spellings AS (
  SELECT location, lower(trim(nfc_normalize(location))) AS name, COUNT(*) AS n_rows
  FROM daily_reports WHERE {NOT_HEADER} AND location IS NOT NULL GROUP BY location)
SELECT s.location,
       CASE WHEN e.location IS NOT NULL THEN 'exact' WHEN n.name IS NOT NULL THEN 'normalized' ELSE 'none' END
         AS match_kind,
       coalesce(e.location, n.location) AS population_location, coalesce(e.population, n.population) AS population,
       s.n_rows
FROM spellings s LEFT JOIN w e ON e.location = s.location
LEFT JOIN (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1) n ON n.name = s.name"""

LOCATION_NAME_VARIANTS_SQL = f"""
SELECT normalized, COUNT(*) AS n_variants, list_sort(list(location)) AS variants, SUM(n) AS n_rows
FROM (
  SELECT location, lower(trim(nfc_normalize(location))) AS normalized, COUNT(*) AS n
  FROM daily_reports WHERE {NOT_HEADER} AND location IS NOT NULL
  GROUP BY location)
GROUP BY normalized HAVING COUNT(*) >= 2"""
