"""Publishing the landed reports again as a clean feed, in the layout of the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.functions import count_value, strict_date
from epicount.operators import as_bigint, drop_headers, exact_sum, split_malformed
from epicount.plans.jobs import publish_once
from epicount.plans.quality import dedupe_relanded_rows, normalized_name
from epicount.plans.sqltext import NOT_HEADER, sql_count, sql_date
from epicount.sources import daily_reports
from epicount.workspace import path_exists, work_dir

# White space of any script, as trimming a name removes it.
BLANK_NAME = r"(?U)^[\s\x1c-\x1f]*\z"
CLEAN_FEED_SCHEMA = (
    "report_date DATE, location STRING, new_cases BIGINT, new_deaths BIGINT, total_cases BIGINT, total_deaths BIGINT"
)
# A name is quoted where it holds a comma or a quote, which is then doubled; blanks around it stay.
_LAYOUT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def usable_and_rejected(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report rows that can go into a clean feed, and the others with a reason.

    Copies of a file line count once and headers go. A row needs a location, a
    real date and at least one valid count; the others keep their raw texts.
    """
    rows = drop_headers(dedupe_relanded_rows(reports)).withColumns(
        {"day": strict_date("report_date"), "cases": count_value("new_cases"), "deaths": count_value("new_deaths")}
    )
    no_name = F.col("location").isNull() | F.col("location").rlike(BLANK_NAME)
    usable, rejected = split_malformed(
        rows,
        [
            (no_name, "missing_location"),
            (F.col("day").isNull(), "bad_date"),
            (F.col("cases").isNull() & F.col("deaths").isNull(), "no_valid_count"),
        ],
    )
    return (
        usable.select(F.col("day").alias("report_date"), "location", "cases", "deaths"),
        rejected.select("source_file", "line_no", "report_date", "location", "new_cases", "new_deaths", "reason"),
    )


def one_row_per_place_and_day(rows: DataFrame) -> DataFrame:
    """Daily and running sums per place, its spellings taken together.

    Spellings that differ in case, outer white space or Unicode form are one
    place, named by the spelling with the most rows (then the first in byte
    order). Rows are summed per spelling and day before names are compared, and
    dealt by name once for all that follows. A
    sum is NULL where no row has a valid count; running sums take it as 0.
    """
    daily = rows.groupBy("location", "report_date").agg(
        exact_sum("cases").alias("cases"), exact_sum("deaths").alias("deaths")
    )
    spellings = rows.groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
    same_place = Window.partitionBy("place").orderBy(F.desc("n_rows"), "location")
    names = spellings.withColumn("place", normalized_name("location")).select(
        "location", F.first("location").over(same_place).alias("name")
    )
    merged = (
        daily.join(names, "location")
        .repartition("name")
        .groupBy("name", "report_date")
        .agg(exact_sum("cases").alias("new_cases"), exact_sum("deaths").alias("new_deaths"))
    )
    so_far = Window.partitionBy("name").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)

    def running(count: str):
        return as_bigint(F.sum(F.coalesce(count, F.lit(0)).cast("decimal(19,0)")).over(so_far))

    return merged.select(
        "report_date", F.col("name").alias("location"), "new_cases", "new_deaths",
        running("new_cases").alias("total_cases"), running("new_deaths").alias("total_deaths"),
    )


def publish_clean_feed_job(
    spark: SparkSession, reports: DataFrame, output: str, *, quarantine: str | None = None
) -> None:
    """Write one clean line per place and day, as comma-separated text files.

    Each file starts with ``date,location,new_cases,new_deaths,total_cases,total_deaths``,
    the layout that the text jobs read. Rows left out go to ``quarantine`` (a
    Parquet folder) with a reason. Existing output paths are refused. Run on
    its own output, the job gives the same lines again.
    """
    for path in (output, quarantine):
        if path is not None and path_exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")
    usable, rejected = usable_and_rejected(reports)
    if quarantine is not None:
        publish_once(spark, quarantine, None, lambda staging: rejected.write.parquet(staging))
    clean = one_row_per_place_and_day(usable).withColumnRenamed("report_date", "date")
    publish_once(spark, output, None, lambda staging: clean.write.options(**_LAYOUT).csv(staging))


def read_clean_feed(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a clean feed as typed rows."""
    return spark.read.schema(CLEAN_FEED_SCHEMA).options(**_LAYOUT, enforceSchema=True).csv(path)


def publish_clean_feed_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`publish_clean_feed_job` on ``daily_reports`` and read the feed back."""
    out = work_dir(spark, "clean_feed")
    publish_clean_feed_job(spark, daily_reports(spark, tables_dir), out, quarantine=out + "-quarantine")
    return read_clean_feed(spark, out)


PUBLISH_CLEAN_FEED_SQL = f"""
WITH usable AS (
  SELECT location, lower(trim(nfc_normalize(location))) AS place, {sql_date('report_date')} AS day,
         {sql_count('new_cases')} AS cases, {sql_count('new_deaths')} AS deaths
  FROM (SELECT DISTINCT source_file, line_no, report_date, location, new_cases, new_deaths FROM daily_reports)
  WHERE {NOT_HEADER} AND trim(location) <> ''),
kept AS (SELECT * FROM usable WHERE day IS NOT NULL AND (cases IS NOT NULL OR deaths IS NOT NULL)),
names AS (
  SELECT place, location AS name,
         row_number() OVER (PARTITION BY place ORDER BY COUNT(*) DESC, encode(location)) AS choice
  FROM kept GROUP BY place, location),
daily AS (
  SELECT day, place, SUM(cases) AS cases, SUM(deaths) AS deaths FROM kept GROUP BY day, place)
SELECT day AS report_date, name AS location, CAST(cases AS BIGINT) AS new_cases, CAST(deaths AS BIGINT) AS new_deaths,
       CAST(SUM(coalesce(cases, 0)) OVER so_far AS BIGINT) AS total_cases,
       CAST(SUM(coalesce(deaths, 0)) OVER so_far AS BIGINT) AS total_deaths
FROM daily JOIN names USING (place) WHERE choice = 1
WINDOW so_far AS (PARTITION BY place ORDER BY day)"""
