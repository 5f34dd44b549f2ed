"""Landing and incremental maintenance of stored tables.

* :func:`land_report_lines` types raw report lines into a table keyed by
  (source_file, line_no), recording why a line is not clean.
* :func:`landing_reports_to_table` adds such rows to a stored table, once each.
* :func:`merge_total_cases_batch` folds one batch of landed files into stored
  per-location case totals, remembering which files it has merged.
* :func:`merge_population_batch` upserts population rows into the dimension.

Stored tables are published as numbered versions (``epicount.sinks``): a
merge starts from the latest version and publishes the next one, and a merge
stopped half-way leaves the table as it was. Re-running a merge is harmless:
landed lines and merged files are skipped and upserts are keyed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.functions import HEADER_LOCATION, count_value, number_value, strict_date, utc_day
from epicount.operators import drop_headers, exact_sum, exclude_aggregates, exclude_year
from epicount.plans.sqltext import sql_report_line_rows
from epicount.sinks import (
    latest_version, publish_version, read_increments, read_latest, read_latest_versioned, read_versions,
)
from epicount.sources import daily_reports, populations, report_fields, report_lines
from epicount.workspace import list_children, work_dir

LANDED_SCHEMA = (
    "source_file STRING, line_no BIGINT, report_date DATE, location STRING, "
    "new_cases BIGINT, new_deaths BIGINT, problem STRING"
)
_LANDED_PARTITIONED_SCHEMA = LANDED_SCHEMA + ", landing_day STRING"
KEY = ["source_file", "line_no"]


def land_report_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of raw report lines, one per (source_file, line_no).

    Blank lines and headers (field 1 exactly ``location``) are dropped and a
    line landed twice is kept once. report_date is the field-0 date when it
    is a real ``yyyy-MM-dd`` day; new_cases and new_deaths are BIGINT when
    they are signed digit runs (blanks and carriage returns trimmed).
    ``problem`` is NULL for a clean line, else the defects joined by ``;``:
    bad_date, missing_location, bad_new_cases, bad_new_deaths.
    """
    fields = report_fields(lines).where(~F.col("location").eqNullSafe(F.lit(HEADER_LOCATION)))
    typed = fields.select(
        "source_file",
        "line_no",
        strict_date("date_text").alias("report_date"),
        "location",
        count_value("new_cases_text", strip_cr=True).alias("new_cases"),
        count_value("new_deaths_text", strip_cr=True).alias("new_deaths"),
    )
    defects = F.array_compact(
        F.array(
            F.when(F.col("report_date").isNull(), F.lit("bad_date")),
            F.when(F.col("location").isNull() | (F.trim("location") == F.lit("")), F.lit("missing_location")),
            F.when(F.col("new_cases").isNull(), F.lit("bad_new_cases")),
            F.when(F.col("new_deaths").isNull(), F.lit("bad_new_deaths")),
        )
    )
    with_problem = typed.withColumn(
        "problem", F.when(F.size(defects) > 0, F.array_join(defects, ";"))
    )
    return with_problem.dropDuplicates(KEY)


def landing_day(source_file: str | Column = "source_file") -> Column:
    """The ``yyyy-MM-dd`` day in a landed file's path, ``none`` where it has none."""
    day = F.regexp_extract(source_file, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(day != F.lit(""), day).otherwise(F.lit("none"))


def landing_reports_to_table(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Add landed report lines to the typed table at ``table_dir``; returns the table.

    The table is partitioned by landing day. A run reads the keys of the days
    its lines belong to, appends the lines that are new there and touches
    nothing else, so runs over the same or a grown input leave exactly one row
    per line. Of two runs at the same time the second to finish fails.
    """
    version = latest_version(spark, table_dir) or 0
    # One value per landing day reaches the driver.
    days = [r[0] for r in lines.select(landing_day().alias("d")).distinct().collect()]
    incoming = land_report_lines(lines).withColumn("landing_day", landing_day())
    known = read_increments(spark, table_dir, _LANDED_PARTITIONED_SCHEMA).where(F.col("landing_day").isin(days))
    new = incoming.join(known.select("landing_day", *KEY), ["landing_day", *KEY], "left_anti")
    publish_version(new.hint("rebalance", "landing_day"), table_dir, version + 1, partition_by=("landing_day",))
    return read_landed_reports(spark, table_dir)


def read_landed_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed table kept by :func:`landing_reports_to_table`."""
    return read_increments(spark, table_dir, _LANDED_PARTITIONED_SCHEMA).drop("landing_day")


def landing_reports_to_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land ``report_lines`` twice into a fresh table (a rerun) and read it."""
    table = work_dir(spark, "landed_reports")
    lines = report_lines(spark, tables_dir)
    landing_reports_to_table(spark, lines, table)
    return landing_reports_to_table(spark, lines, table)


# A merge publishes what it adds to the totals and the files it has merged in one
# step. Both are spread over versions: one in LEDGER_SPAN holds the totals and all
# files so far, the others only what their own batch adds. So a merge writes no
# more than its batch, and readers see few folders however many there have been.
TOTALS_STORE_SCHEMA = "location STRING, total_cases BIGINT, source_file STRING, kind STRING"
LEDGER_SPAN = 32


def file_contributions(batch: DataFrame) -> DataFrame:
    """What each landed file adds to the per-location case totals.

    Copies of a line landed twice count once. Every file of the batch gets
    one row with a NULL location, so files without a counted line are still
    recorded as merged. Columns: source_file, location, total_cases.
    """
    lines = batch.dropDuplicates(KEY)
    per_file = (
        _counted_rows(lines, keep=("source_file",))
        .groupBy("source_file", "location")
        .agg(exact_sum("_v").alias("total_cases"))
    )
    files = lines.select("source_file").distinct().select(
        "source_file", F.lit(None).cast("string").alias("location"), F.lit(None).cast("bigint").alias("total_cases")
    )
    return per_file.unionByName(files)


def _counted_rows(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Rows that count towards total_cases, with their typed new_cases ``_v``."""
    rows = exclude_aggregates(exclude_year(drop_headers(df)))
    v = count_value("new_cases")
    return rows.select(*keep, "location", v.alias("_v")).where(
        F.col("location").isNotNull() & F.col("_v").isNotNull()
    )


def merge_total_cases_batch(spark: SparkSession, batch: DataFrame, store_dir: str) -> int:
    """Fold one batch of landed report rows into stored per-location totals.

    Rows count as in :func:`~epicount.plans.totals.total_cases`. Files in the
    ledger are skipped, so merging a batch again after a failure counts
    nothing twice, and within the batch a line landed twice counts once. The
    batch's own sums and files are added to the store, which is put together every
    ``LEDGER_SPAN`` merges. Of two merges at the same time the
    second to finish fails and can be run again. Returns the version published.
    """
    version = latest_version(spark, store_dir) or 0
    ledger = merged_files(spark, store_dir, version)
    # A sort-merge join holds for a ledger of any size.
    fresh = file_contributions(batch).join(ledger.hint("merge"), "source_file", "left_anti")
    added = fresh.where(F.col("location").isNotNull()).select("location", "total_cases")
    files = fresh.where(F.col("location").isNull()).select("source_file")
    if (version + 1) % LEDGER_SPAN == 0:
        added = _stored_sums(spark, store_dir, version).unionByName(added)
        files = files.unionByName(ledger)
    totals = _total_per_location(added).withColumn("kind", F.lit("total"))
    entries = files.withColumn("kind", F.lit("file"))
    publish_version(
        totals.unionByName(entries, allowMissingColumns=True), store_dir, version + 1, partition_by=("kind",)
    )
    return version + 1


def _total_per_location(sums: DataFrame) -> DataFrame:
    return sums.groupBy("location").agg(exact_sum("total_cases").alias("total_cases"))


def _store_since_put_together(spark: SparkSession, store_dir: str, version: int, kind: str) -> DataFrame:
    complete = version - version % LEDGER_SPAN
    store = read_versions(spark, store_dir, TOTALS_STORE_SCHEMA, max(complete, 1), version)
    return store.where(F.col("kind") == F.lit(kind))


def _stored_sums(spark: SparkSession, store_dir: str, version: int) -> DataFrame:
    return _store_since_put_together(spark, store_dir, version, "total").select("location", "total_cases")


def merged_files(spark: SparkSession, store_dir: str, version: int) -> DataFrame:
    """The files (``source_file``) merged up to ``version``, each once."""
    return _store_since_put_together(spark, store_dir, version, "file").select("source_file")


def stored_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current stored totals: location, total_cases."""
    return _total_per_location(_stored_sums(spark, store_dir, latest_version(spark, store_dir) or 0))


def replay_load_days(spark: SparkSession, reports: DataFrame, store_dir: str, retry_first: bool = False) -> None:
    """Merge a whole report table into the store, one load day after the other.

    The table is first laid out in one folder per UTC load day, as files
    arrive, so each merge reads its own day only. With ``retry_first`` the
    first day is merged twice, as after a failed run.
    """
    by_day = work_dir(spark, "reports_by_load_day")
    rows = reports.select(*KEY, "report_date", "location", "new_cases", utc_day("loaded_at").alias("load_day"))
    rows.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(by_day)
    days = sorted(name for name in list_children(spark, by_day) if name.startswith("load_day="))
    for day in days[:1] * retry_first + days:
        batch = spark.read.schema(rows.drop("load_day").schema).parquet(f"{by_day}/{day}")
        merge_total_cases_batch(spark, batch, store_dir)


def incremental_total_cases_merge_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``daily_reports`` into stored totals one load day at a time.

    Batches are merged in load order; the first batch is merged a second
    time, as a retry after a failure would, to show that it counts once.
    """
    store = work_dir(spark, "total_cases_store")
    replay_load_days(spark, daily_reports(spark, tables_dir), store, retry_first=True)
    return stored_totals(spark, store)


POPULATION_TABLE_SCHEMA = "location STRING, seq BIGINT, population STRING, population_value DOUBLE"


def merge_population_batch(spark: SparkSession, rows: DataFrame, table_dir: str) -> int:
    """Upsert population rows into the dimension table keyed by location.

    A row with a blank population changes nothing; otherwise the row with
    the highest seq per location wins, whether it is stored or new, so
    applying a batch again changes nothing. Returns the version published.
    """
    current, stored = read_latest_versioned(spark, table_dir, POPULATION_TABLE_SCHEMA)
    stored = stored.select("location", "seq", "population")
    usable = rows.where(F.col("population").isNotNull() & (F.trim("population") != F.lit(""))).select(
        "location", "seq", "population"
    )
    winner = (
        stored.unionByName(usable)
        .groupBy("location")
        .agg(F.max_by(F.struct("seq", "population"), "seq").alias("_w"))
        .select(
            "location",
            F.col("_w.seq").alias("seq"),
            F.col("_w.population").alias("population"),
            number_value(F.col("_w.population")).alias("population_value"),
        )
    )
    version = (current or 0) + 1
    publish_version(winner, table_dir, version)
    return version


def merge_population_updates_from_tables(spark: SparkSession, tables_dir: str, n_batches: int = 4) -> DataFrame:
    """Apply ``populations`` in seq order in ``n_batches`` batches, one twice.

    Batches are equal-width seq ranges (bounds come from one small
    aggregate); the last batch is applied again to show it changes nothing.
    """
    pops = populations(spark, tables_dir)
    bounds = pops.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    table = work_dir(spark, "population_dimension")
    if bounds["lo"] is None:
        return read_latest(spark, table, POPULATION_TABLE_SCHEMA)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // n_batches))
    edges = list(range(lo, hi + 1, width))
    for start in edges + [edges[-1]]:
        batch = pops.where((F.col("seq") >= F.lit(start)) & (F.col("seq") < F.lit(start + width)))
        merge_population_batch(spark, batch, table)
    return read_latest(spark, table, POPULATION_TABLE_SCHEMA)


INCREMENTAL_TOTAL_CASES_MERGE_SQL = """
SELECT location, CAST(SUM(v) AS BIGINT) AS total_cases FROM (
  SELECT location,
         CASE WHEN regexp_full_match(trim(new_cases), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(new_cases) AS BIGINT) END AS v,
         CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS d
  FROM (SELECT DISTINCT source_file, line_no, report_date, location, new_cases FROM daily_reports)
  WHERE location IS DISTINCT FROM 'location'
    AND NOT coalesce(contains(location, 'World') OR contains(location, 'International'), false)
) WHERE location IS NOT NULL AND v IS NOT NULL AND coalesce(year(d) <> 2019, true)
GROUP BY location"""


LANDING_REPORTS_TO_TABLE_SQL = f"""
SELECT DISTINCT source_file, line_no, report_date, location, cases AS new_cases, deaths AS new_deaths,
       NULLIF(concat_ws(';',
         CASE WHEN report_date IS NULL THEN 'bad_date' END,
         CASE WHEN location IS NULL OR trim(location) = '' THEN 'missing_location' END,
         CASE WHEN cases IS NULL THEN 'bad_new_cases' END,
         CASE WHEN deaths IS NULL THEN 'bad_new_deaths' END), '') AS problem
FROM ({sql_report_line_rows()})"""
