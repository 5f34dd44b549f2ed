"""The streaming jobs. Each ``start_*`` function starts a query and returns it.

Every query reads landed files, so ``trigger`` decides how it runs:
``{"availableNow": True}`` (the default) processes what has landed, in
micro-batches, and stops; ``{"processingTime": "1 minute"}`` keeps running.
Started again with the same checkpoint, a query resumes after the last
file it committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epicount.functions import count_value, strict_date, utc_day
from epicount.operators import (
    DEFAULT_END,
    DEFAULT_START,
    drop_headers,
    exact_sum,
    exclude_aggregates,
    exclude_year,
    filter_date_range,
    quarantine_reports,
    sum_counts,
    validate_date_range,
)
from epicount.plans.jobs import report_rows
from epicount.plans.landing import landing_reports_to_table
from epicount.plans.rates import rate_rows
from epicount.sinks import publish_version, read_latest, read_versions
from epicount.streaming.sinks import KeyedUpsert

TOTAL_CASES_SCHEMA = "location STRING, total_cases BIGINT"
TOTAL_DEATHS_SCHEMA = "location STRING, total_deaths BIGINT"
CASES_PER_MILLION_SCHEMA = "location STRING, cases_per_million DOUBLE"
QUARANTINE_SCHEMA = (
    "source_file STRING, line_no BIGINT, bad_date BOOLEAN, bad_location BOOLEAN, "
    "bad_new_cases BOOLEAN, bad_new_deaths BOOLEAN"
)
DAILY_TOTALS_SCHEMA = "report_date DATE, location STRING, new_cases BIGINT, new_deaths BIGINT"
UNTIMELY_SCHEMA = (
    "source_file STRING, line_no BIGINT, loaded_at TIMESTAMP, report_date DATE, location STRING, "
    "new_cases BIGINT, new_deaths BIGINT"
)
RECONCILIATION_SCHEMA = (
    "report_date DATE, location STRING, table_cases BIGINT, line_cases BIGINT, difference BIGINT"
)
COUNTED_LINES_SCHEMA = (
    "feed STRING, source_file STRING, line_no BIGINT, location STRING, report_date DATE, cases BIGINT"
)
# Reports are revised for up to this many days after their date.
DEFAULT_ALLOWANCE_DAYS = 40

_AVAILABLE_NOW = {"availableNow": True}


def _upsert(
    result: DataFrame, table_dir: str, key: list[str], schema: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    return (
        result.writeStream.outputMode("update")
        .foreachBatch(KeyedUpsert(table_dir, key, schema))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start()
    )


def _append(result: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start(path)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish.

    Re-raises the query's failure, if any.
    """
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_total_cases(
    reports: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-location case totals (no 2019, no aggregate labels) up to date.

    Every row counts, re-landed copies included, exactly as the batch total.
    """
    rows = exclude_aggregates(exclude_year(drop_headers(reports)))
    totals = sum_counts(rows, "new_cases", "total_cases")
    return _upsert(totals, table_dir, ["location"], TOTAL_CASES_SCHEMA, checkpoint, trigger)


def start_deaths_in_range(
    reports: DataFrame,
    table_dir: str,
    checkpoint: str,
    start: object = DEFAULT_START,
    end: object = DEFAULT_END,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-location death totals over ``[start, end]`` up to date.

    The range is checked before the query starts. Rows for old dates count
    whenever they arrive.
    """
    validate_date_range(start, end)
    rows = filter_date_range(drop_headers(reports), start, end)
    totals = sum_counts(rows, "new_deaths", "total_deaths")
    return _upsert(totals, table_dir, ["location"], TOTAL_DEATHS_SCHEMA, checkpoint, trigger)


def start_cases_per_million(
    reports: DataFrame, pops: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-location cases per million up to date against static populations.

    The winning population per location is computed once from the static
    table and joined to each micro-batch (broadcast when proven small).
    """
    rates = rate_rows(reports, pops, "new_cases")
    sums = rates.groupBy("location").agg(F.sum("rate").alias("cases_per_million"))
    return _upsert(sums, table_dir, ["location"], CASES_PER_MILLION_SCHEMA, checkpoint, trigger)


def start_quarantine_malformed(
    reports: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every malformed non-header row, flagged per defect, to ``path``."""
    bad = quarantine_reports(drop_headers(reports)).select(
        "source_file", "line_no", "bad_date", "bad_location", "bad_new_cases", "bad_new_deaths"
    )
    return _append(bad, path, checkpoint, trigger)


def start_landing_reports(
    lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the typed table of report lines at ``table_dir`` up to date.

    Every micro-batch is added as in
    :func:`~epicount.plans.landing.landing_reports_to_table`, which knows the
    lines it has from the table itself. The stream holds no state, and a file
    that lands again or a replayed micro-batch adds nothing.
    """
    return (
        lines.writeStream.foreachBatch(
            lambda batch, _: landing_reports_to_table(batch.sparkSession, batch, table_dir)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start()
    )


def _timed_rows(reports: DataFrame, allowance_days: int) -> DataFrame:
    """Non-header rows with a real date and a location, and whether each came in time.

    A row is in time from its report date on, until ``allowance_days`` days
    later, by the UTC day it was loaded. This depends on the row alone, not on
    the file or micro-batch that brings it.
    """
    rows = drop_headers(reports).select(
        "source_file",
        "line_no",
        "loaded_at",
        strict_date("report_date").alias("report_date"),
        "location",
        count_value("new_cases").alias("new_cases"),
        count_value("new_deaths").alias("new_deaths"),
    )
    rows = rows.where(F.col("report_date").isNotNull() & F.col("location").isNotNull())
    days_after = F.date_diff(utc_day("loaded_at"), "report_date")
    return rows.withColumn("in_time", F.coalesce(days_after.between(0, allowance_days), F.lit(False)))


def start_daily_totals_with_watermark(
    reports: DataFrame,
    path: str,
    checkpoint: str,
    allowance_days: int = DEFAULT_ALLOWANCE_DAYS,
    disorder_days: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily totals per location by report date, each day written once it is closed.

    Rows loaded more than ``allowance_days`` after their report date, or before
    it, do not count; :func:`start_untimely_rows` keeps them. A day closes when
    the latest report date among counted rows is more than ``allowance_days``
    (and ``disorder_days``) past it. Files may be cut and batched in any way as
    long as they arrive in load order; where they may arrive up to some days out
    of it, ``disorder_days`` says how many. Days still open when the input ends
    are not written. Days are UTC calendar days whatever the session time zone.
    """
    rows = _timed_rows(reports, allowance_days).where("in_time")
    # Epoch seconds, as a cast would take midnight in the session's time zone.
    day = F.timestamp_seconds(F.unix_date("report_date").cast("long") * F.lit(86400))
    daily = (
        rows.withColumn("event_time", day)
        .withWatermark("event_time", f"{allowance_days + disorder_days} days")
        .groupBy(F.window("event_time", "1 day"), "location")
        .agg(exact_sum("new_cases").alias("new_cases"), exact_sum("new_deaths").alias("new_deaths"))
        .select(utc_day("window.start").alias("report_date"), "location", "new_cases", "new_deaths")
    )
    return _append(daily, path, checkpoint, trigger)


def start_untimely_rows(
    reports: DataFrame,
    path: str,
    checkpoint: str,
    allowance_days: int = DEFAULT_ALLOWANCE_DAYS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the rows that the watermarked daily totals leave out to ``path``.

    With the same allowance, these rows and the written totals add up to the
    batch totals of every closed day.
    """
    return _append(_timed_rows(reports, allowance_days).where("not in_time").drop("in_time"), path, checkpoint, trigger)


def start_feed_reconciliation(
    reports: DataFrame, lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep new cases per day and location of the typed feed and the line feed side by side.

    Both feeds are one stream of counts, each from its feed. A file line counts
    once however often it lands, and either feed may be any time ahead of the
    other. Counted lines are kept as a table of their own in ``table_dir``, which
    each micro-batch is compared with as a whole, so the stream holds no state and
    its work follows the new lines. A feed without a valid row for a day and
    location has NULL there, and so has the difference.
    """
    typed = drop_headers(reports).select(
        F.lit("table").alias("feed"), "source_file", "line_no", "location",
        strict_date("report_date").alias("report_date"), count_value("new_cases").alias("cases"),
    )
    split = report_rows(lines).select(
        F.lit("lines").alias("feed"), "source_file", "line_no", "location", "report_date", "cases"
    )
    rows = typed.unionByName(split).where("location is not null and report_date is not null and cases is not null")
    return (
        rows.writeStream.foreachBatch(lambda batch, batch_id: _compare_new_lines(batch, batch_id, table_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start()
    )


def _compare_new_lines(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add the lines of a micro-batch that are new to the compared sums.

    Both the counted lines and the sums get version ``batch_id + 1``, made from
    earlier versions alone: a replayed micro-batch leaves what it has published
    and does the rest.
    """
    spark, version, line = batch.sparkSession, batch_id + 1, ["feed", "source_file", "line_no"]
    writer = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    counted = f"{table_dir.rstrip('/')}/counted"
    known = read_versions(spark, counted, COUNTED_LINES_SCHEMA, 1, batch_id).select(line)
    # Only files that land again have known lines.
    landed_again = known.join(batch.select(line[:2]).distinct(), line[:2], "left_semi")
    new = batch.dropDuplicates(line).join(landed_again, line, "left_anti")
    path = publish_version(new, counted, version, writer=writer)
    added = spark.read.schema(COUNTED_LINES_SCHEMA).parquet(path)
    sides = {"table": "table_cases", "lines": "line_cases"}
    counts = added.select(
        "report_date", "location", *[F.when(F.col("feed") == feed, F.col("cases")).alias(out) for feed, out in sides.items()]
    )
    before = read_latest(spark, table_dir, RECONCILIATION_SCHEMA, before=version).drop("difference")
    sums = before.unionByName(counts).groupBy("report_date", "location").agg(
        *[exact_sum(out).alias(out) for out in sides.values()]
    )
    compared = sums.withColumn("difference", F.col("table_cases") - F.col("line_cases"))
    publish_version(compared, table_dir, version, writer=writer)
