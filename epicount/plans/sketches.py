"""Distinct locations of any date range from small stored summaries of each day.

A day's summary is a HyperLogLog sketch of the locations that reported for it.
Sketches can be merged: those of a range count a location once, on however many
of its days it reported, and the reports themselves are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.functions import strict_date
from epicount.operators import drop_headers, range_rule_violation
from epicount.sources import daily_reports, range_requests
from epicount.workspace import work_dir

LOG_SIZE = 14  # a sketch has 2 ** 14 cells, for a relative error of about 0.7 %


def daily_location_sketches(reports: DataFrame) -> DataFrame:
    """One summary per report date: report_date, locations (a mergeable sketch)."""
    rows = drop_headers(reports).select(strict_date("report_date").alias("report_date"), "location")
    return rows.where("report_date is not null and location is not null").groupBy("report_date").agg(
        F.hll_sketch_agg("location", F.lit(LOG_SIZE)).alias("locations")
    )


def store_location_sketches(reports: DataFrame, path: str) -> None:
    """Write the summaries of all dates to a new Parquet folder; an existing one is refused."""
    daily_location_sketches(reports).write.parquet(path)


def locations_for_requested_ranges(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Number of distinct locations that reported in each valid request's range.

    Reads only the stored summaries: a request meets those of its own days (at
    most the hundred that the range rules allow) by an equi-join. Ranges
    without any report give 0. Columns: request_id, n_locations.
    """
    valid = requests.where(range_rule_violation("start_date", "end_date").isNull())
    days = valid.select(
        "request_id", F.explode(F.sequence(strict_date("start_date"), strict_date("end_date"))).alias("report_date")
    )
    merged = days.join(sketches, "report_date", "left").groupBy("request_id").agg(F.hll_union_agg("locations").alias("locations"))
    return merged.select(
        "request_id", F.coalesce(F.hll_sketch_estimate("locations"), F.lit(0)).cast("long").alias("n_locations")
    )


def stored_location_sketches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise ``daily_reports`` by day, store that, and answer ``range_requests`` from it."""
    path = work_dir(spark, "location-sketches")
    store_location_sketches(daily_reports(spark, tables_dir), path)
    return locations_for_requested_ranges(range_requests(spark, tables_dir), spark.read.parquet(path))
