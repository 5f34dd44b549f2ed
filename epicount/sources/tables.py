"""The landed tables, stored as Parquet, one folder path per table.

A table called ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files). Readers return the raw columns; every query selects
only what it needs, so Parquet scans read just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir`` (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))


def daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed report feed: one row per landed line, every field as text.

    Columns: source_file, line_no, loaded_at, report_date, location,
    new_cases, new_deaths, total_cases, total_deaths.
    """
    return read_table(spark, tables_dir, "daily_reports")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text report feed: source_file, line_no, line."""
    return read_table(spark, tables_dir, "report_lines")


def populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population dimension split into fields, with its file order ``seq``."""
    return read_table(spark, tables_dir, "populations")


def population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population dimension as raw text lines: seq, line."""
    return read_table(spark, tables_dir, "population_lines")


def range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored requests for deaths totals over a date range."""
    return read_table(spark, tables_dir, "range_requests")
