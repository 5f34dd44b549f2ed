"""Streaming reads of landed report files.

Files are picked up in arrival order, each exactly once; the schema is
fixed up front, as a stream cannot infer it from files not yet landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a landed typed report file, every field still text.
REPORTS_SCHEMA = (
    "source_file STRING, line_no BIGINT, loaded_at TIMESTAMP, report_date STRING, location STRING, "
    "new_cases STRING, new_deaths STRING, total_cases STRING, total_deaths STRING"
)
# Columns of a landed raw-line file.
REPORT_LINES_SCHEMA = "source_file STRING, line_no BIGINT, line STRING"


def _file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed report rows from Parquet files landing under ``path``."""
    return _file_stream(spark, path, REPORTS_SCHEMA, max_files_per_trigger)


def report_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw report lines (source_file, line_no, line) landing under ``path``."""
    return _file_stream(spark, path, REPORT_LINES_SCHEMA, max_files_per_trigger)
