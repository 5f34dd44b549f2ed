"""Reading the landed tables and splitting raw comma-separated text lines."""

from epicount.sources.tables import (
    daily_reports,
    population_lines,
    populations,
    range_requests,
    read_table,
    report_lines,
    table_path,
)
from epicount.sources.text import (
    non_blank_lines,
    population_fields,
    read_text_lines,
    report_fields,
    split_csv_line,
)

__all__ = [
    "daily_reports",
    "non_blank_lines",
    "population_fields",
    "population_lines",
    "populations",
    "range_requests",
    "read_table",
    "read_text_lines",
    "report_fields",
    "report_lines",
    "split_csv_line",
    "table_path",
]
