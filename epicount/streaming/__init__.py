"""Structured Streaming versions of the totals, quarantine and landing jobs.

Report files land in a folder; a stream reads each new file once, applies
the same operators as the batch queries (they work on streaming DataFrames
unchanged) and keeps its results in a table. Progress and aggregation state
live in a checkpoint folder, so a stopped stream started again with the same
checkpoint neither loses nor double counts a file.

Aggregates are kept by :class:`~epicount.streaming.sinks.KeyedUpsert`, which
publishes every micro-batch as a numbered table version keyed by the batch
id; appends (quarantine, daily totals) use Spark's exactly-once file sink. Landed
lines go to the table that the batch landing job keeps.
"""

from epicount.streaming.jobs import (
    run_to_end,
    start_cases_per_million,
    start_daily_totals_with_watermark,
    start_deaths_in_range,
    start_feed_reconciliation,
    start_landing_reports,
    start_quarantine_malformed,
    start_total_cases,
    start_untimely_rows,
)
from epicount.streaming.sinks import KeyedUpsert, read_appended, read_upserted
from epicount.streaming.sources import (
    REPORT_LINES_SCHEMA,
    REPORTS_SCHEMA,
    report_line_stream,
    report_stream,
)

__all__ = [
    "KeyedUpsert",
    "REPORTS_SCHEMA",
    "REPORT_LINES_SCHEMA",
    "read_appended",
    "read_upserted",
    "report_line_stream",
    "report_stream",
    "run_to_end",
    "start_cases_per_million",
    "start_daily_totals_with_watermark",
    "start_deaths_in_range",
    "start_feed_reconciliation",
    "start_landing_reports",
    "start_quarantine_malformed",
    "start_total_cases",
    "start_untimely_rows",
]
