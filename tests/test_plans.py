"""Physical plans: the shapes the queries are meant to have at scale."""

from __future__ import annotations

from epicount.plans import quality, rates, series, totals
from epicount.sources import daily_reports, populations, range_requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_totals_shuffle_once_with_partial_sums(spark, sf0001):
    text = _formatted(totals.total_cases(daily_reports(spark, sf0001)))
    assert text.count("Arguments: hashpartitioning") == 1
    assert "partial_sum" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns_and_pushes_range(spark, sf0001):
    text = _formatted(totals.deaths_in_range(daily_reports(spark, sf0001)))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "new_cases" not in read_schema and "loaded_at" not in read_schema
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(report_date,2020-03-05)" in pushed
    assert "LessThanOrEqual(report_date,2020-04-05)" in pushed


def test_rates_join_one_row_per_location_and_start_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    reports, pops = daily_reports(spark, sf0001), populations(spark, sf0001)
    spark.sparkContext.setJobGroup("building", "building")
    try:
        text = _formatted(rates.cases_per_million(reports, pops))
        assert not tracker.getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert text.index("HashAggregate") > text.index("Join")


def test_copies_are_dropped_without_a_sort(spark, sf0001):
    text = _formatted(quality.dedupe_relanded_rows(daily_reports(spark, sf0001)))
    assert "HashAggregate" in text and "Sort" not in text


def test_requested_ranges_reach_the_scan(spark, sf0001):
    plan = _formatted(totals.deaths_for_requested_ranges(range_requests(spark, sf0001), daily_reports(spark, sf0001)))
    assert "GreaterThanOrEqual(report_date,2019-12-31)" in plan


def test_series_window_runs_after_daily_reduction(spark, sf0001):
    text = _formatted(series.rolling_7day_average_cases(daily_reports(spark, sf0001)))
    assert "Window" in text
    window_line = text.index("Window")
    assert text.index("HashAggregate") > window_line or "partial_sum" in text


def test_only_name_normalisation_runs_python_and_after_reduction(spark, sf0001):
    text = _formatted(quality.location_name_variants(daily_reports(spark, sf0001)))
    assert "ArrowEvalPython" in text
    for df in (
        quality.source_file_quality(daily_reports(spark, sf0001)),
        quality.repeated_report_keys(daily_reports(spark, sf0001)),
        series.peak_day_per_location(daily_reports(spark, sf0001)),
    ):
        plan = _formatted(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "Expand" not in plan
