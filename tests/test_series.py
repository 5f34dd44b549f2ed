"""Series and lookups on small inputs whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from epicount.plans import quality, rates, series, totals
from tests.helpers import REPORT_TEXT_SCHEMA, reports_df

D = dt.date.fromisoformat


def _populations(spark, rows):
    """Population rows from (location, region_name, population), seq in the given order."""
    return spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)], "seq BIGINT, location STRING, region_name STRING, population STRING"
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cases_per_region(spark):
    reports = reports_df(spark, [("2020-03-01", "A", "10", "0"), ("2020-03-02", "A", "20", "0"),
                                 ("2020-03-01", "B", "6", "0"), ("2020-03-01", "C", "5", "0")])
    pops = _populations(spark, [("A", "North", "9"), ("A", "North", "1000000"), ("B", "North", "2000000"),
                                ("C", "South", "500000"), ("D", "South", "700000")])
    got = {r["region_name"]: r.asDict() for r in rates.cases_per_region(reports, pops).collect()}
    assert {k: v["total_cases"] for k, v in got.items()} == {"North": 36, "South": 5}
    assert got["North"]["cases_per_million"] == pytest.approx(12.0)
    assert got["South"]["cases_per_million"] == pytest.approx(10.0)


def test_weekly_deaths_per_case(spark):
    # 2020-03-01 is a Sunday, 2020-03-02 a Monday.
    reports = reports_df(spark, [("2020-03-01", "A", "4", "1"), ("2020-03-02", "A", "10", "2"),
                                 ("2020-03-08", "A", "10", "3"), ("2020-03-05", "A", "n/a", "9")])
    got = {r["week_start"]: r["deaths_per_case"] for r in series.weekly_deaths_per_case(reports).collect()}
    assert got == {D("2020-02-24"): 0.25, D("2020-03-02"): 0.25}


def test_growth_of_the_seven_day_average(spark):
    reports = reports_df(spark, [("2020-03-01", "A", "7", "0"), ("2020-03-08", "A", "14", "0")])
    rows = {r["report_date"]: r for r in series.growth_7day_per_location(reports).collect()}
    assert rows[D("2020-03-01")][-1] is None
    assert rows[D("2020-03-08")][-1] == pytest.approx(1.0)


def test_weekly_averages_of_the_largest_counts(spark):
    most = 2**63 - 1
    reports = reports_df(spark, [(f"2020-03-0{day}", "A", str(most), "0") for day in range(1, 8)])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rolling = series.rolling_7day_average_cases(reports).orderBy("report_date").collect()
        growth = series.growth_7day_per_location(reports).orderBy("report_date").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert rolling[-1]["avg_7d"] == growth[-1]["avg_7d"] == pytest.approx(most)


def test_doubling_days(spark):
    reports = reports_df(spark, [
        ("2020-03-01", "A", "5", "0"), ("2020-03-04", "A", "1", "0"), ("2020-03-10", "A", "6", "0"),
        ("2020-03-01", "B", "3", "0"), ("2020-03-02", "B", "-3", "0"), ("2020-03-02", "C", "8", "0"),
    ])
    assert _rows(series.doubling_days_per_location(reports).select("location", "total_cases", "doubling_days").na.fill(-1)) == [
        ("A", 12, 6), ("B", 0, -1), ("C", 8, -1)
    ]


def test_reporting_gaps(spark):
    reports = reports_df(spark, [("2020-02-28", "A", "x", ""), ("2020-03-02", "A", "1", "0"), ("2020-03-03", "A", "1", "0"),
                                 ("2020-03-03", "A", "1", "0"), ("2020-03-05", "A", "1", "0"), ("2020-03-05", "B", "1", "0")])
    assert _rows(series.reporting_gaps_per_location(reports)) == [
        ("A", D("2020-02-29"), D("2020-03-01"), 2), ("A", D("2020-03-04"), D("2020-03-04"), 1)
    ]


def test_requested_deaths_then_and_now(spark):
    def at(day):
        return dt.datetime.fromisoformat(f"2020-04-{day}T00:00:00+00:00")

    rows = [("f", 1, at("01"), "2020-03-10", "A", "0", "5"), ("f", 2, at("03"), "2020-03-10", "A", "0", "-2"),
            ("f", 3, at("03"), "2020-03-11", "B", "0", "4"), ("f", 4, at("01"), "2020-03-20", "A", "0", "50")]
    reports = spark.createDataFrame([(*r, None, None) for r in rows], REPORT_TEXT_SCHEMA)
    requests = spark.createDataFrame(
        [(1, at("02"), "2020-03-01", "2020-03-15"), (2, at("03"), "2020-03-10", "2020-03-10"), (3, at("03"), "2020-03-9", "x")],
        "request_id BIGINT, requested_at TIMESTAMP, start_date STRING, end_date STRING",
    )
    assert _rows(totals.requested_deaths_then_and_now(requests, reports)) == [
        (1, "A", 5, 3, -2), (1, "B", 0, 4, 4), (2, "A", 3, 3, 0)
    ]


def test_locations_matched_to_populations(spark):
    composed, decomposed = "Caf\u00e9", "Cafe\u0301"
    reports = reports_df(spark, [("x", name, "", "") for name in ("A", "A", " a ", decomposed, "B", None, "location")])
    pops = _populations(spark, [("A", "R", "1"), ("a", "R", "2"), (composed, "R", "3"), ("B", "R", " ")])
    got = {r["location"]: tuple(r)[1:] for r in quality.match_locations_to_populations(reports, pops).collect()}
    assert got == {"A": ("exact", "A", "1", 2), " a ": ("normalized", "a", "2", 1),
                   decomposed: ("normalized", composed, "3", 1), "B": ("none", None, None, 1)}


def test_daily_sums_beyond_bigint_fail(spark):
    reports = reports_df(spark, [("2020-03-01", "A", str(2**63 - 1), "0"), ("2020-03-01", "A", "1", "0")])
    with pytest.raises(Exception, match="exceeds BIGINT"):
        series.daily_totals_per_location(reports).collect()
