"""Estimates against plain Python on whole small tables, and models against exhaustive search."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epicount.plans import estimates
from epicount.sources import daily_reports


def real_day(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def whole_number(text: str | None) -> int | None:
    text = (text or "").strip(" ")
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**63 else None


@cache
def report_rows(folder: str) -> list[tuple]:
    """Location, date, new cases, total cases and load day of every row that is no header."""
    table = pq.read_table(f"{folder}/daily_reports.parquet").to_pylist()
    return [
        (r["location"], real_day(r["report_date"]), whole_number(r["new_cases"]), whole_number(r["total_cases"]),
         r["loaded_at"] and r["loaded_at"].date())
        for r in table if r["location"] is not None and r["location"] != "location"
    ]


def daily(folder: str) -> dict[str, dict[dt.date, int]]:
    sums: dict = defaultdict(lambda: defaultdict(int))
    for location, day, cases, _, _ in report_rows(folder):
        if day and cases is not None:
            sums[location][day] += cases
    return sums


@pytest.fixture(params=["sf0001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_nowcast_equals_a_plain_triangle(spark, folder):
    rows = [
        (day, (loaded - day).days, cases, loaded) for location, day, cases, _, loaded in report_rows(folder)
        if day and cases is not None and loaded and loaded >= day and "World" not in location and "International" not in location
    ]
    latest = max(r[3] for r in rows)
    known, upto = defaultdict(int), defaultdict(int)
    for day, delay, cases, _ in rows:
        known[day] += cases
        for k in range(min(delay, 40), 41):
            upto[day, k] += cases
    age = {day: min((latest - day).days, 40) for day in known}
    factors = {}
    for k in range(1, 41):
        then, before = (sum(upto[day, j] for day in known if age[day] >= k) for j in (k, k - 1))
        factors[k] = then / before if before > 0 else 1.0
    want = {day: (n, n * math.prod(factors[k] for k in range(age[day] + 1, 41))) for day, n in known.items()}
    got = {r.report_date: (r.known_cases, r.estimated_cases) for r in estimates.nowcast_daily_cases_from_tables(spark, folder).collect()}
    assert got.keys() == want.keys() and any(age[day] < 40 for day in known)
    for day, (n, estimate) in want.items():
        assert got[day][0] == n and got[day][1] == pytest.approx(estimate, rel=1e-9)
        assert age[day] < 40 or got[day][1] == n


def test_reproduction_number_equals_a_plain_loop(spark, folder):
    shape = [k * math.exp(-0.4 * k) for k in range(1, 21)]
    weights = [w / sum(shape) for w in shape]
    got = {(r.location, r.report_date): r.reproduction_number for r in estimates.reproduction_number_per_location_from_tables(spark, folder).collect()}
    n = 0
    for location, days in daily(folder).items():
        total = lambda day: max(days.get(day, 0), 0)
        for day in days:
            n += 1
            week = [day - dt.timedelta(i) for i in range(7)]
            expected = sum(w * total(d - dt.timedelta(k + 1)) for d in week for k, w in enumerate(weights))
            value = got[location, day]
            assert value is None if expected == 0 else value == pytest.approx(sum(map(total, week)) / expected, rel=1e-9)
    assert len(got) == n


def test_pooled_series_is_the_closest_that_never_falls():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 9))
        values, weights = rng.integers(0, 6, n).astype(float), rng.integers(1, 4, n).astype(float)
        mean = lambda i, j: np.average(values[i : j + 1], weights=weights[i : j + 1])
        # The largest of the least means that begin at or before a place and end at or after it.
        want = [max(min(mean(i, j) for j in range(at, n)) for i in range(at + 1)) for at in range(n)]
        assert estimates.never_falling(values, weights) == pytest.approx(want)


def test_reconciled_totals_keep_their_laws(spark, folder):
    sums: dict = defaultdict(lambda: defaultdict(list))
    for location, day, _, total, _ in report_rows(folder):
        if day and total is not None:
            sums[location][day].append(total)
    rows = estimates.reconciled_cumulative_cases_from_tables(spark, folder).collect()
    assert len(rows) == sum(map(len, sums.values()))
    by_location = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.report_date):
        values = sums[r.location][r.report_date]
        assert r.reported_total == pytest.approx(sum(values) / len(values))
        by_location[r.location].append((r.reported_total, r.reconciled_total, len(values)))
    for series in by_location.values():
        given, found, n = (np.array(x, float) for x in zip(*series))
        assert (np.diff(found) >= 0).all()
        assert (found * n).sum() == pytest.approx((given * n).sum())
        assert (np.diff(given) < 0).any() or np.array_equal(given, found)


def test_trend_periods_equal_exhaustive_search():
    rng = np.random.default_rng(5)

    def cost(day, y, cuts):
        total = 0.0
        for i, j in zip([0, *cuts], [*cuts, len(y)]):
            line = np.polyfit(day[i:j] - day[i], y[i:j], 1) if j - i > 1 else [0, y[i]]
            total += estimates.PERIOD_COST + ((np.polyval(line, day[i:j] - day[i]) - y[i:j]) ** 2).sum()
        return total

    for n in (1, 2, 9, 13, 14, 20, 24, 30):
        day = 18000 + np.cumsum(rng.integers(1, 3, n))
        y = np.abs(np.concatenate([np.linspace(0, 6, n - n // 2), np.linspace(6, 1, n // 2)])) + rng.normal(0, 0.3, n)
        options = [()] if n < 14 else [
            cuts for m in range(n // 7) for cuts in combinations(range(7, n - 6), m)
            if all(b - a >= 7 for a, b in zip([0, *cuts], [*cuts, n]))
        ]
        best = min(options, key=lambda cuts: (round(cost(day, y, cuts), 7), len(cuts), cuts))
        found = estimates.trend_periods(day, y)
        assert [i for i, _, _ in found] == [0, *best]
        for i, j, slope in found:
            assert slope is None if i == j else slope == pytest.approx(np.polyfit(day[i : j + 1] - day[i], y[i : j + 1], 1)[0])


def test_trend_periods_cover_every_location(spark, sf0001):
    rows = estimates.trend_changes_per_location_from_tables(spark, sf0001).collect()
    spans = defaultdict(list)
    for r in rows:
        spans[r.location].append((r.start_date, r.end_date))
    days = daily(sf0001)
    assert spans.keys() == days.keys()
    for location, periods in spans.items():
        periods.sort()
        dates = sorted(days[location])
        assert (periods[0][0], periods[-1][1]) == (dates[0], dates[-1])
        assert sum(sum(a <= d <= b for d in dates) for a, b in periods) == len(dates)


def test_forecasts_beat_the_median_and_ignore_the_future(spark, folder):
    cutoff, sums = dt.date(2020, 4, 7), daily(folder)
    rows = estimates.forecast_daily_cases_from_tables(spark, folder).collect()
    assert len(rows) == 7 * sum(min(days) <= cutoff for days in sums.values())
    error = plain = 0.0
    for r in rows:
        total = lambda day: max(sums[r.location].get(day, 0), 0)
        median = np.median([total(cutoff - dt.timedelta(i)) for i in range(7)])
        actual = math.log1p(total(r.report_date))
        assert math.isfinite(r.forecast_cases) and r.forecast_cases >= 0
        error += abs(math.log1p(r.forecast_cases) - actual)
        plain += abs(math.log1p(median) - actual)
    assert error < 0.95 * plain
    past = daily_reports(spark, folder).where(F.col("report_date") <= "2020-04-07")
    again = estimates.forecast_daily_cases(past).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_series_cut_together_are_cut_as_alone():
    rng = np.random.default_rng(4)
    days = [np.sort(rng.choice(100, n, replace=False)) for n in (1, 40, 6, 13, 100, 14, 7)]
    ys = [rng.poisson(3, len(d)).cumsum() / 9 for d in days]
    assert estimates.trend_periods_of_all(days, ys) == [estimates.trend_periods(*one) for one in zip(days, ys)]
