"""Estimates from the daily series: late reports, spread, corrected totals, trends, forecasts.

All of these first reduce report rows to one row per day (and location) with a
map-side combine. What follows works on those: the calendar bounds the days of
a location, so the models that need a whole series at once, written with numpy,
get one location's days per call and never its raw rows.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.functions import count_value, strict_date, utc_day
from epicount.operators import drop_headers, exact_sum, exclude_aggregates
from epicount.plans.series import daily_case_sums
from epicount.sources import daily_reports

LATEST_DELAY = 40  # days after which a date counts as complete
SERIAL_DAYS = 20  # longest time between two infections
SHORTEST_PERIOD = 7  # reported dates of a trend period
SERIES_AT_ONCE = 500  # cut together
PERIOD_COST = 3.0
HORIZON = 7  # days forecast


def nowcast_daily_cases(reports: DataFrame) -> DataFrame:
    """Final new cases of each date, estimated from those known so far (chain ladder).

    Reports come in up to 40 days late. For every delay k, a factor says by how
    much the counts known k days after their date exceed those known a day
    earlier, over all dates that are old enough; a younger date is multiplied by
    the factors it has yet to see. Aggregate labels, malformed rows and rows
    loaded before their date are left out. Columns: report_date, known_cases,
    estimated_cases.
    """
    rows = exclude_aggregates(drop_headers(reports)).where("location is not null").select(
        strict_date("report_date").alias("report_date"), count_value("new_cases").alias("cases"),
        utc_day("loaded_at").alias("loaded"),
    )
    delay = F.date_diff("loaded", "report_date")
    cells = (
        rows.where(F.col("cases").isNotNull() & (delay >= 0))
        .groupBy("report_date", F.least(delay, F.lit(LATEST_DELAY)).alias("delay"))
        .agg(exact_sum("cases").alias("cases"), F.max("loaded").alias("loaded"))
    )
    # From here on there is at most one row per date and delay.
    everything = Window.partitionBy(F.lit(0))
    age = F.date_diff(F.max("loaded").over(everything), "report_date")
    aged = cells.select("report_date", "delay", "cases", F.least(age, F.lit(LATEST_DELAY)).alias("age"))
    # What is known at delay k is all that came with a delay of at most k.
    came = F.col("cases").cast("decimal(19,0)")
    steps = aged.where("age > 0").select(
        "delay", came.alias("cases"), F.explode(F.sequence(F.greatest("delay", F.lit(1)), "age")).alias("k")
    ).groupBy("k").agg(
        F.sum("cases").cast("double").alias("then"),
        F.sum(F.when(F.col("delay") < F.col("k"), F.col("cases"))).cast("double").alias("before"),
    )
    factor = F.when(F.col("before") > 0, F.col("then") / F.col("before")).otherwise(1.0)
    to_come = (
        steps.select(factor.alias("factor"), F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("age"))
        .groupBy("age").agg(F.product("factor").alias("growth"))
    )
    known = aged.groupBy("report_date", "age").agg(exact_sum("cases").alias("known_cases"))
    return known.join(to_come, "age", "left").select(
        "report_date", "known_cases", (F.col("known_cases") * F.coalesce("growth", F.lit(1.0))).alias("estimated_cases")
    )


def nowcast_daily_cases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`nowcast_daily_cases` over ``daily_reports``."""
    return nowcast_daily_cases(daily_reports(spark, tables_dir))


def serial_weights() -> list[float]:
    """How likely the next infection follows after 1, 2, ... ``SERIAL_DAYS`` days."""
    shape = [k * math.exp(-0.4 * k) for k in range(1, SERIAL_DAYS + 1)]
    return [x / sum(shape) for x in shape]


def reproduction_number_per_location(reports: DataFrame) -> DataFrame:
    """How many people each case infects, per location and reported day.

    New cases of the last seven days over those that the cases before them lead
    to expect by the usual time between infections. Days without rows and
    negative days count as 0; NULL where nothing was to be expected. Columns:
    location, report_date, reproduction_number.
    """
    # Expected cases of seven days in a row weigh the day m days back by the
    # sum of the weights that reach it from any of the seven.
    one_day = serial_weights()
    reach = [sum(one_day[m - j - 1] for j in range(7) if 0 < m - j <= SERIAL_DAYS) for m in range(SERIAL_DAYS + 7)]
    daily = daily_case_sums(reports).select(
        "location", "report_date", F.unix_date("report_date").alias("day"),
        F.greatest("daily_cases", F.lit(0)).cast("double").alias("cases"),
    )
    past = Window.partitionBy("location").orderBy("day").rangeBetween(1 - len(reach), 0)
    week = Window.partitionBy("location").orderBy("day").rangeBetween(-6, 0)
    days = daily.select(
        "location", "report_date", "day", F.sum("cases").over(week).alias("recent"),
        F.collect_list(F.struct("day", "cases")).over(past).alias("past"),
    )
    weights = F.array(*map(F.lit, reach))
    expected = F.aggregate("past", F.lit(0.0), lambda total, x: total + x.cases * F.get(weights, F.col("day") - x.day))
    return days.select("location", "report_date", "recent", expected.alias("expected")).select(
        "location", "report_date", F.try_divide("recent", F.nullif("expected", F.lit(0.0))).alias("reproduction_number")
    )


def reproduction_number_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`reproduction_number_per_location` over ``daily_reports``."""
    return reproduction_number_per_location(daily_reports(spark, tables_dir))


def never_falling(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest series (weighted least squares) that never falls.

    Neighbours that fall are pooled into their mean until none does.
    """
    means: list[float] = []
    sizes: list[float] = []
    lengths: list[int] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        length = 1
        while means and means[-1] > value:
            size = sizes.pop()
            value = (means.pop() * size + value * weight) / (size + weight)
            weight += size
            length += lengths.pop()
        means.append(value)
        sizes.append(weight)
        lengths.append(length)
    return np.repeat(means, lengths)


def reconciled_cumulative_cases(reports: DataFrame) -> DataFrame:
    """The feed's own cumulative cases, corrected into a series that never falls.

    Per location the result is the closest such series to all of its reported
    totals by squared differences; a date reported more often weighs more.
    Columns: location, report_date, reported_total (mean of the date's rows),
    reconciled_total.
    """
    totals = drop_headers(reports).select(
        "location", strict_date("report_date").alias("report_date"), count_value("total_cases").alias("total")
    ).where("location is not null and report_date is not null and total is not null")
    daily = totals.groupBy("location", "report_date").agg(
        (F.sum(F.col("total").cast("decimal(19,0)")).cast("double") / F.count("total")).alias("reported_total"),
        F.count("total").alias("n"),
    )

    def reconcile(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("report_date")
        days["reconciled_total"] = never_falling(days["reported_total"].to_numpy(), days["n"].to_numpy(float))
        return days.drop(columns="n")

    return daily.groupBy("location").applyInPandas(
        reconcile, "location string, report_date date, reported_total double, reconciled_total double"
    )


def reconciled_cumulative_cases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`reconciled_cumulative_cases` over ``daily_reports``."""
    return reconciled_cumulative_cases(daily_reports(spark, tables_dir))


def _slope_and_residuals(m, sx, sv, sxx, sxv, svv) -> tuple[np.ndarray, np.ndarray]:
    """Slopes and squared residuals of straight lines, from the sums over their ``m`` points."""
    spread, shared = sxx - sx * sx / m, sxv - sx * sv / m
    slope = np.divide(shared, spread, out=np.zeros(spread.shape), where=spread > 0)
    return slope, np.maximum(svv - sv * sv / m - slope * shared, 0)


def trend_periods_of_all(days: list[np.ndarray], ys: list[np.ndarray]) -> list[list[tuple[int, int, float | None]]]:
    """For each series, first and last place and slope of each period of the cheapest cut.

    A period costs ``PERIOD_COST`` plus the squared residuals of its straight
    line. Cuts are compared from the last date backwards, so that of equally
    cheap ones the one with fewer periods and then earlier changes is found.
    All series are cut together: they end in the same column, the longest first.
    """
    order = sorted(range(len(ys)), key=lambda k: -len(ys[k]))
    lengths = np.array([len(ys[k]) for k in order])
    m, n = len(order), int(lengths[0])
    t, y = np.zeros((m, n)), np.zeros((m, n))
    for row, k in enumerate(order):
        t[row, n - lengths[row] :], y[row, n - lengths[row] :] = days[k] - days[k][0], ys[k]
    cost, periods = np.full((m, n + 1), np.inf), np.zeros((m, n + 1), int)
    to, slopes = np.full((m, n + 1), n - 1), np.zeros((m, n + 1))
    cost[:, n] = 0
    for i in range(n - 1, -1, -1):
        # Series too short to be cut need the line over all their dates only.
        whole = np.flatnonzero((lengths == n - i) & (lengths < 2 * SHORTEST_PERIOD))
        if len(whole):
            x, v = t[whole, i:] - t[whole, i : i + 1], y[whole, i:] - y[whole, i : i + 1]
            slopes[whole, i], _ = _slope_and_residuals(n - i, *(q.sum(1) for q in (x, v, x * x, x * v, v * v)))
        r = np.count_nonzero(lengths >= max(n - i, 2 * SHORTEST_PERIOD))
        if n - i < SHORTEST_PERIOD or not r:
            continue
        x, v = t[:r, i:] - t[:r, i : i + 1], y[:r, i:] - y[:r, i : i + 1]
        sums = (np.cumsum(q, axis=1)[:, SHORTEST_PERIOD - 1 :] for q in (x, v, x * x, x * v, v * v))
        slope, left = _slope_and_residuals(np.arange(SHORTEST_PERIOD, n - i + 1), *sums)
        after = slice(i + SHORTEST_PERIOD, n + 1)
        total = PERIOD_COST + left + cost[:r, after]
        cheapest = total <= total.min(axis=1, keepdims=True) + 1e-9
        best = np.where(cheapest, periods[:r, after], n + 1).argmin(axis=1)
        rows = np.arange(r)
        cost[:r, i], slopes[:r, i] = total[rows, best], slope[rows, best]
        to[:r, i] = best + i + SHORTEST_PERIOD - 1
        periods[:r, i] = periods[rows, to[:r, i] + 1] + 1
    found: list = [None] * m
    for row, k in enumerate(order):
        first = i = n - int(lengths[row])
        found[k] = []
        while i < n:
            j = int(to[row, i])
            found[k].append((i - first, j - first, float(slopes[row, i]) if j > i else None))
            i = j + 1
    return found


def trend_periods(day: np.ndarray, y: np.ndarray) -> list[tuple[int, int, float | None]]:
    """:func:`trend_periods_of_all` for a single series."""
    return trend_periods_of_all([day], [y])[0]


def trend_changes_per_location(reports: DataFrame) -> DataFrame:
    """Each location's history cut into periods of steady growth or decline.

    Fits straight lines to ln(1 + daily cases) over the reported dates, for
    some hundred locations at a time. Columns: location, start_date, end_date,
    growth_factor (per day; NULL for a single date).
    """
    y = F.log1p(F.greatest("daily_cases", F.lit(0)).cast("double"))
    series = daily_case_sums(reports).groupBy("location").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("report_date").alias("day"), y.alias("y")))).alias("s")
    )

    def cut(batches):
        for batch in batches:
            for i in range(0, len(batch), SERIES_AT_ONCE):
                some = batch.iloc[i : i + SERIES_AT_ONCE]
                days = some["days"].tolist()
                yield pd.DataFrame(
                    [
                        (place, of[first], of[last], None if slope is None else math.exp(slope))
                        for place, of, found in zip(some["location"], days, trend_periods_of_all(days, some["ys"].tolist()))
                        for first, last, slope in found
                    ],
                    columns=["location", "start", "end", "growth_factor"],
                )

    found = series.select("location", F.col("s.day").alias("days"), F.col("s.y").alias("ys")).mapInPandas(
        cut, "location string, start int, end int, growth_factor double"
    )
    return found.select(
        "location", F.date_from_unix_date("start").alias("start_date"), F.date_from_unix_date("end").alias("end_date"),
        "growth_factor",
    )


def trend_changes_per_location_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`trend_changes_per_location` over ``daily_reports``."""
    return trend_changes_per_location(daily_reports(spark, tables_dir))


def _extended(series: np.ndarray, window: int) -> np.ndarray:
    """Each series' median over the last ``window`` days, carried on along its recent trend.

    The trend is that of the days above zero; where these are rare there is
    none, and a median of zero stays zero.
    """
    recent = series[:, -28:]
    seen, t = recent > 0, np.arange(-27.0, 1.0)
    n = np.maximum(seen.sum(1), 1)
    from_mean = seen * (t - ((seen * t).sum(1) / n)[:, None])
    slope = (from_mean * recent).sum(1) / np.maximum((from_mean**2).sum(1), 1e-9)
    slope[n < 17] = 0
    level = np.median(series[:, -window:], axis=1)[:, None]
    ahead = np.arange(1, HORIZON + 1) + (window - 1) / 2
    return np.where(level > 0, np.maximum(level + slope[:, None] * ahead, 0), 0)


def forecasts(series: np.ndarray) -> np.ndarray:
    """The next ``HORIZON`` values of each row of ``series`` (at least 56 days each).

    Three models that look back 7, 14 and 21 days are tried on the last four
    weeks, each time with the days before alone, and weighted by how well they did.
    """
    weights, total = 0.0, 0.0
    for window in (7, 14, 21):
        missed = np.mean([
            np.abs(series[:, series.shape[1] - back :][:, :HORIZON] - _extended(series[:, :-back], window)).mean(1)
            for back in range(HORIZON, 28, 3)
        ], axis=0)
        weight = (missed[:, None] + 0.1) ** -2
        weights, total = weights + weight, total + weight * _extended(series, window)
    return total / weights


def forecast_daily_cases(reports: DataFrame, cutoff: str = "2020-04-07") -> DataFrame:
    """New cases of each location for the seven days after ``cutoff``.

    Only rows dated up to the cutoff are read; days without rows and negative
    days count as 0. Columns: location, report_date, forecast_cases.
    """
    last, days = dt.date.fromisoformat(cutoff), 56
    back = F.date_diff(F.lit(last), "report_date")
    recent = F.when(back < days, F.struct(back.alias("back"), F.greatest("daily_cases", F.lit(0)).cast("double").alias("cases")))
    series = (
        daily_case_sums(reports).where(F.col("report_date") <= F.lit(last))
        .groupBy("location").agg(F.collect_list(recent).alias("recent"))
    )

    def predict(batches):
        for batch in batches:
            known = np.zeros((len(batch), days))
            for row, recent in zip(known, batch["recent"]):
                for day in recent:
                    row[days - 1 - day["back"]] = day["cases"]
            ahead = np.expm1(forecasts(np.log1p(known)))
            yield pd.DataFrame({"location": batch["location"], "ahead": list(ahead)})

    found = series.mapInPandas(predict, "location string, ahead array<double>")
    return found.select("location", F.posexplode("ahead").alias("day", "forecast_cases")).select(
        "location", F.date_add(F.lit(last), F.col("day") + 1).alias("report_date"), "forecast_cases"
    )


def forecast_daily_cases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`forecast_daily_cases` over ``daily_reports``."""
    return forecast_daily_cases(daily_reports(spark, tables_dir))
