"""Laws the queries obey, and the approximate queries against exact answers."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epicount.plans import quality, rates, series, totals
from epicount.sources import daily_reports, populations
from tests.helpers import assert_same_rows


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("split", ["2020-03-05", "2020-03-20", "2020-04-04"])
def test_adjacent_ranges_add_up(spark, sf0001, split):
    import datetime as dt

    reports = daily_reports(spark, sf0001)
    mid = dt.date.fromisoformat(split)
    whole = _dict(totals.deaths_in_range(reports, "2020-03-01", "2020-04-05"), "location", "total_deaths")
    left = _dict(totals.deaths_in_range(reports, "2020-03-01", split), "location", "total_deaths")
    right = _dict(
        totals.deaths_in_range(reports, (mid + dt.timedelta(days=1)).isoformat(), "2020-04-05")
        if split != "2020-04-05" else reports.limit(0), "location", "total_deaths",
    )
    combined = defaultdict(int)
    for part in (left, right):
        for k, v in part.items():
            combined[k] += v
    assert dict(combined) == whole


def test_aggregate_mode_adds_only_labelled_locations(spark, odd):
    reports = daily_reports(spark, odd)
    without = _dict(totals.total_cases(reports), "location", "total_cases")
    with_agg = _dict(totals.total_cases(reports, include_aggregates=True), "location", "total_cases")
    extra = {k: v for k, v in with_agg.items() if k not in without}
    assert all(with_agg[k] == v for k, v in without.items())
    assert extra and all("World" in k or "International" in k for k in extra)


def test_doubling_populations_halves_rates(spark, odd):
    reports, pops = daily_reports(spark, odd), populations(spark, odd)
    doubled = pops.withColumn(
        "population",
        F.when(F.trim("population").rlike(r"^[0-9.]+$"), (F.trim("population").cast("double") * 2).cast("string"))
        .otherwise(F.col("population")),
    )
    base = _dict(rates.cases_per_million(reports, pops), "location", "cases_per_million")
    half = _dict(rates.cases_per_million(reports, doubled), "location", "cases_per_million")
    assert base.keys() == half.keys()
    for k, v in base.items():
        assert (v is None and half[k] is None) or half[k] == pytest.approx(v / 2, rel=1e-9, abs=1e-12)


def test_repartitioning_facts_changes_nothing(spark, sf0001):
    reports = daily_reports(spark, sf0001)
    shuffled = reports.repartition(13, "line_no")
    for query in (totals.total_cases, totals.deaths_in_range, series.peak_day_per_location):
        assert_same_rows(query(shuffled).toPandas(), query(reports).toPandas())
    assert_same_rows(
        rates.cases_per_million(shuffled, populations(spark, sf0001)).toPandas(),
        rates.cases_per_million(reports, populations(spark, sf0001)).toPandas(),
    )


def test_dedupe_twice_changes_nothing(spark, odd):
    once = quality.dedupe_relanded_rows(daily_reports(spark, odd))
    assert_same_rows(quality.dedupe_relanded_rows(once).toPandas(), once.toPandas())


def _exact_dated(tables_dir):
    t = pq.read_table(f"{tables_dir}/daily_reports.parquet").to_pydict()
    from tests.bruteforce import count, real_date

    out = []
    for d, loc, c in zip(t["report_date"], t["location"], t["new_cases"]):
        if loc == "location" or loc is None:
            continue
        day = real_date(d)
        if day is not None:
            out.append((day, loc, count(c, strip=" ")))
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_approx_distinct_locations_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact_locs, exact_rows = defaultdict(set), defaultdict(int)
    for day, loc, _ in _exact_dated(tables):
        exact_locs[day].add(loc)
        exact_rows[day] += 1
    got = {r["report_date"]: r for r in series.approx_distinct_locations_per_day(daily_reports(spark, tables)).collect()}
    assert got.keys() == exact_locs.keys()
    for day, r in got.items():
        assert r["n_rows"] == exact_rows[day]
        assert abs(r["n_locations"] - len(exact_locs[day])) <= 0.05 * len(exact_locs[day])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    daily = defaultdict(int)
    for day, loc, c in _exact_dated(tables):
        if c is not None:
            daily[(loc, day)] += c
    per_loc = defaultdict(list)
    for (loc, _), v in daily.items():
        per_loc[loc].append(v)
    got = {r["location"]: r for r in series.approx_daily_cases_quantiles(daily_reports(spark, tables)).collect()}
    assert got.keys() == per_loc.keys()
    for loc, values in per_loc.items():
        values.sort()
        n = len(values)
        assert got[loc]["n_days"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "median_cases"), (0.9, "p90_cases")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[loc][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_name_variants_match_python_normalisation(spark, odd):
    t = pq.read_table(f"{odd}/daily_reports.parquet").to_pydict()
    groups, rows = defaultdict(set), defaultdict(int)
    for loc in t["location"]:
        if loc is None or loc == "location":
            continue
        norm = unicodedata.normalize("NFC", loc).strip().lower()
        groups[norm].add(loc)
        rows[norm] += 1
    expected = {k: (sorted(v, key=lambda s: s.encode()), rows[k]) for k, v in groups.items() if len(v) >= 2}
    rows = quality.location_name_variants(daily_reports(spark, odd)).collect()
    got = {r["normalized"]: (list(r["variants"]), r["n_rows"]) for r in rows}
    assert got == expected
    assert all(r["n_variants"] == len(r["variants"]) for r in rows)
