"""Distinct locations from stored sketches against exact counts."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from epicount.plans import sketches
from epicount.plans.sqltext import NOT_HEADER, sql_date
from epicount.sources import daily_reports

EXACT = """
SELECT request_id, count(DISTINCT location) AS n
FROM (SELECT request_id, {start} AS a, {end} AS b FROM '{dir}/range_requests.parquet')
LEFT JOIN (SELECT {day} AS d, location FROM '{dir}/daily_reports.parquet' WHERE {rows}) ON d BETWEEN a AND b
WHERE a >= DATE '2019-12-31' AND a <= b AND b <= DATE '2020-04-08' GROUP BY 1
"""


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_ranges_are_counted_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = EXACT.format(
        start=sql_date("start_date"), end=sql_date("end_date"), day=sql_date("report_date"), dir=folder, rows=NOT_HEADER
    )
    exact = dict(duckdb.sql(sql).fetchall())
    found = {r.request_id: r.n_locations for r in sketches.stored_location_sketches_from_tables(spark, folder).collect()}
    assert found.keys() == exact.keys() and len(exact) > 10
    assert all(abs(found[i] - n) <= 0.05 * n for i, n in exact.items())


def test_merged_days_equal_one_fresh_sketch(spark, sf0001):
    reports = daily_reports(spark, sf0001)
    count = F.hll_sketch_estimate(F.hll_union_agg("locations"))
    merged = sketches.daily_location_sketches(reports.union(reports)).agg(count).first()[0]
    fresh = reports.where(F.col("location") != "location").agg(F.hll_sketch_estimate(F.hll_sketch_agg("location", F.lit(14)))).first()[0]
    assert merged == pytest.approx(fresh, rel=0.02)
