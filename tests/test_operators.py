"""Operators on small hand-made rows, including odd ones."""

from __future__ import annotations

import pytest

from epicount.operators import (
    drop_headers,
    drop_incomplete,
    exclude_aggregates,
    exclude_year,
    filter_date_range,
    latest_population,
    number_rows,
    project_measure,
    sum_counts,
)
from tests.helpers import reports_df

# Made-up report rows for the test, including malformed ones.
ROWS = [
    ("2019-12-31", "Alpha", "5", "1"),
    ("2019-12-3x", "Alpha", "6", "0"),
    ("2019-02-30", "Alpha", "7", "0"),
    ("2018-06-01", "Alpha", "8", "1"),
    ("2020-03-05", "location", "new_cases", "new_deaths"),
    ("2020-03-05", "Relocation Bay", "1", "1"),
    ("2020-03-05", None, "3", "1"),
    ("2020-03-05", " World", "9", "9"),
    ("2020-03-05", "WORLD", "2", "2"),
    ("2020-04-05", "Alpha", " 4", "x"),
    ("2020-04-06", "Alpha", "4", "4"),
]


def test_filters_keep_and_drop_the_right_rows(spark):
    df = reports_df(spark, ROWS)
    assert drop_headers(df).count() == len(ROWS) - 1
    kept = [r["report_date"] for r in exclude_year(drop_headers(df)).collect()]
    assert "2019-12-31" not in kept and "2019-12-3x" in kept and "2019-02-30" in kept
    locs = {r["location"] for r in exclude_aggregates(drop_headers(df)).collect()}
    assert " World" not in locs and "WORLD" in locs and None in locs
    in_range = filter_date_range(drop_headers(df), "2020-03-05", "2020-04-05")
    assert sorted(str(r["report_date"]) for r in in_range.collect()) == ["2020-03-05"] * 4 + ["2020-04-05"]


def test_sums_keep_zero_and_skip_malformed(spark):
    df = reports_df(spark, [("d", "A", "2", "0"), ("d", "A", "-2", "0"), ("d", "B", "n/a", "0"), ("d", None, "5", "0")])
    assert {r["location"]: r["s"] for r in sum_counts(df, "new_cases", "s").collect()} == {"A": 0}
    assert project_measure(df, "new_cases", "m").columns == ["location", "m"]


def test_latest_population_ignores_blank_later_rows(spark):
    pops = spark.createDataFrame(
        [(1, "A", "4000"), (2, "A", "2000"), (3, "A", "  "), (4, "B", None), (5, "C", "n/a"), (6, "C", "10")],
        "seq BIGINT, location STRING, population STRING",
    )
    got = {r["location"]: (r["seq"], r["population"], r["population_value"]) for r in latest_population(pops).collect()}
    assert got == {"A": (2, "2000", 2000.0), "C": (6, "10", 10.0)}


def test_drop_incomplete_needs_five_fields_and_a_value(spark):
    rows = spark.createDataFrame(
        [(1, "A", "5", 5), (2, "A", None, 3), (3, "A", "", 6), (4, "A", " ", 5), (5, "A", "7", 7)],
        "seq BIGINT, location STRING, population STRING, n_fields INT",
    )
    assert [r["seq"] for r in drop_incomplete(rows).orderBy("seq").collect()] == [1, 5]


def test_number_rows_orders_by_bytes_across_partitions(spark):
    names = ["b", "B", " a", "a", "Ä", "A", "ab", "z", "Z", "é"]
    df = spark.createDataFrame([(n,) for n in names], "location STRING").repartition(4)
    got = [r["location"] for r in number_rows(df, "location").orderBy("position").collect()]
    assert got == sorted(names, key=lambda s: s.encode("utf-8"))
    positions = [r["position"] for r in number_rows(df, "location").collect()]
    assert sorted(positions) == list(range(1, len(names) + 1))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_near_the_bigint_limit_are_exact_or_fail(spark, ansi):
    most = 2**63 - 1
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [("a", str(most)), ("a", "5"), ("a", "-5"), ("b", str(-most - 1)), ("b", "1")]
        fits = spark.createDataFrame(rows, "location STRING, new_cases STRING").repartition(5)
        assert {tuple(r) for r in sum_counts(fits, "new_cases", "n").collect()} == {("a", most), ("b", -most)}
        over = spark.createDataFrame([("a", str(most)), ("a", "1")], "location STRING, new_cases STRING")
        with pytest.raises(Exception, match="exceeds BIGINT"):
            sum_counts(over, "new_cases", "n").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_number_rows_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "location STRING, total_cases BIGINT")
    out = number_rows(empty, "location")
    assert out.columns == ["position", "location", "total_cases"]
    assert out.count() == 0
