"""Typing rules and line splitting, row by row, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epicount.functions import count_value, has_label, is_header, number_value, strict_date, utc_day
from epicount.sources import population_fields, report_fields
from tests.helpers import lines_df


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date_accepts_only_real_iso_days(spark):
    values = ["2020-03-05", "2020-02-29", "2019-02-29", "2020-02-30", "2020-3-5", "05/03/2020",
              "2020-03-1x", "2020-03-05 00:00:00", " 2020-03-05", "", None, "2020-03-05\n"]
    got = _one_col(spark, values, strict_date)
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 2, 29)] + [None] * 10


def test_count_value_signed_digits_within_bigint(spark):
    values = [" 12", "-3", "+7", "3000000000", "12.0", "12.5", "", "n/a", "new_cases", None,
              "9223372036854775807", "9223372036854775808", "1 2", "٣"]
    got = _one_col(spark, values, count_value)
    assert got == [12, -3, 7, 3000000000, None, None, None, None, None, None,
                   9223372036854775807, None, None, None]


def test_count_value_can_trim_carriage_returns(spark):
    assert _one_col(spark, ["12\r", " 5 \r"], lambda c: count_value(c, strip_cr=True)) == [12, 5]
    assert _one_col(spark, ["12\r"], count_value) == [None]


def test_number_value_finite_decimals(spark):
    values = ["12.5", " 12", "12.0", "-1e3", ".5", "5.", "1e400", "", "n/a", "NaN", "Infinity", "0x10", "1d", None]
    got = _one_col(spark, values, number_value)
    assert got == [12.5, 12.0, 12.0, -1000.0, 0.5, 5.0, None, None, None, None, None, None, None, None]


def test_header_and_labels(spark):
    values = ["location", "Relocation Bay", "LOCATION", " location", None, "World", "New World Shoals",
              "WORLD", "International", "world"]
    assert _one_col(spark, values, is_header) == [True] + [False] * 9
    assert _one_col(spark, values, has_label) == [False] * 5 + [True, True, False, True, False]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 5, 23, 30, tzinfo=dt.timezone.utc),)], "t TIMESTAMP")
    assert df.select(utc_day("t")).first()[0] == dt.date(2020, 3, 5)


def test_report_fields_split_quotes_and_missing_fields(spark):
    # Made-up lines for the test: quoting, a BOM, short, blank and junk lines.
    lines = [
        "﻿date,location,new_cases,new_deaths,total_cases,total_deaths",
        '2020-03-10,"Alder, North",8,1,80,10',
        '2020-03-10,"Say ""Hi""",1,0',
        "2020-03-10,Alpha,4,",
        "2020-03-10,Alpha",
        "2020-03-10,Alpha,8,1,rev 2019-b\r",
        "",
        "   ",
        "\r",
        "#export note: junk",
        "2020-03-10, Padded ,n/a,2",
    ]
    got = [tuple(r) for r in report_fields(lines_df(spark, lines)).select(
        "line_no", "date_text", "location", "new_cases_text", "new_deaths_text").orderBy("line_no").collect()]
    assert got == [
        (1, "﻿date", "location", "new_cases", "new_deaths"),
        (2, "2020-03-10", "Alder, North", "8", "1"),
        (3, "2020-03-10", 'Say "Hi"', "1", "0"),
        (4, "2020-03-10", "Alpha", "4", ""),
        (5, "2020-03-10", "Alpha", None, None),
        (6, "2020-03-10", "Alpha", "8", "1"),
        (10, "#export note: junk", None, None, None),
        (11, "2020-03-10", " Padded ", "n/a", "2"),
    ]


def test_population_fields_keep_order_and_count_fields(spark):
    lines = ["c0,location,c2,c3,population", "x,Alpha,x,x,4000", 'x,"Alder, North",x,x,20', "x,Alpha,x",
             "x,Alpha,x,x,,extra", ""]
    df = lines_df(spark, lines).withColumnRenamed("line_no", "seq").drop("source_file")
    got = [tuple(r) for r in population_fields(df).orderBy("seq").collect()]
    assert got == [(1, "location", "population", 5), (2, "Alpha", "4000", 5), (3, "Alder, North", "20", 5),
                   (4, "Alpha", None, 3), (5, "Alpha", "", 6)]


@pytest.mark.parametrize("bad", ["2020-3-5", "2019-12-30", "2020-04-09", "2020-02-30", "", None])
def test_validate_date_range_rejects(bad):
    from epicount.operators import validate_date_range

    with pytest.raises(ValueError):
        validate_date_range(bad, "2020-04-05")


def test_validate_date_range_accepts_bounds_and_equal_days():
    from epicount.operators import validate_date_range

    assert validate_date_range("2019-12-31", "2020-04-08") == (dt.date(2019, 12, 31), dt.date(2020, 4, 8))
    assert validate_date_range("2020-03-05", "2020-03-05")[0] == dt.date(2020, 3, 5)
    with pytest.raises(ValueError):
        validate_date_range("2020-04-05", "2020-03-05")
