"""A small hand-made feed with known answers, run through queries and jobs.

The report lines cover both range ends and their neighbours, a negative
correction, a zero total, a location reported only in 2019, a repeated row
and both aggregate labels. The population lines cover a repeated key (the
last wins), an empty later value (does not win), a key with no value, an
unused key and a value above 2^31.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epicount.plans import jobs
from epicount.plans.rates import cases_per_million
from epicount.plans.totals import deaths_in_range, total_cases
from epicount.sources import report_fields
from tests.helpers import lines_df, population_lines_df

# A made-up feed for the test; locations and counts are invented.
REPORT_LINES = [
    "date,location,new_cases,new_deaths",
    "2019-12-31,Alpha,5,1",
    "2020-01-01,Alpha,10,0",
    "2020-03-04,Alpha,20,2",
    "2020-03-05,Alpha,30,3",
    "2020-04-05,Alpha,40,4",
    "2020-04-06,Alpha,-5,5",
    "2020-03-10,Beta Isles,0,0",
    "2019-12-31,Early,7,0",
    "2020-03-10,International,9,1",
    "2020-03-10,Nopop,3,1",
    "2020-03-10,Nopop,3,1",
    "2019-12-31,World,12,1",
    "2020-03-10,World,100,10",
]

# Made-up population lines for the test.
POPULATION_LINES = [
    "c0,location,c2,c3,population",
    "x,Alpha,x,x,4000000",
    "x,Alpha,x,x,2000000",
    "x,Beta Isles,x,x,500000",
    "x,Beta Isles,x,x,",
    "x,Early,x,x,250000",
    "x,Nopop,x,x,",
    "x,Unused,x,x,1000",
    "x,World,,,8000000000",
]

EXPECTED_WITHOUT = {"Alpha": 95, "Beta Isles": 0, "Nopop": 6}
EXPECTED_WITH = {"Alpha": 95, "Beta Isles": 0, "International": 9, "Nopop": 6, "World": 100}
EXPECTED_DEATHS = {"Alpha": 7, "Beta Isles": 0, "International": 1, "Nopop": 2, "World": 10}
EXPECTED_RATES = {"Alpha": 50.0, "Beta Isles": 0.0, "Early": 28.0, "World": 0.014}


def typed_reports(spark, lines):
    """Report lines as a typed-feed table (every field text)."""
    fields = report_fields(lines_df(spark, lines))
    return fields.select(
        "source_file", "line_no", F.current_timestamp().alias("loaded_at"),
        F.col("date_text").alias("report_date"), "location",
        F.col("new_cases_text").alias("new_cases"), F.col("new_deaths_text").alias("new_deaths"),
        F.lit(None).cast("string").alias("total_cases"), F.lit(None).cast("string").alias("total_deaths"),
    )


def typed_populations(spark, lines):
    from epicount.sources import population_fields

    df = lines_df(spark, lines).withColumnRenamed("line_no", "seq").drop("source_file")
    return population_fields(df).where(F.col("n_fields") >= 5).where(F.col("location") != "location")


def as_dict(df, value):
    return {r["location"]: r[value] for r in df.collect()}


def test_total_cases_both_modes(spark):
    reports = typed_reports(spark, REPORT_LINES)
    assert as_dict(total_cases(reports), "total_cases") == EXPECTED_WITHOUT
    assert as_dict(total_cases(reports, include_aggregates=True), "total_cases") == EXPECTED_WITH


def test_deaths_in_documented_range(spark):
    assert as_dict(deaths_in_range(typed_reports(spark, REPORT_LINES)), "total_deaths") == EXPECTED_DEATHS


def test_cases_per_million(spark):
    got = as_dict(
        cases_per_million(typed_reports(spark, REPORT_LINES), typed_populations(spark, POPULATION_LINES)),
        "cases_per_million",
    )
    assert got.keys() == EXPECTED_RATES.keys()
    for k, v in EXPECTED_RATES.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_jobs_write_exact_bytes(spark, tmp_path):
    lines = lines_df(spark, REPORT_LINES)
    out = str(tmp_path / "cases")
    jobs.total_cases_job(spark, lines, out)
    files = sorted(p for p in (tmp_path / "cases").iterdir() if p.name.startswith("part-"))
    assert len(files) == 1
    assert files[0].read_bytes() == b"Alpha\t95\nBeta Isles\t0\nNopop\t6\n"

    tuples = str(tmp_path / "deaths")
    jobs.deaths_in_range_failfast_job(spark, lines, tuples)
    written = sorted(
        line for p in (tmp_path / "deaths").iterdir() if p.name.startswith("part-")
        for line in p.read_text().splitlines()
    )
    assert written == sorted(["(Alpha,7)", "(Beta Isles,0)", "(International,1)", "(Nopop,2)", "(World,10)"])


def test_jobs_refuse_existing_output(spark, tmp_path):
    lines = lines_df(spark, REPORT_LINES)
    out = tmp_path / "exists"
    out.mkdir()
    with pytest.raises(FileExistsError):
        jobs.total_cases_job(spark, lines, str(out))
    with pytest.raises(FileExistsError):
        jobs.deaths_in_range_failfast_job(spark, lines, str(out))


def test_rate_job_over_lines(spark, tmp_path):
    out = str(tmp_path / "rates")
    jobs.cases_per_million_job(spark, lines_df(spark, REPORT_LINES), population_lines_df(spark, POPULATION_LINES), out)
    got = {r["location"]: r["cases_per_million"] for r in jobs.read_tsv_result(
        spark, out, "cases_per_million", "double").collect()}
    assert got.keys() == EXPECTED_RATES.keys()
    for k, v in EXPECTED_RATES.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_jobs_read_text_files_directly(spark, tmp_path):
    from epicount.sources import read_text_lines

    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "a.csv").write_text("\n".join(REPORT_LINES[:7]) + "\n")
    (feed / "b.csv").write_text("\r\n".join([REPORT_LINES[0]] + REPORT_LINES[7:]) + "\r\n")
    out = str(tmp_path / "cases")
    jobs.total_cases_job(spark, read_text_lines(spark, str(feed)), out, quarantine=out + "-q")
    got = {r["location"]: r["total_cases"] for r in jobs.read_tsv_result(spark, out, "total_cases", "bigint").collect()}
    assert got == EXPECTED_WITHOUT


def test_text_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    from epicount.sources import read_text_lines

    feed = tmp_path / "numbered"
    feed.mkdir()
    for name, n in (("a.csv", 3000), ("b.csv", 1700)):
        (feed / name).write_text("".join(f"{name},{i:06d},{'x' * (i % 37)}\n" for i in range(1, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_text_lines(spark, str(feed)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 4700
    for r in rows:
        name, number, _ = r["line"].split(",")
        assert r["source_file"].endswith(name) and r["line_no"] == int(number)


def test_landing_from_text_files_twice_keeps_one_row_per_line(spark, tmp_path):
    from epicount.plans.landing import landing_reports_to_table
    from epicount.sources import read_text_lines

    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "day1.csv").write_text("\n".join(REPORT_LINES) + "\n")
    table = str(tmp_path / "landed")
    landing_reports_to_table(spark, read_text_lines(spark, str(feed)), table)
    (feed / "day2.csv").write_text("\n".join(REPORT_LINES[:4]) + "\n")
    landed = landing_reports_to_table(spark, read_text_lines(spark, str(feed)), table)
    assert landed.count() == (len(REPORT_LINES) - 1) + 3
    assert landed.where("problem IS NULL").count() == landed.count()
