"""Whole text jobs and landing, checked against plain-Python versions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from epicount.plans import jobs, landing
from epicount.sources import population_lines, report_lines
from tests import bruteforce


def _lines(tables_dir):
    t = pq.read_table(f"{tables_dir}/report_lines.parquet").to_pydict()
    return list(zip(t["source_file"], t["line_no"], t["line"]))


def _pop_lines(tables_dir):
    t = pq.read_table(f"{tables_dir}/population_lines.parquet").to_pydict()
    return list(zip(t["seq"], t["line"]))


def _as_dict(df, value):
    return {r["location"]: r[value] for r in df.collect()}


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_total_cases_jobs_match_python(spark, tables, tmp_path):
    lines = report_lines(spark, tables)
    for flag in (False, True):
        out = str(tmp_path / f"cases-{flag}")
        jobs.total_cases_job(spark, lines, out, include_aggregates=flag, quarantine=out + "-q")
        got = _as_dict(jobs.read_tsv_result(spark, out, "total_cases", "bigint"), "total_cases")
        assert got == bruteforce.total_cases(_lines(tables), include_aggregates=flag)


def test_deaths_in_range_job_matches_python(spark, tables, tmp_path):
    out = str(tmp_path / "deaths")
    jobs.deaths_in_range_job(spark, report_lines(spark, tables), out, quarantine=out + "-q")
    got = _as_dict(jobs.read_tsv_result(spark, out, "total_deaths", "bigint"), "total_deaths")
    assert got == bruteforce.deaths_in_range(_lines(tables))


def test_cases_per_million_job_matches_python(spark, tables, tmp_path):
    out = str(tmp_path / "rates")
    jobs.cases_per_million_job(
        spark, report_lines(spark, tables), population_lines(spark, tables), out, quarantine=out + "-q"
    )
    got = _as_dict(jobs.read_tsv_result(spark, out, "cases_per_million", "double"), "cases_per_million")
    expected = bruteforce.cases_per_million(_lines(tables), _pop_lines(tables))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v, rel=1e-9)


def test_failfast_jobs_fail_on_given_tables_and_leave_nothing(spark, sf0001, tmp_path):
    with pytest.raises(Exception, match="malformed"):
        jobs.deaths_in_range_failfast_job(spark, report_lines(spark, sf0001), str(tmp_path / "d"))
    with pytest.raises(Exception, match="malformed|non-numeric"):
        jobs.cases_per_million_failfast_job(
            spark, report_lines(spark, sf0001), population_lines(spark, sf0001), str(tmp_path / "c")
        )
    assert list(tmp_path.iterdir()) == []


def test_quarantine_holds_every_skipped_line_with_reason(spark, sf0001, tmp_path):
    out = str(tmp_path / "cases")
    jobs.total_cases_job(spark, report_lines(spark, sf0001), out, quarantine=out + "-q")
    quarantined = spark.read.parquet(out + "-q")
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing_location", "bad_new_cases"} and reasons
    assert quarantined.where("reason IS NULL").count() == 0


def test_restart_after_any_stop_gives_one_run(spark, sf0001, tmp_path):
    lines = report_lines(spark, sf0001)
    clean = str(tmp_path / "clean")
    jobs.total_cases_job(spark, lines, clean, quarantine=clean + "-q")
    expected = sorted(open(p).read() for p in _parts(clean))
    for step in ("validate", "quarantine", "result"):
        out = str(tmp_path / f"stopped-{step}")
        with pytest.raises(jobs.StopRequested):
            jobs.total_cases_job(
                spark, lines, out, quarantine=out + "-q", run_id="a", after_step=jobs.stop_after(step)
            )
        assert jobs.total_cases_job(spark, lines, out, quarantine=out + "-q", run_id="a") is (step != "result")
        with pytest.raises(FileExistsError):
            jobs.total_cases_job(spark, lines, out, run_id="a", labels=("World",))
        with pytest.raises(FileExistsError):
            jobs.total_cases_job(spark, lines, out)
        assert sorted(open(p).read() for p in _parts(out)) == expected
    leftovers = [p.name for p in tmp_path.iterdir() if "_staging" in p.name]
    assert leftovers == []


def _parts(path):
    import os

    return [os.path.join(path, n) for n in sorted(os.listdir(path)) if n.startswith("part-")]


def test_landing_upsert_is_idempotent_and_typed(spark, tables, tmp_path):
    table = str(tmp_path / "landed")
    lines = report_lines(spark, tables)
    first = landing.landing_reports_to_table(spark, lines, table)
    n_first = first.count()
    again = landing.landing_reports_to_table(spark, lines, table)
    rows = {(r["source_file"], r["line_no"]): r for r in again.collect()}
    assert len(rows) == again.count() == n_first
    expected = bruteforce.landed(_lines(tables))
    assert rows.keys() == expected.keys()
    for key, (d, loc, c, k, clean) in expected.items():
        r = rows[key]
        assert (r["report_date"], r["location"], r["new_cases"], r["new_deaths"]) == (d, loc, c, k)
        assert (r["problem"] is None) == clean


def test_landing_grown_input_keeps_one_row_per_line(spark, sf0001, tmp_path):
    table = str(tmp_path / "landed")
    lines = report_lines(spark, sf0001)
    half = lines.where("source_file < 'feeds/text/2020-02-15'")
    landing.landing_reports_to_table(spark, half, table)
    grown = landing.landing_reports_to_table(spark, lines, table)
    assert grown.count() == grown.select("source_file", "line_no").distinct().count()
    assert grown.count() == len(bruteforce.landed(_lines(sf0001)))


def test_skipped_lines_match_the_jobs_quarantine(spark, tables, tmp_path):
    lines = report_lines(spark, tables)
    skipped = jobs.skipped_report_lines(lines)
    out = str(tmp_path / "cases")
    jobs.total_cases_job(spark, lines, out, quarantine=out + "-q")
    dout = str(tmp_path / "deaths")
    jobs.deaths_in_range_job(spark, lines, dout, quarantine=dout + "-q")

    def keyed(df):
        return sorted((r["source_file"], r["line_no"], r["reason"]) for r in df.collect())

    assert keyed(skipped.where("job = 'total_cases'")) == keyed(spark.read.parquet(out + "-q"))
    assert keyed(skipped.where("job = 'deaths_in_range'")) == keyed(spark.read.parquet(dout + "-q"))


def test_sorted_tsv_lines_follow_byte_order_of_totals(spark, sf0001):
    from epicount.plans.totals import total_cases_from_tables

    written = jobs.write_tsv_results_from_tables(spark, sf0001).orderBy("position").collect()
    totals = total_cases_from_tables(spark, sf0001).collect()
    expected = [f"{r['location']}\t{r['total_cases']}" for r in sorted(totals, key=lambda r: r["location"].encode())]
    assert [r["line"] for r in written] == expected
    assert [r["position"] for r in written] == list(range(1, len(expected) + 1))
