"""Streams over files landing in waves, stopped and restarted between waves.

After the last wave each stream's table must equal the batch query over all
the rows, and a restart must neither lose nor double count a file.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epicount.functions import utc_day
from epicount.plans import landing, quality, rates, series, totals
from epicount.sources import daily_reports, populations, report_lines
from epicount.streaming import (
    read_appended,
    read_upserted,
    report_line_stream,
    report_stream,
    run_to_end,
    start_cases_per_million,
    start_daily_totals_with_watermark,
    start_deaths_in_range,
    start_landing_reports,
    start_quarantine_malformed,
    start_total_cases,
    start_untimely_rows,
)
from epicount.streaming.jobs import (
    CASES_PER_MILLION_SCHEMA,
    DAILY_TOTALS_SCHEMA,
    QUARANTINE_SCHEMA,
    TOTAL_CASES_SCHEMA,
    TOTAL_DEATHS_SCHEMA,
    UNTIMELY_SCHEMA,
)
from tests.helpers import REPORT_TEXT_SCHEMA, assert_same_rows


def _waves(reports, n=3):
    """Split a report table into ``n`` waves of whole files, in file order."""
    files = sorted(r[0] for r in reports.select("source_file").distinct().collect())
    size = -(-len(files) // n)
    return [reports.where(F.col("source_file").isin(files[i : i + size])) for i in range(0, len(files), size)]


def _run_in_waves(spark, reports, tmp_path, start, stream=report_stream):
    landing_dir, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    for i, wave in enumerate(_waves(reports)):
        wave.repartition(2, "source_file").write.parquet(f"{landing_dir}/wave-{i}")
        run_to_end(start(stream(spark, landing_dir, max_files_per_trigger=1), out, ckpt))
    # a restart with nothing new must change nothing
    run_to_end(start(stream(spark, landing_dir, max_files_per_trigger=1), out, ckpt))
    return out


def test_stream_total_cases_equals_batch(spark, sf0001, tmp_path):
    reports = daily_reports(spark, sf0001)
    out = _run_in_waves(spark, reports, tmp_path, start_total_cases)
    assert_same_rows(
        read_upserted(spark, out, TOTAL_CASES_SCHEMA).toPandas(), totals.total_cases(reports).toPandas()
    )


def test_stream_deaths_in_range_equals_batch(spark, sf0001, tmp_path):
    reports = daily_reports(spark, sf0001)
    out = _run_in_waves(spark, reports, tmp_path, start_deaths_in_range)
    assert_same_rows(
        read_upserted(spark, out, TOTAL_DEATHS_SCHEMA).toPandas(), totals.deaths_in_range(reports).toPandas()
    )


def test_stream_deaths_in_range_rejects_bad_range_before_starting(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    stream = report_stream(spark, str(tmp_path / "empty"))
    with pytest.raises(ValueError):
        start_deaths_in_range(stream, str(tmp_path / "o"), str(tmp_path / "c"), "2020-04-05", "2020-03-05")
    assert not (tmp_path / "c").exists()


def test_stream_cases_per_million_equals_batch(spark, odd, tmp_path):
    reports, pops = daily_reports(spark, odd), populations(spark, odd)
    out = _run_in_waves(spark, reports, tmp_path, lambda s, o, c: start_cases_per_million(s, pops, o, c))
    assert_same_rows(
        read_upserted(spark, out, CASES_PER_MILLION_SCHEMA).toPandas(),
        rates.cases_per_million(reports, pops).toPandas(),
    )


def test_stream_quarantine_equals_batch(spark, odd, tmp_path):
    reports = daily_reports(spark, odd)
    out = _run_in_waves(spark, reports, tmp_path, start_quarantine_malformed)
    assert_same_rows(
        read_appended(spark, out, QUARANTINE_SCHEMA).toPandas(),
        quality.quarantine_malformed_reports(reports).toPandas(),
    )


def test_stream_landing_equals_batch_landing(spark, sf0001, tmp_path):
    lines = report_lines(spark, sf0001)
    out = _run_in_waves(spark, lines, tmp_path, start_landing_reports, stream=report_line_stream)
    got = landing.read_landed_reports(spark, out)
    assert got.count() == got.select("source_file", "line_no").distinct().count()
    assert_same_rows(got.toPandas(), landing.land_report_lines(lines).toPandas())


def _loaded(spark, rows):
    """Report rows from (loaded_on, report_date, location, new_cases, new_deaths)."""
    full = [
        ("feed.csv", i + 1, dt.datetime.fromisoformat(r[0] + "T12:00:00+00:00"), *r[1:], None, None)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, REPORT_TEXT_SCHEMA)


def test_watermark_closes_days_and_keeps_untimely_rows_apart(spark, tmp_path):
    landing_dir, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    waves = [
        [("2020-03-02", "2020-03-01", "A", "1", "0"), ("2020-03-02", "2020-03-02", "A", "2", "0"),
         ("2020-03-02", "2020-03-02", "A", "n/a", "1"), ("2020-03-02", "2020-09-01", "A", "9", "9")],
        [("2020-03-10", "2020-03-10", "A", "5", "0"), ("2020-03-12", "2020-03-10", "A", "1", "0")],
        [("2020-03-20", "2020-03-01", "A", "100", "0"), ("2020-03-20", "2020-03-20", "A", "7", "0")],
    ]
    for i, rows in enumerate(waves):
        _loaded(spark, rows).write.parquet(f"{landing_dir}/wave-{i}")
        stream = report_stream(spark, landing_dir)
        run_to_end(start_daily_totals_with_watermark(stream, out, ckpt, allowance_days=2))
        run_to_end(start_untimely_rows(stream, out + "-untimely", ckpt + "-untimely", allowance_days=2))
    got = {(r["report_date"].isoformat(), r["location"]): (r["new_cases"], r["new_deaths"])
           for r in read_appended(spark, out, DAILY_TOTALS_SCHEMA).collect()}
    assert got == {("2020-03-01", "A"): (1, 0), ("2020-03-02", "A"): (2, 1), ("2020-03-10", "A"): (6, 0)}
    untimely = read_appended(spark, out + "-untimely", UNTIMELY_SCHEMA).collect()
    assert sorted(r["new_cases"] for r in untimely) == [9, 100]


def test_watermarked_totals_do_not_depend_on_files(spark, sf0001, tmp_path):
    reports = daily_reports(spark, sf0001).withColumn("_day", utc_day("loaded_at")).cache()
    days = sorted(r[0] for r in reports.select("_day").distinct().collect())
    half = days[len(days) // 2]
    waves = [reports.where(F.col("_day") < half).drop("_day"), reports.where(F.col("_day") >= half).drop("_day")]
    written = {}
    for n_files in (1, 2, 8):
        base = tmp_path / str(n_files)
        for i, wave in enumerate(waves):
            wave.repartition(n_files).write.parquet(str(base / "landing" / f"wave-{i}"))
            stream = report_stream(spark, str(base / "landing"))
            run_to_end(start_daily_totals_with_watermark(stream, str(base / "out"), str(base / "ckpt"), 20))
            run_to_end(start_untimely_rows(stream, str(base / "late"), str(base / "late-ckpt"), 20))
        written[n_files] = read_appended(spark, str(base / "out"), DAILY_TOTALS_SCHEMA)
    first = written[1].toPandas()
    assert len(first) > 0
    for other in (2, 8):
        assert_same_rows(written[other].toPandas(), first)
    # Closed totals and the rows left out add up to the batch totals.
    late = read_appended(spark, str(tmp_path / "8" / "late"), UNTIMELY_SCHEMA)
    closed = written[8].agg(F.max("report_date")).first()[0]
    together = (
        written[8].unionByName(late.select(*written[8].columns)).where(F.col("report_date") <= F.lit(closed))
        .groupBy("report_date", "location").agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    )
    batch = series.daily_totals_per_location(reports).where(F.col("report_date") <= F.lit(closed))
    assert_same_rows(together.toPandas(), batch.select(*together.columns).toPandas())
    reports.unpersist()


def test_stream_rates_join_the_population_table(spark, odd, tmp_path):
    (tmp_path / "empty").mkdir()
    stream = report_stream(spark, str(tmp_path / "empty"))
    rows = rates.rate_rows(stream, populations(spark, odd))
    assert rows.isStreaming
