"""Incremental merges: totals by batch of landed files, population upserts."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from epicount.functions import utc_day
from epicount.plans import landing
from epicount.plans.rates import latest_population_per_location_from_tables
from epicount.sources import daily_reports
from tests.helpers import assert_same_rows, lines_df, reports_df


def _load_days(reports):
    return sorted(r[0] for r in reports.select(utc_day("loaded_at")).distinct().collect())


def test_merging_batches_twice_counts_each_line_once(spark, odd, tmp_path):
    reports = daily_reports(spark, odd)
    store = str(tmp_path / "store")
    days = _load_days(reports)
    chunks = [days[i : i + 40] for i in range(0, len(days), 40)]
    for chunk in chunks:
        batch = reports.where(F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400)).isin(chunk))
        landing.merge_total_cases_batch(spark, batch, store)
        landing.merge_total_cases_batch(spark, batch, store)
    from epicount.plans.totals import total_cases

    expected = total_cases(reports.dropDuplicates(["source_file", "line_no"]))
    assert_same_rows(landing.stored_totals(spark, store).toPandas(), expected.toPandas())


def test_ledger_is_put_together_and_forgets_no_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LEDGER_SPAN", 3)
    store = str(tmp_path / "store")
    rows = [reports_df(spark, [("2020-03-01", "A", str(10**i), "0")]).withColumn("source_file", F.lit(f"{i}.csv")) for i in range(5)]
    # Every file is merged again after each new one.
    for i in range(5):
        for batch in rows[: i + 1]:
            version = landing.merge_total_cases_batch(spark, batch, store)
            files = landing.merged_files(spark, store, version)
            assert sorted(r.source_file for r in files.collect()) == sorted({f"{k}.csv" for k in range(i + (batch is rows[i]))})
            assert len({path.split("/v=")[1].split("/")[0] for path in files.inputFiles()}) <= 3
    assert [tuple(r) for r in landing.stored_totals(spark, store).collect()] == [("A", 11111)]


def test_stopped_merge_leaves_previous_version(spark, sf0001, tmp_path):
    from epicount.sinks import latest_version

    reports = daily_reports(spark, sf0001)
    store = str(tmp_path / "store")
    landing.merge_total_cases_batch(spark, reports.limit(0), store)
    (tmp_path / "store" / "_staging-0abc").mkdir()  # a version whose writer stopped before publishing
    assert latest_version(spark, store) == 1
    assert landing.stored_totals(spark, store).count() == 0


def test_population_updates_equal_latest_rows(spark, odd):
    got = landing.merge_population_updates_from_tables(spark, odd, n_batches=3)
    assert_same_rows(got.toPandas(), latest_population_per_location_from_tables(spark, odd).toPandas())


def test_replay_equals_total_over_distinct_lines(spark, odd, tmp_path):
    from epicount.plans.totals import total_cases

    reports = daily_reports(spark, odd)
    store = str(tmp_path / "store")
    landing.replay_load_days(spark, reports, store, retry_first=True)
    expected = total_cases(reports.dropDuplicates(["source_file", "line_no"]))
    assert_same_rows(landing.stored_totals(spark, store).toPandas(), expected.toPandas())


def test_second_of_two_merges_from_one_version_fails(spark, sf0001, tmp_path, monkeypatch):
    reports = daily_reports(spark, sf0001)
    store = str(tmp_path / "store")
    landing.merge_total_cases_batch(spark, reports.limit(0), store)
    monkeypatch.setattr(landing, "latest_version", lambda *_: 0)  # read before the first merge published
    with pytest.raises(FileExistsError):
        landing.merge_total_cases_batch(spark, reports, store)


def test_landing_appends_only_new_lines(spark, tmp_path):
    table = str(tmp_path / "landed")
    old = lines_df(spark, ["2020-03-01,A,1,0", "2020-03-01,B,2,0"], "in/2020-03-02/a.csv")
    grown = lines_df(spark, ["2020-03-01,A,1,0", "2020-03-01,B,2,0", "2020-03-02,A,5,1"], "in/2020-03-02/a.csv")
    other = lines_df(spark, ["2020-03-03,C,7,0"], "in/undated.csv")
    for lines in (old, old, grown, other):
        got = landing.landing_reports_to_table(spark, lines, table)
    assert sorted((r.source_file, r.line_no, r.location, r.new_cases) for r in got.collect()) == [
        ("in/2020-03-02/a.csv", 1, "A", 1), ("in/2020-03-02/a.csv", 2, "B", 2), ("in/2020-03-02/a.csv", 3, "A", 5),
        ("in/undated.csv", 1, "C", 7),
    ]
    written = {v.name: sum(1 for _ in v.glob("*/*.parquet")) for v in (tmp_path / "landed").glob("v=*")}
    assert written == {"v=0000000001": 1, "v=0000000002": 0, "v=0000000003": 1, "v=0000000004": 1}


def test_a_merge_writes_only_what_its_batch_adds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LEDGER_SPAN", 4)
    store = str(tmp_path / "store")
    for i, place in enumerate("ABCDE"):
        rows = reports_df(spark, [("2020-03-01", place, "1", "0")]).withColumn("source_file", F.lit(f"{i}.csv"))
        landing.merge_total_cases_batch(spark, rows, store)
    written = [spark.read.parquet(str(v / "kind=total")).count() for v in sorted((tmp_path / "store").glob("v=*"))]
    assert written == [1, 1, 1, 4, 1]
    assert sorted(map(tuple, landing.stored_totals(spark, store).collect())) == [(p, 1) for p in "ABCDE"]
