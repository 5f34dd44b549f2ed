"""Reading text files: numbering across splits, line ends, and the report made from paths."""

from __future__ import annotations

import pytest

from epicount.plans.jobs import location_report_job
from epicount.sources import read_text_lines


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_hold_across_splits(spark, tmp_path, small_splits):
    texts = {"a.txt": [f"line {i} " + "x" * (i % 90) for i in range(500)], "b.txt": ["", " ", "same", "same"], "c.txt": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    read = read_text_lines(spark, str(tmp_path / "*.txt"))
    assert spark.read.text(str(tmp_path / "a.txt")).rdd.getNumPartitions() > 5
    got = {(r.source_file.rsplit("/", 1)[1], r.line_no): r.line for r in read.collect()}
    assert got == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_numbering_shuffles_no_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    plan = read_text_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_line_ends_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("\ufeffé\r\nb\rc\n\nlast".encode())
    got = sorted((r.line_no, r.line) for r in read_text_lines(spark, str(tmp_path / "a.txt")).collect())
    assert got == [(1, "é"), (2, "b"), (3, "c"), (4, ""), (5, "last")]


def test_missing_path_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_text_lines(spark, str(tmp_path / "none*.txt"))


def test_location_report_from_paths(spark, tmp_path):
    # Made-up feeds; "n/a" and "many" stand for malformed fields.
    (tmp_path / "reports.csv").write_text(
        "date,location,new_cases,new_deaths\n"
        "2020-03-10,A,10,1\n2020-03-11,A,n/a,2\n2019-12-31,A,30,4\n2020-03-10,World,7,7\n"
        "2020-05-01,B,5,5\n2020-03-10,C,x,y\n2020-03-10,D,3,0\n"
    )
    (tmp_path / "people.csv").write_text(
        "code,location,region,year,population\nA,A,R,2019,1\nA,A,R,2020,2000000\nD,D,R,2020,many\nW,World,R,2020,7000000\n"
    )
    out, skipped = str(tmp_path / "out"), str(tmp_path / "skipped")
    args = (spark, str(tmp_path / "reports.csv"), str(tmp_path / "people.csv"))
    location_report_job(*args, out, quarantine=skipped)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [
        ("A", 10, 3, 20.0), ("B", 5, None, None), ("D", 3, 0, None), ("World", None, 7, 1.0)
    ]
    assert sorted((r.column, r.line_no, r.reason) for r in spark.read.parquet(skipped).collect()) == [
        ("cases_per_million", 3, "bad_new_cases"), ("cases_per_million", 8, "bad_population"),
        ("total_cases", 3, "bad_new_cases"), ("total_cases", 7, "bad_new_cases"), ("total_deaths", 7, "bad_new_deaths"),
    ]
    with pytest.raises(FileExistsError):
        location_report_job(*args, out)
    with pytest.raises(ValueError):
        location_report_job(*args, str(tmp_path / "other"), "2020-04-05", "2020-03-05")
