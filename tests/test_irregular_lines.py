"""One-line feeds with a single defect each, through every query family.

Each line is its own feed; the population lines and the date range are
those of the golden feed. Expected cells are, in order: total cases
(skipping), deaths in range (skipping), deaths in range (failing fast),
cases per million (skipping), cases per million (failing fast). ``None``
is no output row and ``"fail"`` a failed job.
"""

from __future__ import annotations

import itertools

import pytest

from epicount.plans import jobs
from epicount.sources import population_fields, report_fields
from tests import bruteforce
from tests.helpers import lines_df, population_lines_df
from tests.test_golden import POPULATION_LINES

FAIL = "fail"

# Made-up report lines for the test, each with one deliberate defect.
CASES = [
    ("", (None, None, None, None, None)),
    ("2020-03-10,Alpha,n/a,2", (None, 2, 2, None, FAIL)),
    ("2020-03-10,Alpha,4,", (4, None, FAIL, 2.0, 2.0)),
    ("2020-01-10,Alpha,4,n/a", (4, None, None, 2.0, 2.0)),
    ("2020-03-10,Alpha,1.5,1", (None, 1, 1, 0.75, 0.75)),
    ("2020-03-10,Alpha, 6,1", (6, 1, 1, 3.0, 3.0)),
    ("2020-03-10,Alpha,3000000000,1", (3000000000, 1, 1, 1.5e9, 1.5e9)),
    ("2020-03-10,Nopop,n/a,1", (None, 1, 1, None, None)),
    ('2020-03-10,"Alpha, North",8,1', (8, 1, 1, None, None)),
    ("2020-03-10,Relocation Bay,8,1", (8, 1, 1, None, None)),
    ("2020-03-10,Alpha,8,1,rev 2019-b", (8, 1, 1, 4.0, 4.0)),
    ("2018-06-01,Alpha,8,1", (8, None, None, 4.0, 4.0)),
    ("2020-03-1x,Alpha,8,1", (8, None, None, 4.0, 4.0)),
    ("2020-03-10,New World,8,1", (None, 1, 1, None, None)),
]

# Made-up population lines for the test, appended one at a time.
POPULATION_CASES = [
    ("x,Alpha,x,x,many", (None, FAIL)),
    ("x,Alpha,x,x,0", ("null", "null")),
    ("x,Alpha,x", (4.0, 4.0)),
    ("x,Alpha,x,x,,extra", (4.0, 4.0)),
]

_counter = itertools.count()


def _only_value(spark, run, reader, value, value_type, tmp_path):
    out = str(tmp_path / f"out{next(_counter)}")
    try:
        run(out)
    except Exception as exc:
        if "USER_RAISED_EXCEPTION" in str(exc) or "malformed" in str(exc) or "non-numeric" in str(exc):
            return FAIL
        raise
    rows = reader(spark, out, value, value_type).collect()
    assert len(rows) <= 1
    if not rows:
        return None
    v = rows[0][value]
    return "null" if v is None else v


@pytest.mark.parametrize("line,expected", CASES)
def test_irregular_report_line(spark, tmp_path, line, expected):
    lines = lines_df(spark, [line])
    pops = population_lines_df(spark, POPULATION_LINES)
    got = (
        _only_value(spark, lambda o: jobs.total_cases_job(spark, lines, o), jobs.read_tsv_result,
                    "total_cases", "bigint", tmp_path),
        _only_value(spark, lambda o: jobs.deaths_in_range_job(spark, lines, o), jobs.read_tsv_result,
                    "total_deaths", "bigint", tmp_path),
        _only_value(spark, lambda o: jobs.deaths_in_range_failfast_job(spark, lines, o), jobs.read_tuple_result,
                    "total_deaths", "bigint", tmp_path),
        _only_value(spark, lambda o: jobs.cases_per_million_job(spark, lines, pops, o), jobs.read_tsv_result,
                    "cases_per_million", "double", tmp_path),
        _only_value(spark, lambda o: jobs.cases_per_million_failfast_job(spark, lines, pops, o),
                    jobs.read_tuple_result, "cases_per_million", "double", tmp_path),
    )
    assert got == expected


@pytest.mark.parametrize("extra,expected", POPULATION_CASES)
def test_irregular_population_line(spark, tmp_path, extra, expected):
    lines = lines_df(spark, ["2020-03-10,Alpha,8,1"])
    pops = population_lines_df(spark, POPULATION_LINES + [extra])
    got = (
        _only_value(spark, lambda o: jobs.cases_per_million_job(spark, lines, pops, o), jobs.read_tsv_result,
                    "cases_per_million", "double", tmp_path),
        _only_value(spark, lambda o: jobs.cases_per_million_failfast_job(spark, lines, pops, o),
                    jobs.read_tuple_result, "cases_per_million", "double", tmp_path),
    )
    assert got == expected


def test_failed_job_leaves_no_output(spark, tmp_path):
    out = tmp_path / "failed"
    with pytest.raises(Exception):
        jobs.deaths_in_range_failfast_job(spark, lines_df(spark, ["2020-03-10,Alpha,4,"]), str(out))
    assert not out.exists()
    assert [p.name for p in tmp_path.iterdir()] == []


# Made-up lines for the test: very long quoted fields and quotes in odd places.
LONG = "a, " * 70_000
QUOTED = [
    ',"Alder, North",8,1', '"Alder, North",8', '"",,"x"', 'a,"b""c",d', 'a,"b"c,d', ',,"', '"a"",b', 'a,"",', ",",
    f'2020-03-10,"{LONG}",8,1,5', f'2020-03-10,"{LONG},8,1', '2020-03-10,"' + '""' * 100_000 + '",8,1,5',
]


def test_quoted_fields_split_as_by_hand(spark):
    lines = spark.createDataFrame(list(enumerate(QUOTED)), "seq BIGINT, line STRING")
    names = ("date_text", "location", "new_cases_text", "new_deaths_text", "total_cases_text")
    for r in report_fields(lines).collect():
        fields = bruteforce.split_fields(QUOTED[r.seq])[:5]
        assert [r[n] for n in names] == fields + [None] * (5 - len(fields))
    for r in population_fields(lines).collect():
        fields = bruteforce.split_fields(QUOTED[r.seq])
        assert (r.n_fields, r.location) == (len(fields), fields[1] if len(fields) > 1 else None)
