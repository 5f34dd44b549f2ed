"""Whole jobs: raw text lines in, written results out.

Each job reads report lines (and population lines) with a fixed positional
layout, drops blank and header lines, types only the fields it uses, and
either skips malformed lines (recording each in a quarantine table with a
reason) or fails on the first one. Results go to a text folder:
``location<TAB>value`` lines in one file sorted by location, or
``(location,value)`` lines in any number of files.

Outputs are published once and whole. A job writes into a fresh staging
folder beside its target, adds a ``_JOB`` file naming its arguments, and
renames the folder into place as its last step. A job stopped at any point
leaves either no output or the complete one; started again with the same
arguments it finds the complete output and stops, or redoes the work in a
new staging folder. Any other existing output path is refused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.functions import (
    AGGREGATE_LABELS,
    HEADER_LOCATION,
    count_value,
    has_label,
    in_year,
    number_value,
    rate_per,
    strict_date,
)
from epicount.operators import (
    DEFAULT_END,
    DEFAULT_START,
    attach_population,
    drop_incomplete,
    exact_sum,
    fail_on_null,
    number_rows,
    split_malformed,
    validate_date_range,
)
from epicount.plans.sqltext import (
    sql_count_cr,
    sql_date,
    sql_has_label,
    sql_population_line_winners,
    sql_report_line_rows,
    sql_split_lines,
    sql_unquote,
)
from epicount.plans.totals import DEATHS_IN_RANGE_SQL, TOTAL_CASES_SQL
from epicount.sinks import write_sorted_tsv, write_tuples
from epicount.sources import population_fields, population_lines, read_text_lines, report_fields, report_lines
from epicount.workspace import path_exists, read_marker, remove_own_folder, rename, work_dir, write_marker


def skipped_report_lines(lines: DataFrame, start: object = DEFAULT_START, end: object = DEFAULT_END) -> DataFrame:
    """Every line a skipping text job leaves out as malformed, with the job and reason.

    One row per (job, line). ``total_cases`` skips, among lines not dated in
    2019 and without an aggregate label, those lacking a location or a valid
    new_cases; ``deaths_in_range`` skips, among lines dated in
    ``[start, end]``, those lacking a location or a valid new_deaths. Lines a job filters out on purpose (another year,
    a label, out of range) are not listed. Columns: job, source_file,
    line_no, date_text, location, new_cases_text, new_deaths_text, reason.
    """
    skips = _skips(report_rows(lines), "job", _counting_checks(start, end))
    return skips.select("job", *[c for c in ("source_file", "line_no") if c in lines.columns], *_SKIPPED_TEXTS)


_SKIPPED_TEXTS = ("date_text", "location", "new_cases_text", "new_deaths_text", "reason")


def _counting_checks(start: object, end: object) -> dict[str, tuple[Column, list[tuple[Column, str]]]]:
    """Per total: the rows it takes, and its reasons to skip one, first match first."""
    s, e = validate_date_range(start, end)
    no_location = (F.col("location").isNull(), "missing_location")
    return {
        "total_cases": (
            ~in_year("date_text", 2019) & ~has_label("location"),
            [no_location, (F.col("cases").isNull(), "bad_new_cases")],
        ),
        "deaths_in_range": (
            F.coalesce(F.col("report_date").between(F.lit(s), F.lit(e)), F.lit(False)),
            [no_location, (F.col("deaths").isNull(), "bad_new_deaths")],
        ),
    }


def _skips(rows: DataFrame, name: str, checks: dict[str, tuple[Column, list[tuple[Column, str]]]]) -> DataFrame:
    """One row per row and total that skips it, with the total as ``name`` and a reason.

    Every row is tested for all totals at once, so the input is read once.
    """
    found = []
    for total, (taken, reasons) in checks.items():
        reason = F.coalesce(*[F.when(bad, F.lit(text)) for bad, text in reasons])
        found.append(F.when(taken & reason.isNotNull(), F.struct(F.lit(total).alias(name), reason.alias("reason"))))
    return rows.select("*", F.inline(F.array_compact(F.array(*found))))


def quarantine_report_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`skipped_report_lines` over ``report_lines``, default range."""
    return skipped_report_lines(report_lines(spark, tables_dir))


def report_rows(lines: DataFrame) -> DataFrame:
    """Report lines split and typed on use; blank and header lines dropped.

    Columns: source_file, line_no (when the input has them), location, the
    raw text fields, report_date (DATE or NULL), cases and deaths (BIGINT or
    NULL), cases_number (DOUBLE or NULL). Counts are trimmed of blanks and
    carriage returns.
    """
    fields = report_fields(lines)
    fields = fields.where(~F.col("location").eqNullSafe(F.lit(HEADER_LOCATION)))
    return fields.withColumns(
        {
            "report_date": strict_date("date_text"),
            "cases": count_value("new_cases_text", strip_cr=True),
            "deaths": count_value("new_deaths_text", strip_cr=True),
            "cases_number": number_value("new_cases_text", strip_cr=True),
        }
    )


def population_winners_from_lines(lines: DataFrame) -> DataFrame:
    """The usable population per location from raw population lines.

    Lines with fewer than five fields, a blank population or a header
    location are ignored; per location the highest ``seq`` wins. Columns:
    location, population (text), population_value (DOUBLE or NULL).
    """
    fields = drop_incomplete(population_fields(lines)).where(
        ~F.col("location").eqNullSafe(F.lit(HEADER_LOCATION))
    )
    winner = fields.groupBy("location").agg(F.max_by("population", "seq").alias("population"))
    return winner.withColumn("population_value", number_value("population", strip_cr=True))


def _surely_clean(measure_field: int) -> str:
    """Pattern of a quote-free line whose location is present and whose field
    ``measure_field`` is a signed run of at most 18 digits (so within BIGINT).

    Such a line can never be skipped for a missing location or a malformed
    measure, so a quarantine pass need not split and type it.
    """
    before = "[^,\"]*," * measure_field
    return f"^{before}[ \\r]*[+-]?[0-9]{{1,18}}[ \\r]*(,[^\"]*)?\\z"


def _suspect_lines(lines: DataFrame, *measure_fields: int) -> DataFrame:
    """Lines that might be skipped for one of these fields: all but the surely clean ones.

    One pattern test per line and field in the scan replaces the full split for
    the (usually many) lines that are clean, so writing the quarantine costs far
    less than a second full parse.
    """
    clean = [F.col("line").rlike(_surely_clean(field)) for field in measure_fields]
    return lines.where(~reduce(Column.__and__, clean))


def _quarantine_columns(rejected: DataFrame) -> DataFrame:
    ids = [c for c in ("source_file", "line_no") if c in rejected.columns]
    return rejected.select(*ids, "date_text", "location", "new_cases_text", "new_deaths_text", "reason")


def publish_once(
    spark: SparkSession, final: str, fingerprint: str | None, write: Callable[[str], None]
) -> bool:
    """Write a folder with ``write(staging)`` and rename it to ``final``.

    Returns False, doing nothing, when ``final`` already holds the complete
    output of a run with the same ``fingerprint``; raises FileExistsError for
    any other existing ``final``, and always without a fingerprint. On failure the staging folder made here is
    removed, so nothing partial is left beside the target either.
    """
    if path_exists(spark, final):
        if fingerprint and path_exists(spark, f"{final}/_SUCCESS") and read_marker(spark, f"{final}/_JOB") == fingerprint:
            return False
        raise FileExistsError(f"output path already exists: {final}")
    staging = f"{final.rstrip('/')}._staging-{uuid.uuid4().hex}"
    try:
        write(staging)
        if fingerprint:
            write_marker(spark, f"{staging}/_JOB", fingerprint)
    except BaseException:
        remove_own_folder(spark, staging)
        raise
    rename(spark, staging, final)
    return True


def _fingerprint(job: str, run_id: str | None, **args: object) -> str | None:
    """What a restart must have in common with the run it continues; None without a run id."""
    if run_id is None:
        return None
    args["run_id"] = run_id
    return json.dumps({"job": job, **{k: str(v) for k, v in args.items()}}, sort_keys=True)


def _publish_quarantine(spark: SparkSession, rejected: DataFrame, path: str | None, fingerprint: str | None) -> None:
    if path is None:
        return
    publish_once(spark, path, fingerprint, lambda staging: rejected.write.parquet(staging))


def total_cases_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    *,
    include_aggregates: bool = False,
    quarantine: str | None = None,
    year: int = 2019,
    labels: tuple[str, ...] = AGGREGATE_LABELS,
    run_id: str | None = None,
    after_step: Callable[[str], None] | None = None,
) -> bool:
    """Total new cases per location, written as sorted ``location<TAB>total`` lines.

    Lines validly dated in ``year`` are dropped (unreadable dates stay), and
    without ``include_aggregates`` so are lines whose location carries an
    aggregate label. Lines with no location or a malformed new_cases are
    skipped and, when ``quarantine`` is given, written there with a reason.
    An existing output is refused. A job that may be stopped and started again
    gets a ``run_id`` of its own: a restart with the same id and arguments
    finishes what is missing and returns False if the output was complete.
    ``after_step`` is called
    with ``validate``, ``quarantine`` and ``result`` as each step completes.
    """
    step = after_step or (lambda name: None)
    step("validate")
    checks = [(F.col("location").isNull(), "missing_location"), (F.col("cases").isNull(), "bad_new_cases")]

    def kept(some_lines: DataFrame) -> DataFrame:
        rows = report_rows(some_lines).where(~in_year("date_text", year))
        return rows if include_aggregates else rows.where(~has_label("location", labels))

    good, _ = split_malformed(kept(lines), checks)
    _, rejected = split_malformed(kept(_suspect_lines(lines, 2)), checks)
    fp = _fingerprint("total_cases", run_id, include_aggregates=include_aggregates, year=year, labels=labels)
    _publish_quarantine(spark, _quarantine_columns(rejected), quarantine, fp)
    step("quarantine")
    totals = good.groupBy("location").agg(exact_sum("cases").alias("total_cases"))
    published = publish_once(
        spark, output, fp, lambda staging: write_sorted_tsv(totals, staging, "location", "total_cases")
    )
    step("result")
    return published


def _deaths_rows(lines: DataFrame, start: object, end: object) -> DataFrame:
    s, e = validate_date_range(start, end)
    return report_rows(lines).where(F.col("report_date").between(F.lit(s), F.lit(e)))


def deaths_in_range_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    start: object = DEFAULT_START,
    end: object = DEFAULT_END,
    *,
    quarantine: str | None = None,
    run_id: str | None = None,
) -> bool:
    """Total new deaths per location in ``[start, end]``, malformed lines skipped.

    The range is validated before anything is read. Only lines in range are
    checked; a line with no location or a malformed new_deaths is skipped
    and quarantined. Writes sorted ``location<TAB>total_deaths`` lines.
    """
    validate_date_range(start, end)
    checks = [(F.col("location").isNull(), "missing_location"), (F.col("deaths").isNull(), "bad_new_deaths")]
    good, _ = split_malformed(_deaths_rows(lines, start, end), checks)
    _, rejected = split_malformed(_deaths_rows(_suspect_lines(lines, 3), start, end), checks)
    fp = _fingerprint("deaths_in_range", run_id, start=start, end=end)
    _publish_quarantine(spark, _quarantine_columns(rejected), quarantine, fp)
    totals = good.groupBy("location").agg(exact_sum("deaths").alias("total_deaths"))
    return publish_once(
        spark, output, fp, lambda staging: write_sorted_tsv(totals, staging, "location", "total_deaths")
    )


def deaths_in_range_failfast_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    start: object = DEFAULT_START,
    end: object = DEFAULT_END,
    *,
    run_id: str | None = None,
) -> bool:
    """Total new deaths per location in range, failing on a malformed line.

    Any in-range line with no location or a malformed new_deaths fails the
    job and no output is published; lines out of range are never checked.
    Writes ``(location,total_deaths)`` lines in any order.
    """
    validate_date_range(start, end)
    rows = _deaths_rows(lines, start, end).select(
        fail_on_null(F.col("location"), "malformed line in range: no location").alias("location"),
        fail_on_null(F.col("deaths"), "malformed line in range: bad new_deaths").alias("deaths"),
    )
    totals = rows.groupBy("location").agg(exact_sum("deaths").alias("total_deaths"))
    fp = _fingerprint("deaths_in_range_failfast", run_id, start=start, end=end)
    return publish_once(
        spark, output, fp, lambda staging: write_tuples(totals, staging, "location", "total_deaths")
    )


def _matched_case_sums(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Per location with a population: its summed cases and its count of malformed lines.

    Lines are summed first, so only one row per location meets the populations.
    Columns: location, cases (NULL without a valid line), malformed, population_value.
    """
    sums = (
        rows.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.sum("cases_number").alias("cases"), F.count_if(F.col("cases_number").isNull()).alias("malformed"))
    )
    return attach_population(sums, winners.select("location", "population_value"))


def _skipped_rate_lines(lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Matched lines without a readable number of cases or of inhabitants, with the reason.

    The first kind is looked for among suspect lines only. The second is every
    other line of the locations whose population is no number; where there is
    no such location, adaptive execution leaves that part out.
    """
    suspects = report_rows(_suspect_lines(lines, 2)).where(F.col("cases_number").isNull())
    bad_cases = suspects.join(winners, "location", "left_semi").withColumn("reason", F.lit("bad_new_cases"))
    unreadable = winners.where(F.col("population_value").isNull())
    valid = report_rows(lines).where(F.col("cases_number").isNotNull())
    bad_population = valid.join(unreadable, "location", "left_semi").withColumn("reason", F.lit("bad_population"))
    return bad_cases.unionByName(bad_population)


def cases_per_million_job(
    spark: SparkSession,
    lines: DataFrame,
    pop_lines: DataFrame,
    output: str,
    *,
    quarantine: str | None = None,
    run_id: str | None = None,
) -> bool:
    """Cases per million inhabitants per location, malformed lines skipped.

    Report lines belong to the winning population line of their location; lines
    without one drop unchecked. A matched line with a malformed new_cases or
    a non-numeric population is skipped and quarantined. Writes sorted
    ``location<TAB>cases_per_million`` lines.
    """
    winners = population_winners_from_lines(pop_lines)
    fp = _fingerprint("cases_per_million", run_id)
    _publish_quarantine(spark, _quarantine_columns(_skipped_rate_lines(lines, winners)), quarantine, fp)
    sums = _matched_case_sums(report_rows(lines), winners)
    rates = sums.where(F.col("cases").isNotNull() & F.col("population_value").isNotNull()).select(
        "location", rate_per("cases", "population_value").alias("cases_per_million")
    )
    return publish_once(
        spark, output, fp, lambda staging: write_sorted_tsv(rates, staging, "location", "cases_per_million")
    )


def cases_per_million_failfast_job(
    spark: SparkSession,
    lines: DataFrame,
    pop_lines: DataFrame,
    output: str,
    *,
    run_id: str | None = None,
) -> bool:
    """Cases per million per location, failing if any matched line is malformed.

    Unmatched lines are never checked. Writes ``(location,value)`` lines.
    """
    sums = _matched_case_sums(report_rows(lines), population_winners_from_lines(pop_lines))
    all_valid = F.when(F.col("malformed") == 0, F.col("cases"))
    rates = sums.select(
        "location",
        rate_per(
            fail_on_null(all_valid, "malformed matched line: bad new_cases"),
            fail_on_null(F.col("population_value"), "matched line with a non-numeric population"),
        ).alias("cases_per_million"),
    )
    fp = _fingerprint("cases_per_million_failfast", run_id)
    return publish_once(
        spark, output, fp, lambda staging: write_tuples(rates, staging, "location", "cases_per_million")
    )


def _skipped_for_columns(lines: DataFrame, winners: DataFrame, checks: dict) -> DataFrame:
    """Lines that :func:`location_report_job` skips, with the column that lacks them and the reason.

    Only suspect lines are parsed and only those without a readable number meet
    the populations, so the feed itself is not shuffled.
    """
    by_column = {"total_cases": checks["total_cases"], "total_deaths": checks["deaths_in_range"]}
    counts = _skips(report_rows(_suspect_lines(lines, 2, 3)), "column", by_column)
    rates = _skipped_rate_lines(lines, winners).withColumn("column", F.lit("cases_per_million"))
    kept = ["column", "source_file", "line_no", *_SKIPPED_TEXTS]
    return counts.select(kept).unionByName(rates.select(kept))


def location_report_job(
    spark: SparkSession,
    reports_path: str,
    populations_path: str,
    output: str,
    start: object = DEFAULT_START,
    end: object = DEFAULT_END,
    *,
    quarantine: str | None = None,
) -> None:
    """One Parquet table that answers the three questions per location.

    Reads report and population text files (each a file, a folder or a glob)
    and writes location, total_cases, total_deaths (within ``[start, end]``)
    and cases_per_million, by the rules of the three single jobs. A column is
    NULL where its job has no row for the location. A line malformed for one
    column still counts for the others; with ``quarantine``, skipped lines are
    written there with the column and a reason. The range is checked and
    existing output paths are refused before anything is read.
    """
    checks = _counting_checks(start, end)
    for path in (output, quarantine):
        if path is not None and path_exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")
    lines = read_text_lines(spark, reports_path, line_numbers=quarantine is not None)
    winners = population_winners_from_lines(
        read_text_lines(spark, populations_path).select(F.struct("source_file", "line_no").alias("seq"), "line")
    )
    if quarantine is not None:
        skips = _skipped_for_columns(lines, winners, checks)
        publish_once(spark, quarantine, None, lambda staging: skips.write.parquet(staging))
    rows = report_rows(lines)
    counted, in_range = (taken for taken, _ in checks.values())
    sums = (
        rows.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            exact_sum(F.when(counted, F.col("cases"))).alias("total_cases"),
            exact_sum(F.when(in_range, F.col("deaths"))).alias("total_deaths"),
            F.sum("cases_number").alias("_cases"),
        )
    )
    usable = winners.where(F.col("population_value").isNotNull()).select("location", "population_value")
    report = sums.join(usable, "location", "left")
    has_rate = F.col("_cases").isNotNull() & F.col("population_value").isNotNull()
    report = report.where(F.col("total_cases").isNotNull() | F.col("total_deaths").isNotNull() | has_rate).select(
        "location", "total_cases", "total_deaths", rate_per("_cases", "population_value").alias("cases_per_million")
    )
    publish_once(spark, output, None, lambda staging: report.write.parquet(staging))


def read_tsv_result(spark: SparkSession, path: str, value: str, value_type: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back as (location, value) columns."""
    lines = spark.read.text(path)
    m = r"(?s)^(.*)\t([^\t]*)\z"
    raw = F.regexp_extract("value", m, 2)
    return lines.select(
        F.regexp_extract("value", m, 1).alias("location"),
        F.when(raw != F.lit(""), raw).try_cast(value_type).alias(value),
    )


def read_tuple_result(spark: SparkSession, path: str, value: str, value_type: str) -> DataFrame:
    """Read ``(key,value)`` lines back as (location, value) columns."""
    lines = spark.read.text(path)
    m = r"(?s)^\((.*),([^,]*)\)\z"
    raw = F.regexp_extract("value", m, 2)
    return lines.select(
        F.regexp_extract("value", m, 1).alias("location"),
        F.when(raw != F.lit(""), raw).try_cast(value_type).alias(value),
    )


def total_cases_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`total_cases_job` on ``report_lines`` and read the result back."""
    out = work_dir(spark, "total_cases")
    total_cases_job(spark, report_lines(spark, tables_dir), out, quarantine=out + "-quarantine")
    return read_tsv_result(spark, out, "total_cases", "bigint")


def total_cases_with_aggregates_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`total_cases_job` keeping aggregate labels, read back."""
    out = work_dir(spark, "total_cases_with_aggregates")
    total_cases_job(
        spark, report_lines(spark, tables_dir), out, include_aggregates=True,
        quarantine=out + "-quarantine",
    )
    return read_tsv_result(spark, out, "total_cases", "bigint")


def deaths_in_range_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`deaths_in_range_job` with the default range, read back."""
    out = work_dir(spark, "deaths_in_range")
    deaths_in_range_job(spark, report_lines(spark, tables_dir), out, quarantine=out + "-quarantine")
    return read_tsv_result(spark, out, "total_deaths", "bigint")


def deaths_in_range_failfast_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`deaths_in_range_failfast_job`; fails on a malformed line."""
    out = work_dir(spark, "deaths_in_range_failfast")
    deaths_in_range_failfast_job(spark, report_lines(spark, tables_dir), out)
    return read_tuple_result(spark, out, "total_deaths", "bigint")


def cases_per_million_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`cases_per_million_job` on the text feeds, read back."""
    out = work_dir(spark, "cases_per_million")
    cases_per_million_job(
        spark, report_lines(spark, tables_dir), population_lines(spark, tables_dir), out,
        quarantine=out + "-quarantine",
    )
    return read_tsv_result(spark, out, "cases_per_million", "double")


def cases_per_million_failfast_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`cases_per_million_failfast_job`; fails on a malformed line."""
    out = work_dir(spark, "cases_per_million_failfast")
    cases_per_million_failfast_job(
        spark, report_lines(spark, tables_dir), population_lines(spark, tables_dir), out
    )
    return read_tuple_result(spark, out, "cases_per_million", "double")


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a job between two of its steps."""


def stop_after(step: str) -> Callable[[str], None]:
    """A step hook that stops the job right after ``step`` completes."""

    def hook(done: str) -> None:
        if done == step:
            raise StopRequested(f"stopped after step {step!r}")

    return hook


def total_cases_restart_after_stop_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop :func:`total_cases_job` at each step, restart it, read the result.

    The run is stopped after validation, after the quarantine step and after
    the result step, then started once more; the output folder must hold
    exactly the rows of one uninterrupted run.
    """
    out = work_dir(spark, "total_cases_restartable")
    lines = report_lines(spark, tables_dir)
    for hook in (stop_after("validate"), stop_after("quarantine"), stop_after("result"), None):
        try:
            total_cases_job(
                spark, lines, out, quarantine=out + "-quarantine", run_id="restarted", after_step=hook
            )
        except StopRequested:
            continue
    return read_tsv_result(spark, out, "total_cases", "bigint")


def write_tsv_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write total_cases as one sorted TSV file; read back numbered lines.

    Columns: position (1 = first line of the file), line.
    """
    from epicount.plans.totals import total_cases
    from epicount.sources import daily_reports

    out = work_dir(spark, "total_cases_tsv")
    write_sorted_tsv(total_cases(daily_reports(spark, tables_dir)), out, "location", "total_cases")
    return _numbered_lines(spark, out)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a single-file text output with their 1-based position in it.

    Splits of the file are read in byte order and ``monotonically_increasing_id``
    grows along it, so numbering by that id gives the file order.
    """
    files = spark.read.text(path).inputFiles()
    if len(files) != 1:
        raise ValueError(f"expected one result file in {path}, found {len(files)}")
    lines = spark.read.text(files[0]).select(
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")
    )
    return number_rows(lines, "_id").select("position", "line")


def write_tuple_results_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write deaths_in_range as ``(location,value)`` lines; read every line back."""
    from epicount.plans.totals import deaths_in_range
    from epicount.sources import daily_reports

    out = work_dir(spark, "deaths_in_range_tuples")
    write_tuples(deaths_in_range(daily_reports(spark, tables_dir)), out, "location", "total_deaths")
    return spark.read.text(out).select(F.col("value").alias("line"))


_NOT_2019 = "coalesce(year(report_date) <> 2019, true)"

TOTAL_CASES_JOB_SQL = f"""
SELECT location, CAST(SUM(cases) AS BIGINT) AS total_cases FROM ({sql_report_line_rows()})
WHERE {_NOT_2019} AND NOT {sql_has_label()} AND location IS NOT NULL AND cases IS NOT NULL
GROUP BY location"""

TOTAL_CASES_WITH_AGGREGATES_JOB_SQL = f"""
SELECT location, CAST(SUM(cases) AS BIGINT) AS total_cases FROM ({sql_report_line_rows()})
WHERE {_NOT_2019} AND location IS NOT NULL AND cases IS NOT NULL
GROUP BY location"""

DEATHS_IN_RANGE_JOB_SQL = f"""
SELECT location, CAST(SUM(deaths) AS BIGINT) AS total_deaths FROM ({sql_report_line_rows()})
WHERE report_date BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
  AND location IS NOT NULL AND deaths IS NOT NULL
GROUP BY location"""

CASES_PER_MILLION_JOB_SQL = f"""
SELECT r.location, SUM(r.cases_number / NULLIF(w.population_value, 0) * 1000000) AS cases_per_million
FROM ({sql_report_line_rows()}) r JOIN ({sql_population_line_winners()}) w ON r.location = w.location
WHERE r.cases_number IS NOT NULL AND w.population_value IS NOT NULL
GROUP BY r.location"""

WRITE_TSV_RESULTS_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(location)) AS position,
       location || chr(9) || CAST(total_cases AS VARCHAR) AS line
FROM ({TOTAL_CASES_SQL})"""

WRITE_TUPLE_RESULTS_SQL = f"""
SELECT '(' || location || ',' || CAST(total_deaths AS VARCHAR) || ')' AS line
FROM ({DEATHS_IN_RANGE_SQL})"""

_RAW_LINE_FIELDS = """
    SELECT source_file, line_no, {d} AS date_text, {l} AS location, {c} AS new_cases_text, {n} AS new_deaths_text
    FROM ({split})"""

QUARANTINE_REPORT_LINES_SQL = f"""
WITH raw AS ({_RAW_LINE_FIELDS.format(
    d=sql_unquote('fs[1]'), l=sql_unquote('fs[2]'), c=sql_unquote('fs[3]'), n=sql_unquote('fs[4]'),
    split=sql_split_lines('report_lines', 'source_file, line_no'))}),
typed AS (
  SELECT *, {sql_date('date_text')} AS d, {sql_count_cr('new_cases_text')} AS c,
         {sql_count_cr('new_deaths_text')} AS k
  FROM raw WHERE location IS DISTINCT FROM 'location')
SELECT 'total_cases' AS job, source_file, line_no, date_text, location, new_cases_text, new_deaths_text,
       CASE WHEN location IS NULL THEN 'missing_location' ELSE 'bad_new_cases' END AS reason
FROM typed
WHERE coalesce(year(d) <> 2019, true) AND NOT {sql_has_label()} AND (location IS NULL OR c IS NULL)
UNION ALL
SELECT 'deaths_in_range', source_file, line_no, date_text, location, new_cases_text, new_deaths_text,
       CASE WHEN location IS NULL THEN 'missing_location' ELSE 'bad_new_deaths' END
FROM typed
WHERE d BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}' AND (location IS NULL OR k IS NULL)"""


# A file holds each of its lines once, also where the table has it twice.
LOCATION_REPORT_SQL = f"""
WITH report_lines AS (SELECT DISTINCT source_file, line_no, line FROM main.report_lines)
SELECT location, c.total_cases, d.total_deaths, m.cases_per_million
FROM ({TOTAL_CASES_JOB_SQL}) c FULL JOIN ({DEATHS_IN_RANGE_JOB_SQL}) d USING (location)
FULL JOIN ({CASES_PER_MILLION_JOB_SQL}) m USING (location)"""
