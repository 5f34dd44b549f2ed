"""Row filters on report rows and the rules a requested date range must meet."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicount.functions import AGGREGATE_LABELS, has_label, in_year, is_header, strict_date

# The window of report dates a date-range query may ask for, inclusive.
EARLIEST_DATE = dt.date(2019, 12, 31)
LATEST_DATE = dt.date(2020, 4, 8)
# The default range of the deaths-in-range family of queries.
DEFAULT_START = "2020-03-05"
DEFAULT_END = "2020-04-05"

_PARAM_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _parse_param(value: object, name: str) -> dt.date:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if not isinstance(value, str) or not _PARAM_DATE.fullmatch(value):
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} {value!r} is not a real day") from exc


def validate_date_range(
    start: object,
    end: object,
    earliest: dt.date = EARLIEST_DATE,
    latest: dt.date = LATEST_DATE,
) -> tuple[dt.date, dt.date]:
    """Check a requested range before any data is read.

    Both bounds must be ``yyyy-MM-dd`` real days with
    ``earliest <= start <= end <= latest``; equal bounds are allowed.
    Raises ``ValueError`` naming the first rule broken.
    """
    s = _parse_param(start, "start")
    e = _parse_param(end, "end")
    if s < earliest:
        raise ValueError(f"start {s} is before {earliest}")
    if e > latest:
        raise ValueError(f"end {e} is after {latest}")
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def range_rule_violation(
    start_text: str | Column,
    end_text: str | Column,
    earliest: dt.date = EARLIEST_DATE,
    latest: dt.date = LATEST_DATE,
) -> Column:
    """The first range rule a stored request breaks, or NULL if none.

    The same rules as :func:`validate_date_range`, as a column expression:
    ``bad_format``, ``start_too_early``, ``end_too_late``, ``start_after_end``.
    """
    s = strict_date(start_text)
    e = strict_date(end_text)
    return (
        F.when(s.isNull() | e.isNull(), F.lit("bad_format"))
        .when(s < F.lit(earliest), F.lit("start_too_early"))
        .when(e > F.lit(latest), F.lit("end_too_late"))
        .when(s > e, F.lit("start_after_end"))
    )


def drop_headers(df: DataFrame, location: str = "location") -> DataFrame:
    """Drop landed header rows (location exactly ``location``); NULLs stay."""
    return df.where(~is_header(location))


def exclude_year(df: DataFrame, year: int = 2019, date: str = "report_date") -> DataFrame:
    """Drop rows whose date is valid and falls in ``year``.

    Rows with an unreadable date stay, as does every other year.
    """
    return df.where(~in_year(date, year))


def exclude_aggregates(
    df: DataFrame, labels: Iterable[str] = AGGREGATE_LABELS, location: str = "location"
) -> DataFrame:
    """Drop rows whose location contains an aggregate label (case-sensitive)."""
    return df.where(~has_label(location, tuple(labels)))


def filter_date_range(
    df: DataFrame,
    start: object = DEFAULT_START,
    end: object = DEFAULT_END,
    date: str = "report_date",
    typed_date: str | None = None,
) -> DataFrame:
    """Keep rows whose valid date lies in ``[start, end]``; bad dates never pass.

    The bounds are validated first. The typed date is added as
    ``typed_date`` (or replaces ``date`` when not given). A plain string range
    on the raw column is added in front: every valid ``yyyy-MM-dd`` date in
    range also lies in that lexical range, so the extra predicate changes no
    result but reaches the Parquet scan as a pushed filter and lets row
    groups outside the range be skipped.
    """
    s, e = validate_date_range(start, end)
    raw = F.col(date)
    out = typed_date or date
    return (
        df.where(raw.between(F.lit(s.isoformat()), F.lit(e.isoformat())))
        .withColumn(out, strict_date(date))
        .where(F.col(out).between(F.lit(s), F.lit(e)))
    )
