"""Typing of raw text fields, done on use.

Feeds land every field as text. A job types only the fields it needs, and a
field that does not parse is reported as NULL instead of failing the job, so
each query can decide to skip, quarantine or fail on it. All expressions are
Spark built-ins (regular expressions plus ``try_`` casts), which stay inside
whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The location value that marks a landed header line.
HEADER_LOCATION = "location"

# Location labels of aggregate rows that the feeds report as ordinary rows.
AGGREGATE_LABELS = ("World", "International")

# Exactly four digits, a dash, two digits, a dash, two digits; nothing else.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional sign and decimal digits.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """DATE of a ``yyyy-MM-dd`` text naming a real day, else NULL.

    ``2020-3-5``, ``05/03/2020``, ``2020-03-1x``, ``2020-02-30`` and
    ``2020-03-05 00:00:00`` all give NULL; nothing is trimmed.
    """
    c = _col(text)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def _trim_blanks(c: Column, extra: str = "") -> Column:
    return F.btrim(c, F.lit(" " + extra)) if extra else F.trim(c)


def count_value(text: str | Column, *, strip_cr: bool = False) -> Column:
    """BIGINT of an optionally signed run of digits, trimmed of blanks.

    NULL for an empty or NULL text, a fraction (``12.0``), junk (``n/a``) or a
    value outside BIGINT. With ``strip_cr`` carriage returns are trimmed too,
    as raw text lines may still carry them.
    """
    t = _trim_blanks(_col(text), "\r" if strip_cr else "")
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast("bigint"))


def number_value(text: str | Column, *, strip_cr: bool = False) -> Column:
    """DOUBLE of a finite decimal number, trimmed of blanks, else NULL.

    Accepts a sign, a fraction and an exponent (``12.5``, `` 12``, ``-1e3``);
    rejects junk, empty text and values too large to be finite.
    """
    t = _trim_blanks(_col(text), "\r" if strip_cr else "")
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def in_year(text: str | Column, year: int) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` day in ``year``, else False.

    Only texts starting with the year are parsed, so rows of other years
    cost a prefix test.
    """
    c = _col(text)
    prefix = F.lit(f"{year:04d}-")
    return F.coalesce(c.startswith(prefix) & strict_date(c).isNotNull(), F.lit(False))


def is_header(location: str | Column = "location") -> Column:
    """True for a landed header row: location is exactly ``location``.

    NULL-safe: a NULL location is not a header. Matching is case-sensitive
    and untrimmed, so ``Relocation Bay`` or `` location`` are data.
    """
    return _col(location).eqNullSafe(F.lit(HEADER_LOCATION))


def has_label(location: str | Column = "location", labels: Iterable[str] = AGGREGATE_LABELS) -> Column:
    """True when location contains any label as a case-sensitive substring.

    A NULL location carries no label (False, never NULL).
    """
    c = _col(location)
    cond = F.lit(False)
    for label in labels:
        cond = cond | c.contains(label)
    return F.coalesce(cond, F.lit(False))


def unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date.

    Uses epoch seconds, so the answer does not depend on the session time zone.
    """
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(unix_day(ts))
