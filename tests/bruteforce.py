"""Plain-Python statements of the text-feed rules, for checking the jobs.

Written line by line from the rules, without Spark, so they can be compared
with the distributed jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1


def split_fields(line: str) -> list[str]:
    """Fields of a comma-separated line; quoted fields lose their quotes."""
    if line.endswith("\r"):
        line = line[:-1]
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        end_raw = line.find(",", i)
        end_raw = n if end_raw < 0 else end_raw
        value, nxt = line[i:end_raw], end_raw
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                value, nxt = "".join(buf), j
        fields.append(value)
        if nxt >= n:
            return fields
        i = nxt + 1
        if i == n:
            fields.append("")
            return fields


def field(fields: list[str], i: int) -> str | None:
    return fields[i] if i < len(fields) else None


def is_blank(line: str) -> bool:
    if line.endswith("\r"):
        line = line[:-1]
    return line.strip(" \t\n\r\x0b\x0c") == ""


def real_date(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def count(text: str | None, strip: str = " \r") -> int | None:
    if text is None:
        return None
    t = text.strip(strip)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if BIGINT_MIN <= v <= BIGINT_MAX else None


def number(text: str | None, strip: str = " \r") -> float | None:
    if text is None:
        return None
    t = text.strip(strip)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if v not in (float("inf"), float("-inf")) else None


def report_records(lines):
    """(source_file, line_no, fields) of non-blank, non-header lines."""
    for source, line_no, line in lines:
        if is_blank(line):
            continue
        f = split_fields(line)
        if field(f, 1) == "location":
            continue
        yield source, line_no, f


def total_cases(lines, include_aggregates=False):
    out = defaultdict(int)
    seen = set()
    for _, _, f in report_records(lines):
        d = real_date(field(f, 0))
        loc = field(f, 1)
        if d is not None and d.year == 2019:
            continue
        if not include_aggregates and loc is not None and ("World" in loc or "International" in loc):
            continue
        c = count(field(f, 2))
        if loc is None or c is None:
            continue
        out[loc] += c
        seen.add(loc)
    return {k: out[k] for k in seen}


def deaths_in_range(lines, start=dt.date(2020, 3, 5), end=dt.date(2020, 4, 5)):
    out, seen = defaultdict(int), set()
    for _, _, f in report_records(lines):
        d = real_date(field(f, 0))
        if d is None or not (start <= d <= end):
            continue
        loc, v = field(f, 1), count(field(f, 3))
        if loc is None or v is None:
            continue
        out[loc] += v
        seen.add(loc)
    return {k: out[k] for k in seen}


def population_winners(pop_lines):
    best = {}
    for seq, line in pop_lines:
        if is_blank(line):
            continue
        f = split_fields(line)
        if len(f) < 5 or f[4].strip(" ") == "" or f[1] == "location":
            continue
        if f[1] not in best or seq > best[f[1]][0]:
            best[f[1]] = (seq, f[4])
    return {k: number(v[1]) for k, v in best.items()}


def cases_per_million(lines, pop_lines):
    winners = population_winners(pop_lines)
    sums, seen = {}, set()
    for _, _, f in report_records(lines):
        loc = field(f, 1)
        if loc not in winners:
            continue
        c, p = number(field(f, 2)), winners[loc]
        if c is None or p is None:
            continue
        seen.add(loc)
        rate = None if p == 0 else c / p * 1000000
        if rate is not None:
            sums[loc] = sums.get(loc, 0.0) + rate
    return {k: sums.get(k) for k in seen}


def landed(lines):
    """One typed record per distinct (file, line), with a clean/not-clean flag."""
    out = {}
    for source, line_no, f in report_records(lines):
        d, loc = real_date(field(f, 0)), field(f, 1)
        c, k = count(field(f, 2)), count(field(f, 3))
        clean = d is not None and loc is not None and loc.strip(" ") != "" and c is not None and k is not None
        out[(source, line_no)] = (d, loc, c, k, clean)
    return out
