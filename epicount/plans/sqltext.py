"""SQL text (DuckDB dialect) for the typing rules, used by the *_SQL constants.

These are the same rules as ``epicount.functions``, written as SQL so that a
second engine can state each query's answer independently.
"""

from __future__ import annotations


def sql_date(c: str) -> str:
    """DATE of an exact ``yyyy-MM-dd`` real day, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_count(c: str) -> str:
    """BIGINT of a trimmed, optionally signed run of digits, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({c}) AS BIGINT) END)"
    )


def sql_number(c: str) -> str:
    """DOUBLE of a trimmed finite decimal number, else NULL."""
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '{pattern}') "
        f"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


# Keeps every row but landed headers (NULL locations stay).
NOT_HEADER = "(location IS DISTINCT FROM 'location')"


def sql_has_label(c: str = "location") -> str:
    """True when the text contains World or International."""
    return f"coalesce(contains({c}, 'World') OR contains({c}, 'International'), false)"


def sql_winners() -> str:
    """Per location, the highest-seq populations row with a non-blank value."""
    return f"""
    SELECT location, seq, population, {sql_number('population')} AS population_value
    FROM (
      SELECT *, row_number() OVER (PARTITION BY location ORDER BY seq DESC) AS rn
      FROM populations
      WHERE population IS NOT NULL AND trim(population) <> ''
    ) WHERE rn = 1"""


def sql_unquote(c: str) -> str:
    """A quoted field without its quotes (``""`` read as one quote)."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\"(?:[^\"]|\"\")*\"') "
        f"THEN replace(substr({c}, 2, length({c}) - 2), '\"\"', '\"') ELSE {c} END)"
    )


def sql_split_lines(table: str, keep: str) -> str:
    """Non-blank lines of ``table`` with their raw fields as list ``fs`` (1-based).

    A final carriage return is removed first; quote-free lines split on every
    comma, others by the quote-aware pattern.
    """
    return f"""
    SELECT {keep}, CASE WHEN contains(t, '"')
                       THEN regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1)
                       ELSE string_split(t, ',') END AS fs
    FROM (SELECT {keep}, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                              ELSE line END AS t
          FROM {table})
    WHERE NOT regexp_full_match(t, '\\s*')"""


def sql_count_cr(c: str) -> str:
    """Like :func:`sql_count`, trimming carriage returns as well as blanks."""
    t = f"trim({c}, ' ' || chr(13))"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def sql_number_cr(c: str) -> str:
    """Like :func:`sql_number`, trimming carriage returns as well as blanks."""
    t = f"trim({c}, ' ' || chr(13))"
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def sql_report_line_rows() -> str:
    """Non-blank, non-header report lines as typed rows."""
    return f"""
    SELECT source_file, line_no, {sql_date('d_text')} AS report_date, location,
           {sql_count_cr('nc')} AS cases, {sql_count_cr('nd')} AS deaths, {sql_number_cr('nc')} AS cases_number
    FROM (SELECT source_file, line_no, {sql_unquote('fs[1]')} AS d_text, {sql_unquote('fs[2]')} AS location,
                 {sql_unquote('fs[3]')} AS nc, {sql_unquote('fs[4]')} AS nd
          FROM ({sql_split_lines('report_lines', 'source_file, line_no')}))
    WHERE location IS DISTINCT FROM 'location'"""


def sql_population_line_winners() -> str:
    """Per location, the highest-seq usable population line, as a number."""
    return f"""
    SELECT location, {sql_number_cr('population')} AS population_value FROM (
      SELECT location, population, row_number() OVER (PARTITION BY location ORDER BY seq DESC) AS rn
      FROM (SELECT seq, len(fs) AS n, {sql_unquote('fs[2]')} AS location, {sql_unquote('fs[5]')} AS population
            FROM ({sql_split_lines('population_lines', 'seq')}))
      WHERE n >= 5 AND trim(population) <> '' AND location IS DISTINCT FROM 'location')
    WHERE rn = 1"""
