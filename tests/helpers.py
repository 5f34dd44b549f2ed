"""Small helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

REPORT_TEXT_SCHEMA = (
    "source_file STRING, line_no BIGINT, loaded_at TIMESTAMP, report_date STRING, location STRING, "
    "new_cases STRING, new_deaths STRING, total_cases STRING, total_deaths STRING"
)


def lines_df(spark: SparkSession, lines: Iterable[str], source: str = "feed.csv") -> DataFrame:
    """A raw-line table: one row per given line, numbered from 1."""
    rows = [(source, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line STRING")


def reports_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A typed report table from (report_date, location, new_cases, new_deaths) tuples."""
    import datetime as dt

    stamp = dt.datetime(2020, 4, 10, 1, 0, 0)
    full = [
        ("feed.csv", i + 1, stamp, r[0], r[1], r[2], r[3], None, None) for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, REPORT_TEXT_SCHEMA)


def _canon_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        if v.is_integer() and abs(v) < 2**53:
            return ("num", int(v))
        return ("float", v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _canon_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and hasattr(v, "tolist") and not isinstance(v, str)):
        return ("list", tuple(v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if hasattr(v, "isoformat"):
        text = str(v)[:19]
        if text.endswith("00:00:00") or len(text) == 10:
            text = text[:10]
        return ("time", text)
    return ("text", str(v))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] in ("float", "num") and b[0] in ("float", "num"):
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Compare two result tables as bags of rows, doubles to 1e-9 relative."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def rows(df):
        out = [tuple(_canon_value(v) for v in r) for r in df.itertuples(index=False)]
        return sorted(out, key=lambda row: tuple((c[0], str(c[1:])) for c in row))

    for a, b in zip(rows(actual), rows(expected)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def population_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """A raw population-line table: (seq, line), seq in file order from 1."""
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "seq BIGINT, line STRING")


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    """``toPandas`` with timestamps as epoch microseconds (zone-free)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols).toPandas()


def duck_to_pandas(con, sql: str) -> pd.DataFrame:
    """DuckDB result with zone-aware timestamps as epoch microseconds."""
    out = con.execute(sql).df()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = (out[c] - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(microseconds=1)
    return out
