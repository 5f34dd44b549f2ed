"""Splitting comma-separated text lines into positional fields.

Feeds are plain lines with a fixed positional layout:
``date,location,new_cases,new_deaths,...`` for reports and
``code,location,region,year,population`` for populations. Fields are split on
commas; a field that starts with a double quote runs to its closing quote,
with ``""`` standing for one quote, and loses the quotes. Unquoted fields keep
their bytes untrimmed. A field the line lacks is NULL, while an empty field
that is present is the empty string.

The split is one JVM regular expression per line (``regexp_extract_all``),
so it runs inside the scan stage on every executor and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicount.workspace import work_dir

# One field per match, with the comma in front of it (the line gets one for its
# first field): either a quoted field followed by a comma or the end of the
# line, or a run of non-comma characters. The possessive repeats never go back,
# so the length of a quoted field is not limited by the stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# A whole field written in quotes.
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def read_text_lines(spark: SparkSession, path: str, line_numbers: bool = True) -> DataFrame:
    """Read a file, folder or glob of text files as ``source_file, line_no, line``.

    ``source_file`` is the file's full path. A line ends at a newline, a
    carriage return or both together; a byte-order mark at the start of a file
    is not part of its first line. A path that matches nothing is an error.

    ``line_no`` counts each file's lines from 1, however Spark splits the
    file. The files are read once, into a table in the work folder that keeps
    every line with its split and its place there. A second, small table holds
    the number of lines before each split. Spark knows both tables' sizes, so
    it broadcasts the small one, and no line is shuffled. Where numbers are not
    needed, ``line_numbers=False`` reads the files directly.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    if not line_numbers:
        return lines.select("source_file", "line")
    lines = _stored(lines, work_dir(spark, "text_lines"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Ids grow by one from line to line within a split.
    splits = (
        lines.groupBy("source_file", "_block")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    splits = _stored(splits, work_dir(spark, "text_splits"))
    return lines.join(splits, ["source_file", "_block"]).select(
        "source_file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _strip_final_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def non_blank_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop lines that are empty or only white space, after a final CR goes."""
    return df.where(~_strip_final_cr(F.col(line)).rlike(r"^\s*\z"))


def split_csv_line(line: str | Column) -> Column:
    """ARRAY<STRING> of the raw (still quoted) fields of a line.

    A line without a double quote is split on every comma by ``split``
    (no regular expression engine for a one-character separator); only a
    line holding a quote goes through the quote-aware pattern. Both give the
    same fields on a line without quotes.
    """
    c = _strip_final_cr(F.col(line) if isinstance(line, str) else line)
    return F.when(c.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)).otherwise(
        F.split(c, ",", -1)
    )


def unquote(field: Column) -> Column:
    """Remove the quotes of a quoted field; other fields are unchanged."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)
    quoted = field.startswith('"') & field.rlike(QUOTED_PATTERN)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field(fields: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, unquoted; NULL if absent."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return unquote(F.get(arr, index))


def _fields_once(df: DataFrame, keep: list[str], named_fields: list[Column]) -> DataFrame:
    """Project the named fields of ``_fields`` through a one-row generator.

    Filters on the fields (header, date, label and count checks) would be
    pushed below a plain projection and each would re-split the line;
    Catalyst does not push them through a generator, so every line is split
    once and the filters read the finished columns.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*named_fields))))


def report_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Report lines as positional text fields; blank lines dropped.

    Keeps every other input column and adds date_text, location,
    new_cases_text, new_deaths_text and total_cases_text. Headers stay: a
    header is recognised later by its location field.
    """
    split = non_blank_lines(lines, line).withColumn("_fields", split_csv_line(line))
    return _fields_once(
        split,
        [c for c in lines.columns if c != line],
        [
            field("_fields", 0).alias("date_text"),
            field("_fields", 1).alias("location"),
            field("_fields", 2).alias("new_cases_text"),
            field("_fields", 3).alias("new_deaths_text"),
            field("_fields", 4).alias("total_cases_text"),
        ],
    )


def population_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Population lines as seq-ordered text fields; blank lines dropped.

    Adds location (field 1), population (field 4) and n_fields; other input
    columns (``seq``) are kept.
    """
    split = non_blank_lines(lines, line).withColumn("_fields", split_csv_line(line))
    return _fields_once(
        split,
        [c for c in lines.columns if c != line],
        [
            field("_fields", 1).alias("location"),
            field("_fields", 4).alias("population"),
            F.size("_fields").alias("n_fields"),
        ],
    )
