"""Archive web pages as WARC records whose payloads are stored once.

The archive is content-addressed and has two tables. ``records`` holds the
exact header of every WARC record; ``payloads`` holds each distinct payload
once, under its SHA-256. The first record (smallest page_id) with a payload is
a ``response``; others are ``revisit`` records that refer to it. Reading joins
the two and checks every payload against its address.

:func:`write_warc_files` turns records into ordinary WARC files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import stored
from epicount.sources.tables import read_table
from epicount.workspace import work_dir

LINE = "\r\n"
RECORD_END = LINE + LINE
HEXADECIMAL_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written.

    Five hexadecimal digits make four base-32 digits.
    """
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEXADECIMAL_32, BASE_32)


def record_id(page_id: Column) -> Column:
    """WARC-Record-ID of a page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def warc_date(time: Column) -> Column:
    """A timestamp as WARC dates are written, in UTC whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    clock = [F.pmod(F.floor(seconds / unit), F.lit(most)) for unit, most in ((3600, 24), (60, 60), (1, 60))]
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    return F.concat(day, F.format_string("T%02d:%02d:%02dZ", *clock))


def write_archive(
    spark: SparkSession, pages: DataFrame, path: str, least_bytes: int = 0, archived_at: datetime | None = None
) -> None:
    """Archive ``page_id``, ``url`` and ``html`` under the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Payloads shorter
    than ``least_bytes`` are never replaced by a revisit. Repeated rows of the
    page that comes first are all responses and share one stored payload. A
    page without page_id is a response only if all pages with its payload lack
    one. Line ends in an url are written as blanks.

    A record's date is the page's ``fetched_at``, if there is such a column and
    it holds a time, and else ``archived_at``, by default the present time.
    """
    date = F.lit((archived_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    if "fetched_at" in [c.lower() for c in pages.columns]:
        date = F.coalesce(warc_date(F.col("fetched_at").try_cast("timestamp")), date)
    body = F.coalesce("html", F.lit("")).cast("binary")
    hashed = stored(
        spark,
        pages.select(
            "page_id", F.translate(F.coalesce("url", F.lit("")), LINE, "  ").alias("url"),
            F.sha2(body, 256).alias("address"), base32_sha1(body).alias("digest"), F.octet_length(body).alias("bytes"),
            date.alias("date"),
        ),
        "digests",
    )
    first = hashed.groupBy("address").agg(F.min("page_id").alias("first_id"))
    again = (F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(again, record_id(F.col("first_id")))),
        ("WARC-Profile", F.when(again, PROFILE)),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(again, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    # concat is null, and so left out, where a record lacks the field.
    header = F.concat_ws(LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    hashed.join(first, "address").select("page_id", header.alias("header"), "address").write.parquet(f"{path}/records")
    holders = first.select(F.col("first_id").alias("page_id"), "address")
    named = holders.where("page_id is not null")
    payload = pages.select("page_id", body.alias("payload")).withColumn("address", F.sha2("payload", 256))
    # One page per payload, so that copies are dropped before anything moves
    # but the keys.
    kept = payload.join(named, ["page_id", "address"], "left_semi").dropDuplicates(["page_id", "address"])
    nameless = payload.where("page_id is null").join(holders.where("page_id is null").select("address"), "address", "left_semi")
    kept.select("address", "payload").union(
        nameless.dropDuplicates(["address"]).select("address", "payload")
    ).write.parquet(f"{path}/payloads")


def header_field(name: str) -> Column:
    """Value of a field of ``header``; null if the record lacks it."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(F.col("header").contains(f"{LINE}{name}: "), value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: page_id, header and full payload (BINARY), revisits included.

    Fails if a payload does not have the digest it is stored under.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    )
    return (
        spark.read.parquet(f"{path}/records")
        .join(payloads.select("address", sound.alias("payload")), "address")
        .select("page_id", "header", "payload")
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records of :func:`read_archive` as WARC files, one per partition."""
    revisit = header_field("WARC-Type") == "revisit"
    body = F.when(revisit, F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    records.select(F.concat("header", F.lit(RECORD_END), body)).write.option("lineSep", RECORD_END).text(path)


def archived_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = work_dir(spark, "archive")
    write_archive(spark, read_table(spark, tables_dir, "pages"), path)
    number = F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long")
    return read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        number.alias("refers_to"),
    )
