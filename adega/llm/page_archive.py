"""A content-addressed archive of fetched pages as WARC records.

The archive has two tables.  ``payloads`` holds the bytes of each distinct payload once,
under its SHA-256 digest.  ``records`` holds the exact header of every record, and the
digest that leads to its payload.  A join of the two gives the original records back,
byte for byte.  Pages with equal payloads are one response and revisits of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers give it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), row.cast("string"), F.lit(">"))


def _lines(*lines: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value, F.lit(_END)) for name, value in lines])


def write_archive(pages: DataFrame, folder: str, captured: str, least_bytes: int = 0) -> None:
    """Archive ``pages (page_id, url, html)`` in ``folder``; ``captured`` is the time of all records, as WARC-Date.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest
    ``page_id`` is the response and the others revisit it; of rows that repeat that id, one is.
    A null ``html`` is an empty payload, a null ``url`` an empty address.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                         F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    (pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads"))

    rows = pages.select("page_id", "url", "digest", F.octet_length("payload").alias("length"), base32_sha1(F.col("payload")).alias("sha1"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    shared = (rows.where(F.col("length") >= least_bytes).groupBy("digest")
              .agg(F.max(F.struct(F.coalesce("page_id", F.lit(-1 << 63)).alias("order"), "page_id", "row")).alias("response")))
    rows = rows.join(shared, "digest", "left")
    is_revisit = F.coalesce(F.col("response.row") != F.col("row"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("length").cast("string"), F.lit(_END * 2))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _lines(("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
               ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("row"))),
               ("WARC-Date", F.lit(captured)),
               ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1")))),
        F.when(is_revisit, _lines(
            ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", _record_id(F.col("response.page_id"), F.col("response.row"))))).otherwise(""),
        _lines(("Content-Type", F.lit("application/http;msgtype=response")),
               ("Content-Length", (F.char_length("http") + F.when(is_revisit, 0).otherwise(F.col("length"))).cast("string"))),
        F.lit(_END), F.col("http"))
    rows.withColumn("http", http).select("page_id", header.alias("header"), "digest").write.parquet(f"{folder}/records")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest, payload`` of the archive; a payload that does not have its digest is an error."""
    stored = spark.read.parquet(f"{folder}/payloads")
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong).alias("payload"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record_type, payload_sha1, refers_to, digest`` of every record, from its header."""
    def field(pattern: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1)

    refers_to = field("WARC-Refers-To: <urn:page:(-?[0-9]*):[0-9]+>")
    return spark.read.parquet(f"{folder}/records").select(
        "page_id", field("WARC-Type: ([a-z]+)").alias("record_type"), field("WARC-Payload-Digest: sha1:([A-Z2-7]+)").alias("payload_sha1"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"), "digest")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record``: the bytes of each record as they stand in a WARC file."""
    records = spark.read.parquet(f"{folder}/records").join(read_payloads(spark, folder), "digest")
    body = F.when(F.col("header").contains(f"{_END}WARC-Type: response{_END}"), F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat(F.encode("header", "UTF-8"), body, F.lit((_END * 2).encode())).alias("record"))
