"""Web archive records in a content-addressed store.

An archive is two Parquet tables.  ``payloads`` holds every distinct payload
once, under its SHA-256; ``headers`` holds the exact header block of every
record and the key of its payload.  The first record of a payload is a
``response``, later ones are ``revisit`` records that refer to it.  A join puts
the original records together again, and each payload is hashed anew when read.

Payloads are grouped by their bytes as well as by their digest, and copies meet
before the shuffle, so one payload on a third of all pages is no hot spot.

Defined results: a NULL payload counts as empty.  A page id that repeats with
the same payload repeats one record, so its rows share one type.  A NULL id
comes after all others.  An empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import new_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, from groups of five hexadecimal digits (four letters)."""
    letters = []
    for i in range(8):
        group = F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 10).cast("int")
        letters += [
            F.substring(F.lit(BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1))
            for shift in (15, 10, 5, 0)
        ]
    return F.concat(*letters)


def _field(name: str, value: Column) -> Column:
    """One header line; NULL if the value is.  Line breaks cannot leave the line."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(CRLF))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``.

    Payloads shorter than ``revisit_from`` bytes are always responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.sha2("payload", 256))
    (
        keyed.groupBy("key", "payload")
        .agg(F.min("page_id").alias("first_page"))
        .withColumn("digest", base32_sha1(F.col("payload")))
        .withColumn("bytes", F.octet_length("payload"))
        .write.parquet(f"{path}/payloads")
    )
    known = pages.sparkSession.read.parquet(f"{path}/payloads").select("key", "first_page", "digest", "bytes")
    again = (F.col("bytes") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        F.concat_ws(
            "",
            _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
            _field("WARC-Record-ID", _record_id(F.col("page_id"))),
            _field("WARC-Date", F.lit(captured)),
            _field("WARC-Target-URI", F.col("url")),
            _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            _field("WARC-Refers-To", F.when(again, _record_id(F.col("first_page")))),
            _field("WARC-Profile", F.when(again, SAME_PAYLOAD)),
            _field("Content-Type", F.lit("text/html")),
            _field("Content-Length", F.when(again, 0).otherwise(F.col("bytes"))),
        ),
        F.lit(CRLF),
    )
    keyed.join(known, "key").select("page_id", "key", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Original records: page_id, header, payload, payload_bytes, payload_digest (hashed anew)."""
    payload = F.col("payload")
    intact = F.when(F.sha2("payload", 256) == F.col("key"), payload).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "key")).cast("binary")
    )
    payloads = (
        spark.read.parquet(f"{path}/payloads")
        .select("key", intact.alias("payload"))
        .select(
            "key",
            "payload",
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(payload).alias("payload_digest"),
        )
    )
    return spark.read.parquet(f"{path}/headers").join(payloads, "key").drop("key")


def header_field(name: str) -> Column:
    """The value of a field of column ``header``; NULL if the record has none."""
    found = F.regexp_extract("header", rf"(?:^|\n){name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def export_warc(spark: SparkSession, archive: str, path: str) -> None:
    """Write an archive as WARC files below ``path``: header block, payload of responses, two line breaks."""
    block = F.when(header_field("WARC-Type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records = read_archive(spark, archive).select(F.concat("header", block))
    records.write.option("lineSep", CRLF * 2).text(path)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then describe the records that the archive gives back.

    One row per page: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = new_path(spark, "archive")
    write_archive(pages, path)
    referred = F.regexp_extract(header_field("WARC-Refers-To"), "^<urn:page:(.*)>$", 1)
    return read_archive(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        referred.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
