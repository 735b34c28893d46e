"""Web archives without repeated payloads.

Headers are grouped by payload digest, each repeated payload is kept with one response, and
the other records become revisits that refer to it. Archives are written with fresh headers
as uncompressed WARC 1.1 files; the blank lines that end a record are the writer's line
separator. Reading goes by each record's stated length, so payloads may hold anything.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.session import fresh_output
from zonalytics.sources.tables import read_table

FILE_BYTES = 16 << 20
MIN_PAYLOAD = 0
ID = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text: four groups of 40 bits, each eight base32 digits."""
    code = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(code, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """Adds payload, digest and ``refers_to``: the page that holds an equal payload's response.

    Of pages with equal payloads, the one with the largest id is the response. Payloads of
    fewer than ``min_payload`` bytes all stay responses, as do repeated rows of the largest id
    and pages without an id whose payload no other page has.
    """
    headed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload")
    ).withColumns({"digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload")})
    repeated = headed.where(F.col("size") >= min_payload).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1 and response is not null")
    revisit = F.when(F.col("page_id").eqNullSafe(F.col("response")), None).otherwise(F.col("response"))
    return headed.join(repeated.drop("n"), "digest", "left").withColumn("refers_to", revisit).drop("response")


def write_archives(resolved: DataFrame, path: str) -> str:
    """Write a response or revisit record for each row of ``resolve_revisits`` into a new folder.

    Control characters and spaces of a url are percent-encoded, since they would end its header.
    """
    size = resolved.select(F.sum(F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0) + 600), F.count("*")).first()
    url = F.col("url")
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))

    def id_of(name: str) -> Column:
        return F.concat(F.lit(f"<{ID}"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))

    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), id_of("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), id_of("refers_to"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("size"))),
    )
    record = F.concat(header, F.lit("\r\n\r\n"), http, F.when(is_revisit, "").otherwise(F.col("payload")))
    most = max(1, int(FILE_BYTES * (size[1] or 1) // (size[0] or 1)))
    resolved.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", most).text(path)
    return path


def _headers(data: memoryview, at: int) -> tuple[dict[str, str], int]:
    """Header fields from ``at`` to the next blank line, and where their block begins."""
    end = at
    while bytes(data[end : end + 4]) != b"\r\n\r\n":
        end += 1
    lines = bytes(data[at:end]).decode().split("\r\n")
    return dict(x.split(": ", 1) for x in lines[1:]), end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: ids, url, and size, digest and kind of its payload.

    A response's digest is taken from the bytes read and compared with its header.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x for batch in batches for x in batch.column(0)):
            data, at, rows = memoryview(content.as_buffer()), 0, []
            while at < len(data):
                head, at = _headers(data, at)
                http, body = _headers(data, at)
                end = at + int(head["Content-Length"])
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(data[body:end]).digest()).decode() != digest:
                    raise ValueError(f"the payload of {head['WARC-Record-ID']} differs from its digest")
                ids = [head.get(k, "")[1 + len(ID) : -1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                page_id, refers_to = (int(x) if x else None for x in ids)
                rows.append((page_id, head.get("WARC-Target-URI"), int(http["Content-Length"]), digest, head["WARC-Type"], refers_to))
                at = end + 4
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [x.split()[0] for x in RECORDS.split(", ")])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into deduplicated archives and read their records back."""
    path = write_archives(resolve_revisits(read_table(spark, root, "pages")), fresh_output(spark, "archives"))
    return read_archives(spark, path)
