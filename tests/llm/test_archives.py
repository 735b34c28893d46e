"""Archives: exact round trip, and one response for each repeated payload."""

import base64
import hashlib
from collections import defaultdict

from zonalytics.llm.archives import read_archives, resolve_revisits, write_archives

# Made up for the test: repeats, payloads that look like records, odd urls, nulls.
PAGES = [
    (1, "http://a/x y\r\nWARC-Type: revisit", "same"),
    (2, None, "same"),
    (7, "http://b", "same"),
    (3, "http://c", None),
    (4, "http://d", ""),
    (5, "http://e", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
    (6, "http://f", "été 数据\n" * 30_000),
    (None, "http://g", "same"),
    (None, "http://h", "alone"),
]


def expected(pages, least):
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[html or ""].append(page_id)
    for page_id, _, html in pages:
        data = (html or "").encode()
        best = max((x for x in groups[html or ""] if x is not None), default=None)
        refers = best if len(data) >= least and page_id != best else None
        yield page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if refers is not None else "response", refers


def rows(df):
    return sorted((tuple(r) for r in df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    for least in (0, 5):
        path = write_archives(resolve_revisits(pages, least), str(tmp_path / str(least)))
        assert rows(read_archives(spark, path)) == sorted(expected(PAGES, least), key=str)
    raw = b"".join(f.read_bytes() for f in (tmp_path / "0").glob("part-*"))
    assert raw.count(b"WARC-Type: revisit\r\n") == 4 and raw.endswith(b"\r\n\r\n")


def test_whole_table_and_empty_table(spark, data_dir, tmp_path):
    pages = spark.read.parquet(str(data_dir / "odd" / "pages.parquet"))
    path = write_archives(resolve_revisits(pages), str(tmp_path / "all"))
    assert rows(read_archives(spark, path)) == sorted(expected([tuple(r) for r in pages.select("page_id", "url", "html").collect()], 0), key=str)
    assert read_archives(spark, write_archives(resolve_revisits(pages.limit(0)), str(tmp_path / "none"))).count() == 0
