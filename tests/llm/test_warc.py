"""Archives written and read back, and records laid out as other tools write them."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from zoneflow.llm import warc

LONG = "é" * 600
TRICKY = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.WARC/1.0\r\n\r\n" * 3
# Made-up pages: equal payloads, nulls, a repeated page_id, a URL with a line break, text that looks like records.
PAGES = [
    ("a", 1, "https://a.example/x?y=1#z", LONG),
    ("b", 9, "https://b.example", LONG),
    ("c", 9, "https://b.example", LONG),
    ("d", None, None, LONG),
    ("e", 4, "https://c.example/\r\nWARC/1.1 injected: yes", None),
    ("f", 5, "no scheme", ""),
    ("g", 6, "https://d.example/", "short"),
    ("h", 7, "https://d.example/", "short"),
    ("i", 8, "https://e.example/", TRICKY),
    ("j", 3, "https://e.example/", "x" * 3_000_000),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    warc.write_archives(spark.createDataFrame(PAGES, "capture string, page_id long, url string, html string").repartition(3), folder)
    return folder


def test_pages_come_back_whole_with_their_request_and_metadata(spark, archives):
    found = warc.captures(warc.read_archives(spark, archives))
    page_id = warc.metadata_field(F.col("metadata.payload"), "page_id").cast("long").alias("page_id")
    rows = found.select("*", page_id).collect()
    assert len(rows) == len(PAGES)
    by_id = {r["record_id"]: r for r in rows}
    texts = sorted((r["page_id"] or 0, bytes((by_id.get(r["response"]["refers_to"]) or r)["response"]["payload"]).decode()) for r in rows)
    assert texts == sorted((page or 0, html or "") for _, page, _, html in PAGES)
    for row in rows:
        assert row["request"]["type"] == "request" and row["metadata"]["type"] == "metadata"
        whole = by_id.get(row["response"]["refers_to"], row)["response"]["payload"]
        assert row["response"]["payload_bytes"] == len(whole)
        assert row["response"]["digest"] == hashlib.sha1(whole).hexdigest()


def test_equal_long_payloads_are_stored_once(spark, archives):
    rows = warc.captures(warc.read_archives(spark, archives)).collect()
    again = [r for r in rows if r["response"]["type"] == "revisit"]
    assert len(again) == 3 and {r["response"]["payload_bytes"] for r in again} == {1200}
    kept = {warc_id["response"]["refers_to"] for warc_id in again}
    assert len(kept) == 1 and kept < {r["record_id"] for r in rows}
    fields = [bytes(r["metadata"]["payload"]).decode() for r in again]
    assert all("same-payload-as: 9\r\n" in f for f in fields)


def record(kind, name, block, *fields):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Length: {len(block)}"]
    return ("WARC/1.0\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools_with_links_from_either_side(spark, tmp_path):
    http = "Content-Type: application/http; msgtype=response"
    records = [
        record("warcinfo", "info", b"software: made up\r\n"),
        record("request", "q", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http"),
        record("response", "r", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00body", http, "WARC-Concurrent-To: <q>", "WARC-Payload-Digest: sha1:" + "A" * 32),
        record("metadata", "m2", b"fetchTimeMs: 2\r\n", "warc-concurrent-to:\r\n <r>"),
        record("metadata", "m1", b"fetchTimeMs: 1\r\n", "WARC-Concurrent-To: <r>"),
        record("metadata", "lost", b"", "WARC-Concurrent-To: <nowhere>"),
    ]
    # One gzip member per record, as crawlers write them.
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (row,) = warc.captures(warc.read_archives(spark, str(tmp_path))).collect()
    assert row["record_id"] == "<r>" and bytes(row["response"]["payload"]) == b"\xff\x00body"
    assert row["response"]["digest"] == "0" * 40
    assert bytes(row["request"]["payload"]) == b""
    assert bytes(row["metadata"]["payload"]) == b"fetchTimeMs: 1\r\n"


def test_a_cut_file_fails_the_read_and_an_empty_table_gives_no_captures(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record("resource", "r", b"x" * 50)[:-20]))
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archives(spark, str(tmp_path)).collect()
    none = spark.createDataFrame([], "capture string, page_id long, url string, html string")
    warc.write_archives(none, str(tmp_path / "none"))
    assert warc.captures(warc.read_archives(spark, str(tmp_path / "none"))).collect() == []
