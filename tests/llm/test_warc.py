"""Archives written and read back, with pages and files made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from feedwork.llm import warc
from feedwork.sources.tables import read_table


def plain(pages):
    """page_id, length, digest, type and refers_to by the rules, one by one."""
    data = [(i, (html or "").encode()) for i, html in pages]
    last = {}
    for i, payload in data:
        if len(payload) >= 1000 and i is not None:
            last[payload] = max(i, last.get(payload, i))
    kept = lambda i, payload: last.get(payload, i)
    return [(i, len(p), hashlib.sha1(p).hexdigest(), "response" if kept(i, p) == i else "revisit", None if kept(i, p) == i else kept(i, p)) for i, p in data]


def test_round_trip(spark, scratch, monkeypatch):
    long = "<p>é</p>" * 200
    pages = [(1, long), (2, "x" * 999), (3, "x" * 999), (4, None), (5, ""), (7, long), (6, long), (8, "y" * 1000), (-5, "y" * 1000),
             (9, "WARC/1.1\r\n\r\n" * 200), (10, "z" * 3_000_000), (11, "z" * 3_000_000), (12, "HTTP/1.1 200 OK\r\n\r\n")]
    rows = [(i, None if i == 4 else f"https://example.org/{i}\r\nX: 1", html, "a", 5) for i, html in pages]
    os.makedirs(f"{scratch}/t")
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string, kept int").repartition(2).write.parquet(f"{scratch}/t/pages.parquet")
    monkeypatch.setattr(warc, "FILE_BYTES", 500)
    got = warc.archived_pages(spark, f"{scratch}/t")
    key = lambda r: r[0]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(pages), key=key)


def test_files_of_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = [tuple(r) for r in read_table(spark, folder, "pages").select("page_id", "html").collect()]
    key = lambda r: tuple((x is None, x or 0) for x in (r[0], r[1], r[2]))
    assert sorted(map(tuple, warc.archived_pages(spark, folder).collect()), key=key) == sorted(plain(pages), key=key)


def foreign_files(folder):
    """Archives as other tools write them, without lengths in gzip headers."""
    http = b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n"
    record = lambda kind, id, block, more=b"": (b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nWARC-Record-ID: " + id + b"\r\n" + more
                                                + b"Content-Length: " + str(len(block)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    is_http = b"content-type: application/http;msgtype=response\r\nWARC-Target-URI:\r\n https://example.org/a\r\n"
    parts = [record(b"warcinfo", b"<a>", b"software: b"), record(b"response", b"<b>", http + b"body\r\n\r\nWARC/1.0\r\n" * 9000, is_http),
             record(b"request", b"<c>", b"GET /"), record(b"resource", b"<d>", b"")]
    with open(f"{folder}/plain.warc", "wb") as file:
        file.write(b"".join(parts))
    with open(f"{folder}/packed.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, parts)))
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("not an archive")
    return len(b"body\r\n\r\nWARC/1.0\r\n" * 9000)


def test_archives_of_other_tools(spark, scratch):
    size = foreign_files(scratch)
    warc.use_archives(spark)
    every = spark.read.format("warc").load(f"file://{scratch}")
    rows = sorted((r["record_id"], r["record_type"], r["payload_bytes"], r["target_uri"], len(r["payload"])) for r in every.collect())
    one = [("<a>", "warcinfo", 11, None, 11), ("<b>", "response", size, "https://example.org/a", size), ("<c>", "request", 5, None, 5), ("<d>", "resource", 0, None, 0)]
    assert rows == sorted(2 * one, key=str)


@pytest.mark.parametrize("condition,ids", [
    ("record_type = 'request'", "c"), ("record_type in ('request', 'resource')", "cd"), ("target_uri is null", "acd"),
    ("target_uri like 'https:%'", "b"), ("not record_type = 'request'", "abd"), ("not target_uri = 'x'", "b"), ("payload_bytes > 10 and record_id <> '<b>'", "a"),
])
def test_filters_are_answered_from_headers(spark, scratch, condition, ids):
    foreign_files(scratch)
    warc.use_archives(spark)
    found = spark.read.format("warc").schema("record_id string, payload_bytes long, record_type string, target_uri string").load(scratch).filter(condition)
    assert sorted(r["record_id"] for r in found.collect()) == sorted(f"<{i}>" for i in 2 * ids)


def test_payloads_are_stepped_over(tmp_path):
    """Reading only headers decodes a small part of a long record."""
    import pyarrow.fs as fs

    row = dict.fromkeys(warc.HEADERS) | {"record_type": "response", "payload": os.urandom(5_000_000), "payload_bytes": 5_000_000}
    (tmp_path / "a.warc.gz").write_bytes(warc.archived(row) * 3)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.warc.gz")) as file:
        read, taken = file.read, []
        counting = type("Counting", (), {"read": lambda self, n: taken.append(n) or read(n), "tell": lambda self: file.tell(), "seek": lambda self, n: file.seek(n)})()
        found = list(warc.records(counting, True, lambda row: True, False))
    assert [r["payload_bytes"] for r in found] == [5_000_000] * 3 and sum(taken) < 1_000_000
    assert gzip.decompress((tmp_path / "a.warc.gz").read_bytes()).count(b"WARC/1.1") == 3


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch).count() == 0
