"""Archives that hold every page once, and an index in the order of URL and time. Pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

from pyspark.sql import functions as F

from tidemark.llm import web_archive


def _expected(pages):
    """Per page id: bytes, digest, type and what it refers to."""
    first, found = {}, {}
    for page_id, html in sorted(pages, key=lambda page: (page[0] is None, page[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if payload in first else "response"
        found[page_id] = (len(payload), digest, kind, first.get(payload))
        first.setdefault(payload, page_id)
    return found


def test_odd_pages_survive_the_archive(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_RECORDS", 4)
    html = [None, "", "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "x" * 100_000, "a\u0000b\n", "<p>é", "\r\n\r\n"]
    urls = ["http://b.example/x?q=1", None, "", "https://www.a.example:8080", "http://[broken", "HTTP://B.example/x?q=1", "h\r\nWARC-Type: x"]
    rows = [(i, urls[i % 7], html[i * i % 7], "clash") for i in range(40)] + [(None, None, "only here", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, place string")
    archives = web_archive.write_archives(pages, F.timestamp_seconds(F.lit(1_000) - F.coalesce("page_id", F.lit(0))))
    found = web_archive.capture_index(spark, archives).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == _expected(
        [(row[0], row[2]) for row in rows]
    )
    assert len(found) == len(rows)
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys)
    assert {r.url_key for r in found if r.url and "xample/x" in r.url} == {"example,b)/x?q=1"}
    contents = {r.path: r.content for r in spark.read.format("binaryFile").load(archives).collect()}
    for r in found:
        record = contents[r.archive][r.offset : r.offset + r.length]
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:page:{'' if r.page_id is None else r.page_id}>".encode() in record


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "u", "same")] * 3 + [(2, "u", "same")], "page_id long, url string, html string")
    index = web_archive.capture_index(spark, web_archive.write_archives(pages, F.timestamp_seconds(F.lit(0))))
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in index.collect()) == [
        (1, "response", 0), (1, "revisit", 1), (1, "revisit", 1), (2, "revisit", 1)
    ]
    none = web_archive.write_archives(pages.limit(0), F.timestamp_seconds(F.lit(0)))
    assert web_archive.capture_index(spark, none).count() == 0


def test_merging_runs_equals_sorting():
    draw = random.Random(4)
    for width in (0, 1, 2, 3, 7, 8, 13):
        runs = []
        for run in range(width):
            captures = [(draw.choice("abc"), str(draw.randrange(3)), draw.choice([None, 1, 2]), run) for _ in range(draw.randrange(9))]
            runs.append(sorted(captures, key=web_archive._order))
        merged = list(web_archive.merge_runs(runs))
        assert merged == sorted((c for run in runs for c in run), key=web_archive._order)


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = web_archive.archived_pages(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == _expected(
        [(page.page_id, page.html) for page in pages]
    )
