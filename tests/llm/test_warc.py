import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from shopreel.llm.warc import open_folder, read_archives, read_page, write_archives

BODY = "<html>" + "é😀 text\r\n\r\n" * 20
PAGES = [(5, "http://a.example/x y\r\nInjected: 1", BODY), (2, "http://b.example/", BODY), (9, None, BODY), (1, "http://c.example/", "short"),
         (3, "http://c.example/", "short"), (4, "u", None), (6, "u", ""), (7, "u", "x" * 99), (8, "u", "x" * 99), (10, "u", "y" * 100),
         (11, "u", "y" * 100), (12, "big", "z" * 3_000_000), (12, "big", "z" * 3_000_000)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def expected():
    rows = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "").encode() == body)
        revisit = len(body) >= 100 and page_id > first
        rows.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(rows)


def test_pages_come_back_from_the_archives(pages, scratch_dir):
    manifest = write_archives(pages.withColumn("digest", F.lit(1)).withColumn("refers_to", F.lit(2)), scratch_dir)
    records = read_archives(manifest, scratch_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, records.collect()), key=str) == sorted(expected(), key=str)


def test_single_records_and_plain_decompression(pages, scratch_dir):
    manifest = write_archives(pages, scratch_dir)
    html = {i: h or "" for i, _, h in PAGES}
    for r in manifest.collect():
        warc, payload = read_page(scratch_dir, r.bundle, r.frame, r.offset)
        assert warc["WARC-Record-ID"] == f"<urn:page:{r.page_id}>" and "Injected" not in warc
        assert payload == (b"" if warc["WARC-Type"] == "revisit" else html[r.page_id].encode())
    system, path = open_folder(scratch_dir)
    for name in {r.bundle for r in manifest.collect()}:
        with system.open_input_stream(f"{path}/{name}", compression=None) as file:
            whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")


def test_each_payload_of_a_page_is_stored(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "a" * 200), (2, "u", "a" * 200), (2, "u", "b" * 200), (None, "u", "a" * 200), (None, "u", "c" * 200)], "page_id long, url string, html string")
    records = read_archives(write_archives(pages, scratch_dir), scratch_dir).collect()
    digest = {c: hashlib.sha256(c.encode() * 200).hexdigest() for c in "abc"}
    assert {(r.page_id, r.payload_digest, r.refers_to) for r in records} == {(1, digest["a"], None), (2, digest["a"], 1), (2, digest["b"], None),
                                                                           (None, digest["a"], 1), (None, digest["c"], None)}


def test_no_pages(pages, scratch_dir):
    assert read_archives(write_archives(pages.limit(0), scratch_dir), scratch_dir).count() == 0
