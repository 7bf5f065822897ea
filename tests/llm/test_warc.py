"""Round trips through the archives, on pages made up for the test."""

import base64
import hashlib
import os
import struct

from tidyseries.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, scratch):
    rows = [(i, f"http://a.net/{i}", "<html><body class='page'>Page number %d, %s</body></html>" % (i, "été " * (i % 50)), 1)
            for i in range(900)]
    rows += [(i, "http://b.net/", "<p>same</p>", 1) for i in range(1000, 1040)]
    rows += [(2000, None, None, 1), (2001, "bad url\r\nX: y", "", 1), (2002, "u", "z" * 3_000_000 + "\r\n\r\nWARC/1.1", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    folder, listed = os.path.join(scratch, "warc"), os.path.join(scratch, "list")
    write_archives(pages, folder, "2024-01-01T00:00:00Z").write.parquet(listed)
    archives = spark.read.parquet(listed)
    got = {r.page_id: r for r in read_archives(archives, folder).collect()}
    assert len(got) == len(rows) == sum(r.records for r in archives.collect())
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", 0))
    for page_id, url, html, _ in rows:
        r, full = got[page_id], largest[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        assert (r.record_type, r.refers_to) == (("response", None) if page_id == full else ("revisit", full))
        assert r.payload == ((html or "").encode() if page_id == full else None)
    assert got[5].url == "http://a.net/5" and got[2000].url is None
    names = [n for n in os.listdir(folder) if not n.startswith(".")]
    assert all(n.endswith(".warc.zst") for n in names)
    with open(os.path.join(folder, names[0]), "rb") as archive:
        assert struct.unpack("<I", archive.read(4))[0] == DICTIONARY_MAGIC


def test_small_payloads_and_no_pages(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (None, "u", "x")], "page_id long, url string, html string")
    for frame, want in ((pages, {1: "response", 2: "response", None: "response"}), (pages.limit(0), {})):
        folder = os.path.join(scratch, f"w{len(want)}")
        write_archives(frame, folder, "2024-01-01T00:00:00Z", least_bytes=3).write.parquet(folder + "-list")
        archives = spark.read.parquet(folder + "-list")
        assert {r.page_id: r.record_type for r in read_archives(archives, folder).collect()} == want


def test_each_payload_of_a_repeated_page_is_written(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "only here"), (1, "u", "shared"), (2, "u", "shared")],
                                  "page_id long, url string, html string")
    folder = os.path.join(scratch, "repeated")
    write_archives(pages, folder, "2024-01-01T00:00:00Z").write.parquet(folder + "-list")
    records = read_archives(spark.read.parquet(folder + "-list"), folder).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.payload or b"") for r in records) == [
        (1, 0, b"only here"), (1, 2, b""), (2, 0, b"shared")]


def test_pages_without_an_id_are_written(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "alone"), (None, "v", "alone"), (None, "u", "shared"), (4, "u", "shared")],
                                  "page_id long, url string, html string")
    folder = os.path.join(scratch, "unnamed")
    write_archives(pages, folder, "2024-01-01T00:00:00Z").write.parquet(folder + "-list")
    records = read_archives(spark.read.parquet(folder + "-list"), folder).collect()
    assert sorted((r.page_id or 0, r.url, r.refers_to or 0, r.payload or b"") for r in records) == [
        (0, "u", 0, b"alone"), (0, "u", 4, b""), (0, "v", 0, b"alone"), (4, "u", 0, b"shared")]


def test_a_repeated_attempt_leaves_listed_archives_alone(spark, scratch):
    archives = write_archives(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), scratch, "2024-01-01T00:00:00Z")
    first, second = archives.first(), archives.first()
    assert first.path != second.path and os.path.getsize(first.path) == first.bytes
