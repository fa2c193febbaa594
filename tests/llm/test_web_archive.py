"""Web archives: an exact round trip, revisits, and lookups in an index of many blocks. All pages are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tailpipe.llm import web_archive
from tailpipe.llm.web_archive import find_captures, read_records, url_key, write_archive

SHARED = "<p>shared</p>" * 100
PAGES = [
    (1, "http://www.a.com/x?q=1", SHARED), (2, "http://a.com/y", SHARED), (9, None, SHARED), (None, "http://a.com/none", SHARED),
    (3, "https://b.org/ü 1\r\nX: y", "small"), (4, "https://b.org/", "small"), (5, "not an address", None), (6, "", ""),
    (7, "http://a.com/y", "é" * 3000 + "\r\n\r\nend"), (8, "http://c.net", "x" * 300_000), (8, "http://c.net", "x" * 300_000), (8, "http://c.net/2", "y" * 1000),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "clash", 1) for p in PAGES], "page_id bigint, url string, html string, file string, offset int").repartition(3)


def test_keys_put_domains_together():
    assert url_key("http://WWW.Example.com/Path?q#f") == "com,example,www)/Path?q#f"
    assert url_key("x y") == "x%20y)" and url_key(None) == url_key("") == ")"


def test_every_page_comes_back(spark, pages, scratch):
    write_archive(pages, f"{scratch}/a", file_bytes=2000)
    found = read_records(find_captures(spark, f"{scratch}/a", pages), f"{scratch}/a").collect()
    expected = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        original = 9 if html == SHARED and page != 9 else None
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), original, None if original else payload))
    got = [(r.page and int(r.page), r.payload_bytes, r.payload_digest, r.refers_to and int(r.refers_to), r.payload and bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted([(*e[:4], e[4] or (b"" if e[4] is not None else None)) for e in expected], key=str)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_records_are_valid_members_of_their_files(spark, pages, scratch):
    write_archive(pages, f"{scratch}/b")
    for r in spark.read.format("binaryFile").load(f"{scratch}/b/records").collect():
        data, kinds = bytes(r.content), []
        while data:
            member = zlib.decompressobj(wbits=31)
            record, data = member.decompress(data), member.unused_data
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            kinds.append(record.split(b"WARC-Type: ")[1].split(b"\r\n")[0])
        assert kinds[0] == b"warcinfo" and set(kinds[1:]) <= {b"response", b"revisit"}


def test_lookups_in_small_blocks(spark, scratch, monkeypatch):
    """One URL fills several blocks; others are missing before, between and after the stored ones."""
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 4)
    rows = [(i, f"http://h{i % 7}.com/{i if i % 3 else 'same'}", f"text {i}") for i in range(200)]
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch + "/c")
    asked = ["http://h0.com/same", "http://h1.com/1", "http://aaa.aaa", "http://h3.com/4711", "http://zz.zz/"]
    urls = spark.createDataFrame([(u,) for u in asked * 2], "url string")
    found = read_records(find_captures(spark, scratch + "/c", urls), scratch + "/c", with_payload=False)
    assert sorted(int(r.page) for r in found.collect()) == [i for i, u, _ in rows if u in asked]


def test_empty_archive(spark, pages, scratch):
    write_archive(pages.limit(0), scratch + "/d")
    assert read_records(find_captures(spark, scratch + "/d", pages), scratch + "/d").count() == 0
    assert find_captures(spark, scratch + "/d", pages.filter(F.lit(False))).count() == 0
