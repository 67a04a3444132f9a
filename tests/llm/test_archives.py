"""Pages through archives and back, in ranges of any size; pages are made up for the tests."""

import gzip

import pytest

from trafficlens.llm.archives import archived_pages, digest, read_archives, write_archives
from trafficlens.llm.storage import shared_path

NESTED = gzip.compress(b"not an archive", mtime=0) + b"\x1f\x8b\x08 WARC/1.1\r\n\r\n"


@pytest.fixture(scope="module")
def pages():
    htmls = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "x" * 300_000, "é漢\r\n\r\nWARC/1.1", NESTED.decode("latin-1"), "<p>one</p>"]
    urls = ["http://a.test/ä b", None, "", "http://a.test/\r\nX: y"]
    return [(i + 5, urls[i % 4], h) for i, h in enumerate(htmls)] + [(None, None, "no id"), (900, "u", "twice"), (900, "u", "twice")] + [
        (901, "u", h) for h in ("<p>one</p>", "<p>two</p>", "a version of its own")
    ]


@pytest.fixture(scope="module")
def files(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as payload", "1 as refers_to")
    return write_archives(table, shared_path(spark, "archives-test"))


def test_pages_come_back(files, pages):
    first = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    want = []
    for page, _, html in pages:
        payload = (html or "").encode()
        other = first.get(html or "", page)
        kind = ("response", None) if page is None or other == page else ("revisit", other)
        want.append((page, len(payload), digest(payload), *kind))
    got = [tuple(r) for r in archived_pages(files).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("size", [97, 1000, 1 << 30])
def test_every_record_has_one_owner(files, pages, size):
    records = read_archives(files, size).collect()
    assert len(records) == len(pages)
    assert all(r.payload_digest == digest(bytes(r.payload)) for r in records if r.record_type == "response")


def test_least_bytes_and_empty_table(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = archived_pages(write_archives(table, shared_path(spark, "archives-test"), least_bytes=11))
    assert {r.record_type for r in found.collect()} == {"response"}
    assert archived_pages(write_archives(table.limit(0), shared_path(spark, "archives-test"))).count() == 0
