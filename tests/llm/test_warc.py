"""Archives written and read back against the rows they were made from."""

import gzip
import hashlib
import tracemalloc
import uuid

import pytest

from tidewater.llm import warc

LONG = "<p>été WARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 100

#: Pages made up for the test: copies, short, empty and null payloads, repeated and null ids.
PAGES = [(3, "http://a.example/x?y=1", LONG), (1, "http://b.example", LONG), (2, None, LONG), (None, "u\r\nv", LONG),
         (4, "http://c.example/", "short"), (5, "http://c.example/", "short"), (6, "", ""), (7, "x", None),
         (8, "x", "y" * 99 + "é"), (9, "x", "y" * 99 + "é"), (10, "x", "z" * 99), (11, "x", "z" * 99),
         (12, "x", "r" * 300), (12, "x", "r" * 300), (13, "big", "\r\n\r\n" * 300_000)]


@pytest.fixture
def folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/archive-{uuid.uuid4().hex}"


def test_round_trip(spark, folder):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES],
                                  "page_id long, url string, html string, payload string").coalesce(2)
    got = warc.archived_pages(pages, folder).collect()
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min((p for p, _, h in PAGES if h == html and p is not None), default=None)
        revisit = len(data) >= 100 and page != first
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                     first if revisit else None))
    want[13] = (*want[13][:3], "revisit", 12)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_captures_are_nested(spark, folder):
    pages = spark.createDataFrame([PAGES[0], PAGES[1]], "page_id long, url string, html string")
    warc.write_archives(pages, folder)
    rows = {r.response.type: r for r in warc.assemble_captures(warc.read_archives(spark, folder)).collect()}
    assert bytes(rows["response"].response.payload).decode() == LONG
    assert rows["revisit"].response.refers_to == rows["response"].response.record_id
    assert rows["revisit"].requests[0].head == "GET /x?y=1 HTTP/1.1"
    assert bytes(rows["revisit"].metadata[0].payload) == b"page-id: 3\r\n"


def test_foreign_archives():
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain\r\n"
              b"warc-record-id: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    members = gzip.compress(record) + gzip.compress(record)
    for archive, n in ((record, 1), (members, 2), (b"", 0)):
        found = list(warc.parse_records(archive))
        assert [(r["record_id"], r["payload"]) for r in found] == [("<a>", b"abc")] * n
    for end in (-6, 30):
        with pytest.raises(ValueError):
            list(warc.parse_records(record[:end]))


def test_archives_are_unpacked_in_pieces():
    """A made-up archive of 60 MB of equal text needs little memory to read."""
    page = b"x" * 100_000
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 100000\r\n\r\n" + page + b"\r\n\r\n"
    archive = gzip.compress(record * 600, 1)
    tracemalloc.start()
    assert sum(r["payload"] == page for r in warc.parse_records(archive)) == 600
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000


def test_empty_table(spark, folder):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(pages, folder).count() == 0
