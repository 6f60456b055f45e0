from base64 import b32encode
from hashlib import sha1

import pytest

from epiboard.llm.jobs import archived_pages_job
from epiboard.llm.warc import read_archives, write_archives

# Made-up pages that hold record starts, with true, false and no lengths.
INNER = "WARC/1.1\r\nContent-Length: {}\r\n\r\n"
HOSTILE = [None, "", "é漢", "a\r\n\r\n", "WARC/1.1\r\n", "x" + INNER.format(3) + "abc\r\n\r\n",
           INNER.format(99999999), INNER.format("x"), INNER.format(5) * 300 + "end", "\n" * 5,
           "y" * 3000 + INNER.format(0) + "z" * 3000, "same", "same", "same"]


@pytest.mark.parametrize("split_bytes", ["128m", "2000", "700"])
def test_round_trip_of_hostile_pages(spark, scratch, split_bytes):
    rows = [(n * 3 % 50, f"http://a.org/{n}\n", text) for n, text in enumerate(HOSTILE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"{scratch}/warc")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = {row.record_id: row for row in read_archives(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == len(rows)
    for name, url, text in rows:
        row, payload = found[f"<urn:page:{name}>"], (text or "").encode()
        first = min(other for other, _, html in rows if (html or "") == (text or ""))
        assert row.target_uri == url.strip()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), b32encode(sha1(payload).digest()).decode())
        if name == first:
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to) == ("revisit", f"<urn:page:{first}>")


def test_table(spark, sf001):
    found = {row.page_id: tuple(row)[1:] for row in archived_pages_job(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").collect()
    firsts = {}
    for row in rows:
        payload = (row.html or "").encode()
        first = firsts.setdefault(payload, row.page_id)
        again = first != row.page_id
        assert found[row.page_id] == (len(payload), b32encode(sha1(payload).digest()).decode(),
                                      "revisit" if again else "response", first if again else None)
    assert len(found) == len(rows)


def test_short_payloads_and_empty_table(spark, scratch):
    pages = spark.createDataFrame([(1, None, "a"), (2, None, "a")], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/short", least_bytes=2)
    assert {row.record_type for row in read_archives(spark, f"{scratch}/short").collect()} == {"response"}
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []
