"""Round trips through WARC archives. All pages here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from creditlake.llm import jobs, warc
from creditlake.sources.readers import read_table

PAGES = [
    (1, "http://a.example/", "x\r\n" * 2000),
    (2, None, "\r\n\r\n" * 400),
    (3, "http://b.example/\r\nWARC-Type: other", "\r\n\r\n" * 400),
    (4, "", None),
    (5, "http://é.example/", "x\r\n\r"),
    (6, "", "é\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"),
    (7, "", "\r\n"),
    (8, "", "\r\n\r\n\r"),
    (9, "", "é" * 700),
    (9, "", "é" * 700),
    (10, "", "short"),
    (11, "", "short"),
    (None, "", "q" * 1200),
]


def pages(spark):
    table = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    return table.withColumns({c: F.lit(1) for c in ("digest", "size", "kept", "payload", "record")})


@pytest.mark.parametrize("archives", [1, 5])
def test_every_payload_survives(spark, archives):
    index = warc.normalise(spark, warc.write_archives(pages(spark).repartition(archives)))
    records = warc.read_records(index).collect()
    assert len(records) == len(PAGES)
    found = {r.record_id: r for r in records}
    for page_id, url, html in PAGES:
        record, payload = found[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        if page_id == 2:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "<urn:page:3>", None)
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)


def test_index_reaches_single_records(spark):
    index = warc.normalise(spark, warc.write_archives(pages(spark).coalesce(1)))
    places = sorted(index.collect(), key=lambda r: r.offset)
    files, path = warc.file_system(places[0].archive)
    with files.open_input_file(path) as source:
        whole = source.read()
    assert sum(r.length for r in places) == len(whole)
    assert all(gzip.decompress(whole[r.offset : r.offset + r.length]).startswith(b"WARC/1.1") for r in places)
    last = warc.read_records(index.where(F.col("offset") == places[-1].offset)).collect()
    assert len(last) == 1


def test_archive_that_ends_early():
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.split_records(iter([b"WARC/1.1\r\nContent-Length: 10", b"abc"])))


def test_empty_table(spark):
    archives = warc.write_archives(pages(spark).limit(0))
    assert warc.read_records(warc.normalise(spark, archives)).count() == 0


def test_job_returns_every_page(spark, data_root):
    odd = os.path.join(data_root, "odd")
    want = {
        (r.page_id, len(text), hashlib.sha1(text).hexdigest())
        for r in read_table(spark, odd, "pages").collect()
        for text in [(r.html or "").encode()]
    }
    found = jobs.page_archives(spark, odd).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in found} == want
    assert len(found) == len(want)
