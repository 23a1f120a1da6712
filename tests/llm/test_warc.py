from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sluice.llm import warc

# Made-up pages; some imitate records inside their text.
FAKE = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
BIG = "copy " * 400
PAGES = [
    (1, "http://a/1", "<p>é☃</p>"), (2, "http://a/2", None), (3, None, ""), (4, "http://a/4", FAKE), (5, "http://a/5", FAKE * 30),
    (6, "http://a/6", BIG), (7, "http://a/7", BIG), (8, "http://a/8", BIG), (9, "http://a/9", "small"), (10, "http://a/10", "small"),
    (11, "http://a/11\r\nWARC-Type: fake", "WARC/1.1"), (12, "u", "WARC/1.1\r\n"), (13, "u", "long " * 60_000),
]


@pytest.fixture(params=["128m", "700"])
def split_size(spark, request):
    """Read files whole, and in splits smaller than most records."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def test_round_trip(spark, tmp_path, split_size):
    path = str(tmp_path / "archives")
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload string")
    warc.write_archives(pages.repartition(2), path)
    got = {int(r["record_id"]): r for r in warc.read_records(spark, path, with_payload=True).collect()}
    assert sorted(got) == [p[0] for p in PAGES]
    for i, _, html in PAGES:
        revisit = i in (6, 7)
        stored = b"" if revisit else (html or "").encode()
        assert bytes(got[i]["payload"]) == stored and got[i]["payload_bytes"] == len(stored), i
        assert got[i]["payload_digest"] == hashlib.sha1(stored).hexdigest()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", "8") if revisit else ("response", None)), i
    light = warc.read_records(spark, path)
    assert sorted(light.collect()) == sorted(warc.read_records(spark, path, True).drop("payload").collect())


def test_archived_pages(spark, tmp_path, sf001):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: tuple(r[1:]) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    full = lambda html: (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    assert got == {i: (*full(html), "revisit" if i in (6, 7) else "response", 8 if i in (6, 7) else None) for i, _, html in PAGES}


def test_null_and_repeated_page_ids(spark, tmp_path):
    large, other = "x" * 2000, "y" * 2000
    rows = [(5, "u", large), (5, "u", large), (5, "u", other), (1, "u", large), (None, "u", large), (None, None, None), (2, "u", other)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archived_pages(spark, str(tmp_path)).collect()), key=repr)
    response = [(5, 2000, "response", None)] * 3 + [(None, 0, "response", None)]
    assert found == sorted(response + [(i, 2000, "revisit", 5) for i in (1, 2, None)], key=repr)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_what_follows_a_broken_record_is_left_out(spark, tmp_path):
    record = lambda i, n: f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {n}\r\n\r\n" + "h\r\n\r\nab" + "\r\n\r\n"
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "x.warc").write_bytes((record(1, 7) + record(2, 9) + record(3, 7)).encode())
    assert [r["record_id"] for r in warc.read_records(spark, str(tmp_path / "w")).collect()] == ["1"]
