"""WARC archives: exact round trips through splits of any size."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from tessera.llm import shards, warc

PAGES = [(i, f"http://a.example/{i}\r\nX: y", f"<p>page {i % 23} é</p>" * (i % 23)) for i in range(120)] + [
    (500, None, None), (501, "http://b.example/", ""), (502, "u", "long " * 400_000), (None, "n", "no id"), (-7, "m", "\x1f\x08 odd")]


def table(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload string")


@pytest.mark.parametrize("split", [97, 5_000, 1 << 25])
def test_round_trip(spark, split):
    files = warc.write_archives(table(spark).coalesce(3), shards.new_folder(spark, "warc-test"))
    got = {r["page_id"]: r for r in warc.read_archives(files, split).collect()}
    assert len(got) == len(PAGES) == sum(r["records"] for r in files.collect())
    keeper = {}
    for page, _, html in PAGES:
        keeper[html or ""] = max(keeper.get(html or "", -10), -10 if page is None else page)
    for page, url, html in PAGES:
        r, payload = got[page], (html or "").encode()
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = page is None or keeper[html or ""] == page
        assert (r["record_type"], r["refers_to"]) == (("response", None) if own else ("revisit", keeper[html or ""]))
        assert r["payload"] == (payload if own else None) and r["url"] == (url and warc.header_text(url))


def test_small_payloads_can_all_be_kept(spark):
    files = warc.write_archives(table(spark), shards.new_folder(spark, "warc-test"), least_bytes=30)
    small = [r for r in warc.read_archives(files, payloads=False).collect() if r["payload_bytes"] < 30]
    assert small and all(r["record_type"] == "response" for r in small)
    assert warc.read_archives(warc.write_archives(table(spark).limit(0), shards.new_folder(spark, "warc-test"))).count() == 0


def test_only_decodable_records_count():
    record = warc.record(1, "u", b"x", "D", None, "now")
    data = b"junk\x1f\x8b\x08 junk" + record + gzip.compress(b"another kind of file") + warc.MAGIC + record + record[:40]
    assert len(list(warc.members(io.BytesIO(data), 0, len(data)))) == 2
    start = data.index(record)
    assert len(list(warc.members(io.BytesIO(data), start, start + 1))) == 1
    assert len(list(warc.members(io.BytesIO(data), start + 1, start + 5))) == 0
