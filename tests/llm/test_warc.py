"""WARC archives written and read back."""

from __future__ import annotations

import base64
import hashlib

from ledgerlens.llm.shared import new_path
from ledgerlens.llm.warc import payload_facts, read_captures, write_archives

# Invented pages, among them one that holds archive syntax and some with line ends at their borders.
PAGES = [(1, "http://a.example/x", "<p>same</p>"), (2, "http://a.example/y", "<p>same</p>"), (3, None, None), (4, "http://b.example/", ""),
         (5, "http://c.example/a b", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "ends\r\n\r\n"),
         (7, "v", "\r\n\r\nbegins é 日本 \x00"), (8, "w", "long " * 50000)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int")
    path = new_path(spark, "archives")
    write_archives(pages.repartition(3), path)
    captures = read_captures(spark, path)
    rows = {int(r["page"]): r for r in payload_facts(captures).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        assert rows[page]["payload_bytes"] == len(data), page
        assert rows[page]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        original = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        assert rows[page]["type"] == ("response" if page == original else "revisit")
        assert rows[page]["refers_to"] == (None if page == original else f"<urn:page:response:{original}>")
    whole = {r["url"]: r for r in captures.collect()}
    assert bytes(whole["http://c.example/a%20b"]["payload"]).decode() == PAGES[4][2]
    assert whole["http://b.example/"]["request"]["block"].startswith("GET http://b.example/ HTTP/1.1")


def test_small_payloads_are_not_revisits(spark):
    pages = spark.createDataFrame(PAGES[:4], "page_id long, url string, html string")
    path = new_path(spark, "archives")
    write_archives(pages, path, min_payload_bytes=100)
    assert {r["type"] for r in read_captures(spark, path).collect()} == {"response"}


def test_empty_table(spark):
    path = new_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert payload_facts(read_captures(spark, path)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "u", "a"), (1, "u", "a"), (1, "v", "a"), (1, "u", "b"), (None, None, None), (None, None, None), (None, "u", "a"), (2, "u", "c")]  # made up
    path = new_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    captures = read_captures(spark, path)
    facts = payload_facts(captures).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted((r["page"] or "", r["payload_digest"]) for r in facts) == sorted((str(i or ""), digest(html)) for i, _, html in rows)
    assert len({r["record_id"] for r in facts}) == len(rows)
    assert sorted(r["payload_digest"] for r in facts if r["type"] == "response") == sorted(map(digest, ["a", "b", "c", ""]))
    assert {r["page"] for r in facts if r["type"] == "response" and r["payload_digest"] == digest("a")} == {"1"}
    assert captures.count() == len(rows)
