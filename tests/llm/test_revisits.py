"""Revisit records against captures made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from topuplens.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, record_type string, url string, captured_at timestamp, status int, "
          "headers array<struct<name:string,value:string>>, payload_digest string, slice string, stored int")


def test_revisits(spark):
    t0 = datetime(2026, 1, 1, 10, 30)

    def row(key, kind, url, minutes, status=200, headers=(), digest=None):
        return (key, kind, url, None if minutes is None else t0 + timedelta(minutes=minutes), status, list(headers), digest, "x", 1)

    a = "http://a.example/p?b=1&a=2"
    rows = [
        row(1, "response", a, 0, headers=[("ETag", "v1"), ("Content-Type", "text/html"), ("Age", "9")], digest="d1"),
        row(2, "response", a, 300, headers=[("ETag", "v2")], digest="d2"),
        row(3, "response", a, 310, status=500, headers=[("ETag", "v3")]),
        row(10, "revisit", "HTTP://A.example:80/p?a=2&b=1#x", 5, 304, [("etag", "W/v1"), ("age", "0"), ("Content-Type", "none")]),
        row(11, "revisit", a, 299, 304, [("etag", "v1")]),          # hours after the response
        row(12, "revisit", a, 300, 304, [("etag", "v1")]),          # at the instant of the newer response
        row(13, "revisit", a, 2000, 304, []),                       # nothing to compare
        row(14, "revisit", a, -1, 304, [("etag", "v1")]),           # before any response
        row(15, "revisit", a, 2000, 304, [], "d2"), row(16, "revisit", None, 7), row(17, "revisit", a, None),
        row(18, None, None, None), (None, "revisit", "", t0, None, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, SCHEMA)
    out = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in out.items()} == {
        10: (1, "resolved"), 11: (1, "resolved"), 12: (2, "changed"), 13: (2, "unverified"), 14: (None, "missing"),
        15: (2, "resolved"), 16: (None, "missing"), 17: (None, "missing"), None: (None, "missing")}
    assert [tuple(h) for h in out[10].headers] == [("ETag", "v1"), ("Content-Type", "text/html"), ("Age", "9")][1:2] + [("etag", "W/v1"), ("age", "0")]
    assert out[10].payload_digest == "d1" and out[12].headers is None
    assert resolve_revisits(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTPS://Example.COM:443", "http://e.com/A?z=1&b#top", "http://e.com:8080/", None]
    frame = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in frame.select(canonical_url(frame.u)).collect()] == [
        "https://example.com/", "http://e.com/A?b&z=1", "http://e.com:8080/", None]
