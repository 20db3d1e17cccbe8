from __future__ import annotations

import hashlib

from flightlens.llm import warc

PAGES = [
    (5, "http://a.example/x", "<p>" + "same " * 40), (2, "http://b.example/", "<p>" + "same " * 40), (3, None, None),
    (4, "http://a.example/\r\nInjected: yes", "tiny"), (6, "http://a.example/y", "tiny"),
    (7, "http://a.example/z", "Ünï" * 50 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n" + "end" * 40),
    *[(20 + i, "http://c.example/", f"page {i} " * 20 + "\r\n\r\nWARC/1.1\r\n"[:i]) for i in range(15)],
    *[(40 + i, "http://c.example/", f"page {i} WARC/1.1\r\n" * 3 + "WARC/1.1\r\n"[:i]) for i in range(11)],
    (8, "http://a.example/z", "\r\n\r\n"), (2, "http://b.example/", "<p>" + "same " * 40),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, bytes int")


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "captures")
    warc.write_captures(pages(spark, PAGES), path)
    records = warc.read_records(spark, path)
    assert records.where("NOT complete").count() == 0
    captures = warc.assemble_captures(records)
    html = {i: (h or "").encode() for i, _, h in PAGES}
    rows = warc.capture_report(captures).collect()
    assert sorted(r.page_id for r in rows) == sorted(i for i, _, _ in PAGES)
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 5 else ("response", None))
    payloads = {c.metadata.block.decode().split("\r\n")[0]: bytes(c.payload) for c in captures.collect()}
    assert payloads["page-id: 7"] == html[7] and payloads["page-id: 5"] == b""
    assert all(c.request.block.startswith(b"GET ") for c in captures.collect())


def test_empty_table(spark, tmp_path):
    warc.write_captures(pages(spark, []), str(tmp_path / "none"))
    assert warc.capture_report(warc.assemble_captures(warc.read_records(spark, str(tmp_path / "none")))).count() == 0
