"""Round trips through the archive and its WARC files."""

from __future__ import annotations

import base64
import hashlib
import re

from ledgerflow.llm.warc import export_warc, header_field, read_archive, write_archive

# Made-up pages: equal payloads, one with the marks that separate records, an empty and a NULL one.
PAGES = [
    (4, "http://a.example/4", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (7, "http://a.example/7\r\nWARC-Type: forged", "<p>same</p>"),
    (3, "http://a.example/3", "one\r\n\r\nWARC/1.1\r\ntwo é"),
    (5, None, None),
    (6, "http://a.example/6", ""),
]


def _archive(spark, folder, **options):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archive(pages, folder, **options)
    return read_archive(spark, folder)


def test_records_come_back_whole(spark, tmp_path):
    rows = _archive(spark, f"{tmp_path}/a").withColumn("kind", header_field("WARC-Type")).collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in rows} == {p: html or "" for p, _, html in PAGES}
    assert {r["page_id"]: r["kind"] for r in rows} == {
        2: "response", 4: "revisit", 7: "revisit", 3: "response", 5: "response", 6: "revisit",
    }
    for r in rows:
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(bytes(r["payload"])).digest()).decode()


def test_small_payloads_can_stay_responses(spark, tmp_path):
    rows = _archive(spark, f"{tmp_path}/a", revisit_from=12).select(header_field("WARC-Type").alias("kind")).collect()
    assert {r["kind"] for r in rows} == {"response"}


def test_warc_files_hold_every_record(spark, tmp_path):
    _archive(spark, f"{tmp_path}/a")
    export_warc(spark, f"{tmp_path}/a", f"{tmp_path}/w")
    found = {}
    for part in (tmp_path / "w").glob("part-*"):
        rest = part.read_bytes()
        while rest:
            header, _, rest = rest.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            found[int(re.search(rb"<urn:page:(\d+)>", header)[1])] = rest[:length].decode()
            assert rest[length : length + 4] == b"\r\n\r\n"
            rest = rest[length + 4 :]
    assert found == {2: "<p>same</p>", 4: "", 7: "", 3: PAGES[3][2], 5: "", 6: ""}
