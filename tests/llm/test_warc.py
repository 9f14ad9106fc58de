"""Archives read back against their pages. All pages are made up for the tests."""

import gzip
import hashlib
import os

import pytest

from searchlens.llm import warc

LONG = "<p>same text</p>" * 100
# Pages that look like records, end like them, or hold characters of several bytes.
ODD = ["", "\r\n\r\n", "ends in a blank line\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, "漢字🙂é" * 300, "WARC/1.1\r", "ends in WARC/1.1", "a: b\r\n\r\nc" * 200]


def expected(rows, least=1000):
    largest = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= least:
            largest[html] = max(page_id, largest.get(html, page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        other = largest.get(html) if page_id is not None and largest.get(html) != page_id else None
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if other is not None else "response", other))
    return sorted(out, key=str)


@pytest.mark.parametrize("compression,split_bytes", [("gzip", "128m"), ("none", "1k")])
def test_archives_hold_every_page(spark, tmp_path, compression, split_bytes):
    pages = [(i, f"http://site.example/{i}\r\nx", html) for i, html in enumerate([None, *ODD, *ODD, *[LONG] * 50])]
    pages += [(-1, "http://site.example/WARC/1.1", "short"), (None, None, LONG), (60, "http://site.example/again", LONG), (60, "http://site.example/again", LONG)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = os.path.join(tmp_path, "archives")
    warc.write_archives(table, folder, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = warc.read_archives(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found), key=str) == expected(pages)
    texts = {i: html or "" for i, _, html in pages}
    assert all(bytes(r["payload"]).decode() == texts.get(r["page_id"], LONG) for r in found if r["record_type"] == "response")
    assert {r["url"] for r in found if r["page_id"] == 3} == {"http://site.example/3%0D%0Ax"}


def test_record_lengths_are_right(spark, tmp_path):
    folder = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame([(i, "u", html) for i, html in enumerate(ODD * 2)], "page_id long, url string, html string"), folder)
    records = 0
    for name in os.listdir(folder):
        if not name.startswith("part-"):
            continue
        with gzip.open(os.path.join(folder, name)) as file:
            data = file.read()
        while data:  # as any reader of archives does: headers up to a blank line, then as many bytes as they say
            head, rest = data.split(b"\r\n\r\n", 1)
            lines = head.decode().split("\r\n")
            size = int(dict(line.split(": ", 1) for line in lines[1:])["Content-Length"])
            assert lines[0] == "WARC/1.1" and rest[size:size + 4] == b"\r\n\r\n"
            data, records = rest[size + 4:], records + 1
    assert records == 2 * len(ODD)


def test_no_pages(spark, tmp_path):
    folder = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []
