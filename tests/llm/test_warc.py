"""Archives come back as they were written, and damage is reported."""

from __future__ import annotations

import base64
import hashlib
import struct

import zstandard
from pyspark.sql import functions as F

from tessera.llm import warc

# Made-up pages: repeated payloads, an empty one, a missing one, odd addresses.
PAGES = [
    (7, "http://a.example/x", "<p>same</p>"),
    (3, "http://a.example/y\r\nWARC-Type: x", "<p>same</p>"),
    (5, None, None),
    (4, "http://b.example/", ""),
    (9, "http://b.example/long", "é\r\n\r\n" * 60_000),
    (None, "http://c.example/", "<p>same</p>"),
]


def save(spark, rows, scratch):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("extra"))
    df.write.parquet(f"{scratch}/pages.parquet")


def test_round_trip_with_revisits(spark, scratch):
    save(spark, PAGES, scratch)
    got = {r.page_id: r for r in warc.archive_pages(spark, scratch).collect()}
    assert len(got) == len(PAGES) and all(r.problem is None for r in got.values())
    for page_id, _, html in PAGES:
        raw = (html or "").encode()
        assert got[page_id].payload_bytes == len(raw)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        7: ("revisit", 3), 3: ("response", None), 5: ("revisit", 4), 4: ("response", None), 9: ("response", None), None: ("revisit", 3),
    }


def test_payloads_survive_small_archives(spark, scratch):
    rows = spark.range(300).select(
        F.col("id").cast("string").alias("record_id"), F.lit("http://a.example/").alias("uri"),
        F.encode(F.repeat(F.concat(F.lit("row "), F.col("id").cast("string")), 50), "utf-8").alias("payload"),
        F.lit(None).cast("string").alias("refers_to"),
    )
    warc.write_archives(rows, f"{scratch}/a", archive_bytes=20_000)
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert got == {str(i): f"row {i}".encode() * 50 for i in range(300)}


def test_empty_table(spark, scratch):
    save(spark, [], scratch)
    assert warc.archive_pages(spark, scratch).count() == 0


def test_damage_is_reported():
    good = warc.encode_record("1", None, "2024-01-01T00:00:00Z", b"body", None)
    assert warc.decode_record(good)["problem"] is None
    assert "digest" in warc.decode_record(good.replace(b"body", b"bodY"))["problem"]
    assert "length" in warc.decode_record(good[:-5])["problem"]
    assert "warc-date" in warc.decode_record(good.replace(b"WARC-Date", b"X-Date"))["problem"]
    archive = warc.archive_of([good] * 3)
    cut = list(warc.decode_archive(archive[:-10]))
    assert [r["problem"] is None for r in cut] == [True, True, False]
    assert "dictionary" in next(warc.decode_archive(archive[8:]))["problem"]


def record(kind, block, *more):
    """A made-up record as other programs write it."""
    head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", "WARC-Date: 2024-01-01T00:00:00Z", *more, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_records_of_other_programs():
    http, page = "Content-Type: application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>a</p>"
    info = record("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields")
    sha256 = f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'<p>a</p>').hexdigest()}"
    by_address = record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To-Target-URI:\r\n http://a.example/")
    sound = [info, record("response", page, http), record("response", page, http, sha256), record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"), by_address]
    got = [warc.decode_record(r) for r in sound]
    assert [r["problem"] for r in got] == [None] * 5
    assert [r["payload"] for r in got] == [b"software: x\r\n", b"<p>a</p>", b"<p>a</p>", b"", None]
    assert got[1]["payload_digest"] == warc.digest_of(b"<p>a</p>")
    assert "digest" in warc.decode_record(record("response", page.replace(b"a<", b"b<"), http, sha256))["problem"]

    raw = warc.train_dictionary(sound * 50)
    packed = zstandard.ZstdCompressor().compress(raw)
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(raw)).compress
    archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed + b"".join(map(pack, sound))
    assert list(warc.decode_archive(archive)) == got
