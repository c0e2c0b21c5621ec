"""WARC archives in Zstandard files: one frame per record, dictionary in front.

Each archive file starts with a skippable frame that holds the compression
dictionary; every record follows as a frame of its own. Spark's text writer
puts the files into place, so they reach any Hadoop file system and a task
that runs twice leaves one copy. Its line separator is an empty skippable
frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import attach
from tessera.session import work_root
from tessera.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANDATORY = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, warc_date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def clean_header(value: str) -> str:
    """Control characters would end the header line: they are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def encode_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{clean_header(record_id)}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.append(f"WARC-Target-URI: {clean_header(uri)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{clean_header(refers_to)}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from an archive's own first records; some of their bytes if they are too few to train on."""
    try:
        return zstandard.train_dictionary(32_768, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:4096] or b"WARC/1.1"


def archive_of(records: list[bytes]) -> bytes:
    """One archive file: the dictionary's frame, then one frame per record."""
    sample, size = [], 0
    for r in records:
        if size > 1_000_000:
            break
        sample.append(r[:16_384])
        size += len(sample[-1])
    raw = train_dictionary(sample)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw), write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(raw)), raw, *map(packer.compress, records)])


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 32 << 20, date: str | None = None) -> None:
    """Write one record per row of `pages` to Zstandard WARC files under `path`.

    pages: record_id string, uri string, payload binary, refers_to string
    (the record_id of the response with the same payload, null for a
    response). archive_bytes bounds the records' size in a file before
    compression; a longer record gets a file of its own. Null ids and
    payloads are written as empty ones, a null uri as no header.
    """
    stamp = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(records: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([archive_of(records)], pa.binary())], ["archive"])

        held, size = [], 0
        for batch in batches:
            columns = [batch.column(c) for c in ("record_id", "uri", "payload", "refers_to")]
            for i in range(batch.num_rows):
                record_id, uri, payload, refers_to = (c[i].as_py() for c in columns)
                record = encode_record(record_id or "", uri, stamp, payload or b"", refers_to)
                if held and size + len(record) > archive_bytes:
                    yield out(held)
                    held, size = [], 0
                held.append(record)
                size += len(record)
        if held:
            yield out(held)

    archives = pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(pack, "archive binary")
    (
        archives.select(F.col("archive").cast("string").alias("value"))
        .write.option("lineSep", SEPARATOR)
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def frames(content: bytes, unpack: zstandard.ZstdDecompressor, at: int, step: int = 16_384) -> Iterator[bytes]:
    """Decode one frame after the other, from `at`; skippable frames are passed over."""
    view = memoryview(content)
    while at < len(content):
        if len(content) - at < 8:
            raise ValueError("cut off within a frame's header")
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        one, parts = unpack.decompressobj(), []
        while not one.eof:
            if at >= len(content):
                raise ValueError("cut off within a record")
            parts.append(one.decompress(view[at : at + step]))
            at += min(step, len(content) - at)
        at -= len(one.unused_data)
        yield b"".join(parts)


def bare_id(value: str | None) -> str | None:
    return value.removeprefix("<urn:record:").removesuffix(">") if value else None


def digest_problem(stated: str | None, payload: bytes) -> str | None:
    """Compare a payload with a digest such as sha1:BASE32 or sha256:hex; unknown algorithms are not judged."""
    name, _, value = (stated or "").rpartition(":")
    name = name.lower().replace("-", "") or "sha1"
    if not value or name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    own = hashlib.new(name, payload).digest()
    same = value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")
    return None if same else "the payload's digest differs from its header"


def decode_record(raw: bytes) -> dict:
    """A record's fields; `problem` says what its headers or lengths break.

    The payload is what follows the HTTP header in a record that holds an HTTP
    message, and the whole block in all others, such as warcinfo. Without a
    digest in its header, a record gets that of its payload.
    """
    head, found, rest = raw.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    stated_digest = fields.get("warc-payload-digest")
    out = dict.fromkeys(("record_id", "record_type", "target_uri", "warc_date", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))
    out |= {
        "record_id": bare_id(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "refers_to": bare_id(fields.get("warc-refers-to")),
        "payload_digest": (stated_digest or "").removeprefix("sha1:") or None,
    }
    missing = [k for k in MANDATORY if not fields.get(k)]
    length = fields.get("content-length", "")
    if not found or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        return out | {"problem": "no WARC header"}
    if missing:
        return out | {"problem": f"no {missing[0]} header"}
    if not re.fullmatch(r"[0-9]+", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "the block's length differs from Content-Length"}
    payload, stated = rest[:-4], None
    revisit = out["record_type"] == "revisit"
    if fields.get("content-type", "").lower().startswith("application/http") and (payload or not revisit):
        http, found, payload = payload.partition(b"\r\n\r\n")
        if not found:
            return out | {"problem": "no HTTP header"}
        stated = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", http)
    if revisit:  # its payload lies in the record it refers to, by id or by address
        out["payload_bytes"] = int(stated[1]) if stated else None
        refers = out["refers_to"] or fields.get("warc-refers-to-target-uri") or stated_digest
        return out | ({} if refers and not payload else {"problem": "a revisit needs a reference and no payload"})
    out["payload_bytes"] = len(payload)
    if stated and len(payload) != int(stated[1]):
        return out | {"problem": "the payload's length differs from its HTTP header"}
    if problem := digest_problem(stated_digest, payload):
        return out | {"problem": problem}
    return out | {"payload": payload, "payload_digest": out["payload_digest"] or digest_of(payload)}


def decode_archive(content: bytes) -> Iterator[dict]:
    """Every record of one archive file; a file that breaks off ends with a row that says so."""
    try:
        magic, size = struct.unpack_from("<II", content) if len(content) >= 8 else (0, 0)
        if magic != DICTIONARY_MAGIC or len(content) < 8 + size:
            raise ValueError("no dictionary in a leading skippable frame")
        dictionary = content[8 : 8 + size]
        if dictionary.startswith(FRAME_MAGIC):  # it may be compressed itself
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for raw in frames(content, unpack, 8 + size):
            yield decode_record(raw)
    except (ValueError, zstandard.ZstdError) as e:
        yield decode_record(b"") | {"problem": f"archive: {e}"}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under `path`, checked against its headers.

    `problem` is null for a sound record. With payloads=False the payload is
    checked but not returned. A folder without archives gives no rows.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in RECORD_FIELDS.split(", ")])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in decode_archive(content.as_py()):
                    size += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
    return files.load(path).select("content").mapInArrow(unpack, RECORD_FIELDS)


def mark_revisits(pages: DataFrame, id_column: str, payload: str) -> DataFrame:
    """Add `refers_to`: the smallest id with the same payload, null where that is the row's own.

    Rows that repeat the smallest id stay responses, as do rows whose whole
    group has null ids.
    """
    known = pages.withColumn("_digest", F.sha1(F.coalesce(payload, F.lit(b""))))
    first = known.groupBy("_digest").agg(F.min(id_column).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    joined = attach(known, first, "_digest", F.xxhash64(id_column), "_copies", pages.count())
    refers = F.when(~F.col("_first").eqNullSafe(F.col(id_column)), F.col("_first"))
    return joined.select(*pages.columns, refers.alias("refers_to"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page with repeated payloads as revisits, then read the archives back."""
    pages = read_table(spark, source_dir, "pages").select(
        "page_id", "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload")
    )
    path = f"{work_root(spark, 'warc')}/archives"
    write_archives(
        mark_revisits(pages, "page_id", "payload").select(
            F.col("page_id").cast("string").alias("record_id"),
            F.col("url").alias("uri"),
            "payload",
            F.col("refers_to").cast("string").alias("refers_to"),
        ),
        path,
    )
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "target_uri",
        "problem",
    )
