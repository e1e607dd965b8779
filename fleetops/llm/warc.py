"""Zstandard web archives: written with a shared dictionary, read record by record.

An archive starts with a skippable frame that holds the dictionary; behind it
every record is a frame of its own.  Archives travel as rows ``archive,
content``, so any store that Spark reaches can hold them; existing ``.warc.zst``
files read with ``spark.read.format("binaryFile")`` have the same form.

Pages with equal payloads are stored once: the one with the largest id is the
response, the others are revisits that name it.  Defined results: null html is
an empty payload; repeated rows are repeated records; an empty table gives no
archives.  A damaged archive raises ``ValueError`` and names the record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.words import raw_text, read_table
from fleetops.session import run_folder

#: A skippable frame with this magic number holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
#: Archives are closed once their records take this many bytes.
ARCHIVE_BYTES = 8 << 20
READ_BYTES = 1 << 15
VERSION = b"WARC/1.1"
DATE = "2026-01-01T00:00:00Z"


def record_id(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def format_record(page_id: object, url: str, payload: bytes, digest: str, refers_to: object | None) -> bytes:
    """One WARC record; a revisit carries headers only."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(payload)),
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, after checking lengths and digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if lines[0] != VERSION or not gap:
        raise ValueError("not a WARC record")
    fields = {name.decode(): value.decode() for name, _, value in (line.partition(b": ") for line in lines[1:])}
    missing = {"WARC-Type", "WARC-Record-ID", "Content-Length", "WARC-Payload-Digest"} - set(fields)
    if missing:
        raise ValueError(f"{fields.get('WARC-Record-ID')}: no {', '.join(sorted(missing))}")
    name, length = fields["WARC-Record-ID"], int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the block has not the {length} bytes its header states")
    payload = rest[:length].partition(b"\r\n\r\n")[2]
    if fields["WARC-Type"] == "response":
        if len(payload) != int(fields.get("Payload-Length", len(payload))):
            raise ValueError(f"{name}: wrong payload length")
        if payload_digest(payload) != fields["WARC-Payload-Digest"].removeprefix("sha1:"):
            raise ValueError(f"{name}: wrong payload digest")
    return fields, payload


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded one frame at a time."""
    view, at, learned = memoryview(content), 0, None
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_MAGIC:
            at = 8 + size
            stored = bytes(view[8:at])
            if stored[:4] == struct.pack("<I", ZSTD_MAGIC):
                stored = zstandard.ZstdDecompressor().decompress(stored)
            learned = zstandard.ZstdCompressionDict(stored)
    decoder = zstandard.ZstdDecompressor(dict_data=learned)
    while at < len(content):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            piece = view[at:at + READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, html: str = "html", sample_pages: int = 500,
                     dictionary_bytes: int = 1 << 16) -> bytes:
    """A dictionary from ``sample_pages`` different pages (in hash order); empty when they are too few.

    Tasks send hashes to find the pages, and only these pages' openings follow.
    """
    ranked = pages.where(F.length(html) > 0).select(F.xxhash64(html).alias("rank"), F.substring(html, 1, 4096).alias("page"))
    ranks = [row["rank"] for row in ranked.select("rank").distinct().orderBy("rank").limit(sample_pages).collect()]
    rows = (ranked.where(F.col("rank") <= F.lit(ranks[-1] if ranks else None)).groupBy("rank")
            .agg(F.min("page").alias("page")).orderBy("rank").collect())
    try:
        return zstandard.train_dictionary(dictionary_bytes, [row["page"].encode() for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack_archives(records: DataFrame, dictionary: bytes) -> DataFrame:
    """Archives of at most about ``ARCHIVE_BYTES`` each, from ``page_id, url, payload, digest, refers_to``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True)
        opening = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [], 0

        def close() -> pa.RecordBatch:
            return pa.record_batch({"content": pa.array([opening + b"".join(frames)], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                payload = row["payload"] or b""
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                frames.append(packer.compress(
                    format_record(row["page_id"], row["url"], payload, digest, row["refers_to"])))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    frames, size = [], 0
        if frames:
            yield close()

    return records.mapInArrow(write, "content binary")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``content``."""
    schema = ("record_id string, target_uri string, record_type string, payload_digest string, "
              "payload_bytes long, refers_to string, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for record in read_records(content.as_py() or b""):
                    fields, payload = parse_record(record)
                    yield pa.record_batch({
                        "record_id": [fields["WARC-Record-ID"]],
                        "target_uri": [fields.get("WARC-Target-URI")],
                        "record_type": [fields["WARC-Type"]],
                        "payload_digest": [fields["WARC-Payload-Digest"].removeprefix("sha1:")],
                        "payload_bytes": pa.array([int(fields.get("Payload-Length", len(payload)))], pa.int64()),
                        "refers_to": pa.array([fields.get("WARC-Refers-To")], pa.string()),
                        "payload": pa.array([payload], pa.binary()),
                    })

    return archives.select("content").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write pages ``page_id, url, html`` as archives to ``folder``, equal payloads once.

    Payloads of fewer than ``min_revisit_bytes`` bytes are always stored.
    """
    payload = F.coalesce(raw_text("html"), F.lit(b""))
    digest = F.when(F.length(payload) >= min_revisit_bytes, F.sha1(payload))
    stored = (pages.select("page_id", digest.alias("digest")).where("digest is not null")
              .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
              .where("copies > 1").select(F.col("digest").alias("shared"), "response_id"))
    records = (
        pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
        .join(stored, F.col("digest") == F.col("shared"), "left")
        .select("page_id", "url", "payload", "digest",
                F.when(F.col("page_id") != F.col("response_id"), F.col("response_id")).alias("refers_to")))
    pack_archives(records, train_dictionary(pages)).write.option("compression", "none").parquet(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new shared folder, and list the records read back from it."""
    target = run_folder(spark, "web-archives")
    archive_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"), target)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")

    return unpack_archives(spark.read.parquet(target)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
