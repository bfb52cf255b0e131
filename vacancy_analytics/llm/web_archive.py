"""Web archives of pages as seekable Zstandard bundles.

Each page becomes a WARC record.  Records are grouped into frames of about a
megabyte, compressed independently; a table of the frames' sizes at the end of the
bundle lets a reader jump to any of them.  The index gives, for each record, its
bundle, its frame and its place inside the uncompressed frame, so one page costs
one frame, not the bundle.

Pages with equal payloads are stored once: the page with the smallest id holds the
payload, the others are *revisit* records that refer to it.  Tasks write bundles under
names of their own and report them in the index that Spark commits, so the
bundles of failed attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.sources import files
from vacancy_analytics.sources.scratch import Scratch

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, path string, frame int, offset long, length long"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """A response record with the payload, or a revisit record that refers to another page."""
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    head += ["Content-Type: text/html", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, body) of each record of an uncompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield headers, frame[end + 4 : end + 4 + size]
        at = end + 8 + size


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame that lists (compressed, uncompressed) bytes of all others."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(stream, size: int) -> list[tuple[int, int]]:
    """(start, compressed bytes) of each frame of an open bundle."""
    stream.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    stream.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", stream.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


class _Bundle:
    """A bundle being written; ``rows`` collects the index."""

    def __init__(self, store, base: str):
        self.path = f"{base}/pages-{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(self.path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.rows: list[tuple] = []
        self.held: list[bytes] = []
        self.waiting = self.size = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.rows.append((page_id, self.path, len(self.frames), self.waiting, len(record)))
        self.held.append(record)
        self.waiting += len(record)
        if self.waiting >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.waiting))
            self.size += len(packed)
            self.held, self.waiting = [], 0

    def close(self) -> Iterator[pa.RecordBatch]:
        self.end_frame()
        self.out.write(seek_table(self.frames))
        self.out.close()
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in _INDEX.split(", ")]
        for at in range(0, len(self.rows), 10_000):
            columns = zip(*self.rows[at : at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def write_archives(pages: DataFrame, folder: str, scratch: Scratch, date: str, least_bytes: int = 0) -> DataFrame:
    """Archive every page below ``folder`` and return the index: page_id, path, frame, offset, length.

    A NULL html is an empty payload.  Payloads of at least ``least_bytes`` bytes that
    several pages share are stored once, with the smallest page_id; if no page of such
    a group has an id, each keeps its payload.
    """
    spark = pages.sparkSession
    files.mkdirs(spark, folder)
    target = files.shared_uri(spark, folder)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("payload_key", F.sha2("html", 256))
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("payload_key").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    firsts = scratch.store(shared.where("n > 1").select("payload_key", "first_id"), "shared-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    decided = rows.join(firsts, "payload_key", "left").select("page_id", "url", F.col("html").cast("binary"), refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pyarrow.fs.FileSystem.from_uri(target)
        bundle = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                bundle = bundle or _Bundle(store, base)
                page = page_id.as_py()
                bundle.add(page, build_record(page, url.as_py(), html.as_py(), date, refers_to.as_py()))
                if bundle.size >= BUNDLE_BYTES:
                    yield from bundle.close()
                    bundle = None
        if bundle:
            yield from bundle.close()

    return scratch.store(decided.mapInArrow(write, _INDEX), "index")


def read_page(store, path: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record by its index entry, decompressing only its frame."""
    with store.open_input_file(path) as stream:
        start, packed = read_seek_table(stream, stream.size())[frame]
        stream.seek(start)
        content = zstandard.ZstdDecompressor().decompress(stream.read(packed))
    return next(parse_records(content[offset : offset + length]))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed bundles: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload."""
    target = files.shared_uri(index.sparkSession, folder)
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def page_of(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(target)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as stream:
                    for start, packed in read_seek_table(stream, stream.size()):
                        stream.seek(start)
                        found = []
                        for head, body in parse_records(zstandard.ZstdDecompressor().decompress(stream.read(packed))):
                            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                            if head["WARC-Type"] == "response" and payload_digest(body) != digest:
                                raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                            found.append((
                                page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                                page_of(head.get("WARC-Refers-To")), int(head["X-Payload-Length"]), digest, body,
                            ))
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    bundles = index.select("path").distinct()
    return bundles.repartition(max(1, bundles.count()), "path").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def archive_report(pages: DataFrame, date: str) -> DataFrame:
    """Archive all pages, read the archives back and return each record without its payload."""
    scratch = Scratch(pages.sparkSession, "web-archive")
    folder = scratch.path("bundles")
    records = read_archives(write_archives(pages, folder, scratch, date), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
