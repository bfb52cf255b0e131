"""Compressed token files: the ids of all documents in ascending doc_id order.

Documents are range-partitioned by doc_id, so file n holds smaller ids than file
n + 1.  A file is a sequence of sections.  Each section holds the ids of whole
documents, coded by :mod:`mixing_coder` in blocks that are reset and checked on
their own, and the doc_ids and lengths needed to part them again.

A task writes its file under a name of its own and reports it in a manifest
that Spark commits; files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.llm.mixing_coder import decode_blocks, encode_blocks
from vacancy_analytics.llm.tokens import END_ID, default_tokenizer, encoder
from vacancy_analytics.sources import files
from vacancy_analytics.sources.scratch import Scratch

MAGIC = b"TOKSECT2"
SECTION_IDS = 4_000_000
_HEAD = struct.Struct("<8sIII")


def pack_section(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One section: magic, document count, index size, coded size, index, coded ids."""
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    numbers = np.array([d or 0 for d in doc_ids], dtype="<i8")
    index = zlib.compress(known.tobytes() + numbers.tobytes() + np.array(lengths, dtype="<u4").tobytes(), 1)
    coded = encode_blocks(ids)
    return _HEAD.pack(MAGIC, len(doc_ids), len(index), len(coded)) + index + coded


def read_sections(stream) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """(doc_ids, lengths, ids) of each section of an open file."""
    while head := stream.read(_HEAD.size):
        magic, count, index_size, coded_size = _HEAD.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a token section")
        index = zlib.decompress(stream.read(index_size))
        known = np.frombuffer(index, np.uint8, count)
        numbers = np.frombuffer(index, "<i8", count, count)
        lengths = np.frombuffer(index, "<u4", count, 9 * count).astype(np.int64)
        yield [int(n) if k else None for k, n in zip(known, numbers)], lengths, decode_blocks(stream.read(coded_size))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, scratch: Scratch) -> DataFrame:
    """Write the ids of every document, each followed by the end id, and return the manifest.

    The manifest has one row per file: place (files in ascending order), path and
    n_tokens.  NULL texts have only the end id; NULL doc_ids come first.
    """
    spark = docs.sparkSession
    files.mkdirs(spark, folder)
    target = files.shared_uri(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode_all, np.array([END_ID], dtype="<u4").tobytes()
        store, base = pyarrow.fs.FileSystem.from_uri(target)
        place = TaskContext.get().partitionId()
        path = f"{base}/tokens-{place:06d}-{uuid.uuid4().hex}.bin"
        total, held, doc_ids, lengths = 0, [], [], []
        with store.open_output_stream(path) as out:

            def flush() -> None:
                out.write(pack_section(doc_ids, lengths, np.frombuffer(b"".join(held), "<u4")))
                for part in (held, doc_ids, lengths):
                    part.clear()

            waiting = 0
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode(text.as_py() for text in batch.column(1))):
                    ids += end
                    held.append(ids)
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // 4)
                    total += lengths[-1]
                    waiting += lengths[-1]
                    if waiting >= SECTION_IDS:
                        flush()
                        waiting = 0
            if doc_ids:
                flush()
        if total:
            yield pa.RecordBatch.from_pydict({"place": [place], "path": [path], "n_tokens": [total]})

    rows = docs.select("doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return scratch.store(ordered.mapInArrow(write, "place long, path string, n_tokens long"), "manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it) and its ids.

    ``ids`` are little-endian unsigned 32-bit integers with the end id.  A damaged
    block raises an error.
    """
    target = files.shared_uri(manifest.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(target)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_stream(path) as stream:
                    for doc_ids, lengths, ids in read_sections(stream):
                        ends = np.cumsum(lengths)
                        raw = ids.tobytes()
                        texts = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                        for at in range(0, len(texts), 1000):
                            part = slice(at, at + 1000)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(doc_ids[part], pa.int64()), pa.array(start + ends[part] - lengths[part]), pa.array(texts[part], pa.binary())],
                                ["doc_id", "start", "ids"],
                            )
                        start += int(ends[-1])

    # one small row per file; the running total needs no more than the manifest
    starts = manifest.selectExpr("path", "sum(n_tokens) over (order by place) - n_tokens as start")
    spread = max(1, manifest.count())
    return starts.repartition(spread, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def token_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    scratch = Scratch(docs.sparkSession, "token-files")
    folder = scratch.path("files")
    manifest = write_token_files(docs, folder, tokenizer or default_tokenizer(), scratch)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
