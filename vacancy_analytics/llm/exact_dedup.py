"""Exact deduplication of texts with disk-backed streaming state.

Arriving documents are landed as small key rows (a SHA-256 digest of the
normalised text, the document's id and the file that holds its content).  A
Structured Streaming aggregation keeps one state row per digest in RocksDB,
without a watermark, so a text is recognised however long ago its first copy
came: the state holds the digest, the smallest id seen and the content file
of that copy.  A digest seen more than once is only a *hit*: the full bytes
of the hit documents are then compared, so two different texts never merge,
even if their digests were equal.

Hits are picked out with a filter of fixed size, so the texts of all other documents
are never moved.  When it fills up it lets more documents through to the comparison,
which is exact for any of them.

Texts are equal when identical after each run of ASCII white space becomes one
space; a NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.sources.scratch import Scratch

_FILTER_WORDS = 1 << 19
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@contextmanager
def _disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, with memory bounded per executor."""
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def seen_texts(spark: SparkSession, landed: str, state_dir: str) -> DataFrame:
    """Take in the key files landed since the last call and return what is known per digest.

    ``landed`` is a folder of Parquet rows (doc_id, digest, content_file);
    ``state_dir`` keeps the stream's checkpoint and the updated digests of each
    batch, and must be the same for every call on one corpus.  Returns one row
    per digest: digest, first_id (smallest id), first_file (the file holding
    that copy) and copies.
    """
    schema = spark.read.parquet(landed).schema
    updates = f"{state_dir}/updates"

    def keep_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    known = (
        spark.readStream.schema(schema).parquet(landed)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min_by("content_file", "doc_id").alias("first_file"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    with _disk_backed_state(spark):
        query = (
            known.writeStream.outputMode("update").foreachBatch(keep_updates)
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return (
        spark.read.parquet(updates)
        .groupBy("digest")
        .agg(
            F.min("first_id").alias("first_id"),
            F.max_by("first_file", "batch").alias("first_file"),
            F.max("copies").alias("copies"),
        )
    )


def _filter_place(digest: Column) -> tuple[Column, Column]:
    """Word and bit of a digest in the filter."""
    hashed = F.xxhash64(digest)
    return hashed.bitwiseAND(F.lit(_FILTER_WORDS - 1)), F.shiftrightunsigned(hashed, 50).bitwiseAND(F.lit(63)).cast("int")


def _mark_hits(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with a column hit: True for every digest seen more than once, and rarely for others."""
    word, bit = _filter_place(F.col("digest"))
    repeated = known.where("copies > 1").select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
    # at most _FILTER_WORDS rows, however many digests there are
    words = repeated.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    placed = rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(words), "word", "left")
    return placed.withColumn("hit", F.coalesce(F.expr("getbit(bits, bit) = 1"), F.lit(False))).drop("word", "bit", "bits")


def _known_texts(docs: DataFrame, scratch: Scratch, digest_chars: int) -> tuple[DataFrame, DataFrame]:
    """The landed keys of the documents, and what the stream knows of each digest."""
    keys = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), F.input_file_name().alias("content_file"))
    landed = scratch.store(keys.withColumn("digest", F.left("text_sha256", F.lit(digest_chars))), "landed")
    known = seen_texts(docs.sparkSession, scratch.path("landed"), scratch.path("state"))
    return landed, scratch.store(known, "known")


def _compare_hits(docs: DataFrame, known: DataFrame, scratch: Scratch, digest_chars: int) -> tuple[DataFrame, DataFrame]:
    """The documents that no other can equal, and the hits with keep_id, group_size and kept.

    Both have a struct ``row`` with all columns of the document and its text_sha256.
    In each group of equal texts exactly one row is kept: the one with the smallest
    doc_id; NULL ids come last.
    """
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col("text")).alias("body")).withColumn("text_sha256", F.sha2("body", 256))
    marked = _mark_hits(rows.withColumn("digest", F.left("text_sha256", F.lit(digest_chars))), known)
    hits = scratch.store(marked.where("hit").select("row", "body", "text_sha256", F.monotonically_increasing_id().alias("place")), "hits")
    groups = scratch.store(
        hits.groupBy("text_sha256", "body").agg(
            F.min("row.doc_id").alias("keep_id"),
            F.coalesce(F.min_by("place", "row.doc_id"), F.min("place")).alias("keep_place"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "groups",
    )
    decided = hits.join(groups, ["text_sha256", "body"]).select(
        "row", "text_sha256", "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept")
    )
    return marked.where("not hit").select("row", "text_sha256"), decided


def copy_report(docs: DataFrame, digest_chars: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Every input row gives a row, repeated rows included; an empty table gives an
    empty result.  ``digest_chars`` is how much of the SHA-256 digest the state keeps;
    fewer characters save state and cost more comparisons, never a wrong result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    docs = docs.select("doc_id", "text")
    landed, known = _known_texts(docs, scratch, digest_chars)
    _, hits = _compare_hits(docs, known, scratch, digest_chars)
    alone = _mark_hits(landed, known).where("not hit").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return alone.unionByName(hits.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, all columns kept as they are."""
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    _, known = _known_texts(docs, scratch, 64)
    alone, hits = _compare_hits(docs, known, scratch, 64)
    return alone.select("row.*").unionByName(hits.where("kept").select("row.*"))
