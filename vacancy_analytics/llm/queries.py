"""Ready-to-run jobs of this subpackage: ``job(spark, data_folder) -> DataFrame``.

Each reads a whole table of the data folder, applies one operator with its
production parameters and returns one row per input row (or per piece or
match) with ids, positions and checksums instead of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.llm import (
    collocations,
    exact_dedup,
    language_id,
    merkle_log,
    nearest,
    pieces,
    repeats,
    sharding,
    simhash,
    token_files,
    toxicity,
    web_archive,
)
from vacancy_analytics.llm.folds import is_held_out
from vacancy_analytics.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash fingerprints."""
    return simhash.near_duplicate_report(_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_dedup.copy_report(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal size."""
    placed = sharding.shard_by_bytes(_table(spark, base_dir, "documents"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as compressed token files and read back."""
    return token_files.token_report(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, and whether its own label was held out."""
    found = language_id.identify_languages(_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its own label was held out."""
    scored = toxicity.score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as seekable web archives and read back."""
    return web_archive.archive_report(_table(spark, base_dir, "pages"), date="2027-01-01T00:00:00Z")


def text_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded into pieces of the most probable split, and decoded again."""
    return pieces.piece_report(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    return nearest.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against copies of which some are altered."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return merkle_log.manifest_report(_table(spark, base_dir, "documents"), altered)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return collocations.collocations(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses when passages of 400 bytes that stand elsewhere are taken out."""
    return repeats.repeat_report(_table(spark, base_dir, "documents"))
