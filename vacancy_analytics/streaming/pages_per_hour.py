"""Landed and failed search pages per UTC hour and category, kept up to date as pages land.

Repeated landings count once: the stream is de-duplicated on the landing key
in the state store, then aggregated per (hour, category).  No watermark is
set, because pages landing days late must still count; the de-duplication
state therefore holds one small key per landing, which a RocksDB state store
keeps on disk at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancy_analytics.schemas import LANDING_KEY, SEARCH_PAGES
from vacancy_analytics.streaming.outputs import latest_batch, write_batch

_MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: F.Column) -> F.Column:
    """Start of the UTC hour of an instant, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def pages_per_hour(pages: DataFrame) -> DataFrame:
    """Per (hour, category): distinct landed pages and failed ones (batch or stream)."""
    failed = F.col("status").isNull() | (F.col("status") >= 400)
    return (
        pages.select(*LANDING_KEY, "fetched_at", failed.alias("failed"))
        .dropDuplicates(LANDING_KEY)
        .groupBy(utc_hour(F.col("fetched_at")).alias("window_start"), "category")
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("failed")).alias("failed"))
    )


def start_pages_per_hour(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming count; each micro-batch publishes the complete result."""
    reader = spark.readStream.schema(SEARCH_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = pages_per_hour(reader.parquet(source_dir))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: write_batch(df, output_dir, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_pages_per_hour(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest complete result written by the streaming count."""
    folder = latest_batch(spark, output_dir)
    schema = "window_start timestamp, category string, pages bigint, failed bigint"
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
