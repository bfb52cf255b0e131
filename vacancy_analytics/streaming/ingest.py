"""Loading search pages continuously as they land, with the batch load's rules.

Every micro-batch of landed pages is kept in a landing table, partitioned by stream,
batch and run, so that a batch reads only the runs it touches.  The pulls touched by the batch are then loaded from all their
landed pages with :func:`vacancy_analytics.plans.load.load_pages`, under a
load id derived from the stream and the batch id, so a replayed batch replaces its own rows
and a pull whose later pages arrive in a later batch is completed then.
Postings already stored are never appended again.

Unlike one batch load over everything, an advert id that first reaches the
raw table from a later pull keeps that row even if an earlier pull's pages
land afterwards: stored rows are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancy_analytics.plans.load import load_pages
from vacancy_analytics.schemas import PULL_KEY, SEARCH_PAGES
from vacancy_analytics.sources import files

_FILES_PER_RUN = 4


def stream_name(spark: SparkSession, checkpoint_dir: str) -> str:
    """The name of the stream with this checkpoint; a stream with a new checkpoint gets a new one."""
    path = f"{checkpoint_dir.rstrip('/')}/_stream_name"
    if not files.exists(spark, path):
        files.mkdirs(spark, checkpoint_dir)
        files.write_marker(spark, path, uuid.uuid4().hex)
    return files.read_marker(spark, path)


def _load_batch(
    batch: DataFrame,
    batch_id: int,
    stream: str,
    landing_dir: str,
    raw_path: str,
    search_countries: DataFrame,
    search_categories: DataFrame,
) -> None:
    spark = batch.sparkSession
    folder = f"{landing_dir.rstrip('/')}/stream={stream}/batch={batch_id}"
    # a run's pages go through a few tasks, so that it gets a few files and not one from every task
    share = F.pmod(F.xxhash64("country", "category"), F.lit(_FILES_PER_RUN))
    batch.repartition("run_id", share).write.mode("overwrite").partitionBy("run_id").parquet(folder)
    landed = spark.read.schema(SEARCH_PAGES).parquet(landing_dir).select(*SEARCH_PAGES.names)
    runs = [r[0] for r in batch.select("run_id").distinct().collect()]  # the few runs that landed pages just now
    in_runs = F.col("run_id").isin([r for r in runs if r is not None])
    landed = landed.where(in_runs | F.col("run_id").isNull() if None in runs else in_runs)
    pages = landed.join(batch.select(*PULL_KEY).distinct(), PULL_KEY, "left_semi")
    load_id = f"stream-{stream}-{batch_id:012d}"
    load_pages(spark, pages, search_countries, search_categories, raw_path, load_id)


def start_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    landing_dir: str,
    raw_path: str,
    search_countries: DataFrame,
    search_categories: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading landed pages from ``source_dir`` into the raw table at ``raw_path``."""
    stream = stream_name(spark, checkpoint_dir)
    reader = spark.readStream.schema(SEARCH_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(
            lambda df, batch_id: _load_batch(
                df, batch_id, stream, landing_dir, raw_path, search_countries, search_categories
            )
        )
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
