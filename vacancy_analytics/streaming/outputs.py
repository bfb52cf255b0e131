"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes into a folder named by its batch id with mode
``overwrite``, so a batch replayed after a failure replaces its own earlier
attempt instead of adding to it; together with the query's checkpoint this
gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.sources import files


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch-{batch_id:012d}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def finished_batches(spark: SparkSession, base: str) -> list[str]:
    """Folders of the batches written to the end, oldest first."""
    return [f for f in files.list_folders(spark, base) if files.exists(spark, f"{f}/_SUCCESS")]


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """Union of every finished batch under ``base`` (empty if none)."""
    folders = finished_batches(spark, base)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def latest_batch(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest finished batch under ``base``."""
    return next(reversed(finished_batches(spark, base)), None)
