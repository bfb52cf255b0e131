"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.schemas import RAW_POSTINGS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """The country lookup from a CSV file with a header row, or from Parquet."""
    reader = spark.read.schema(TABLE_SCHEMAS["country_codes"])
    return reader.option("header", True).csv(path) if path.endswith(".csv") else reader.parquet(path)


def read_raw_postings(spark: SparkSession, path: str) -> DataFrame:
    """The stored raw posting table; a table not yet created reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], RAW_POSTINGS)
    return spark.read.schema(RAW_POSTINGS).parquet(path).select(*RAW_POSTINGS.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark uses for it."""
    from vacancy_analytics.sources.files import exists

    return exists(spark, path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's stored tables, inside the cluster's shared checkpoint folder.

    The location comes from the session setting ``spark.checkpoint.dir`` so
    that every executor sees it; jobs never fall back to a machine-local
    temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
    return os.path.join(base.rstrip("/"), "vacancy_analytics", name)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under :func:`work_dir`."""
    import uuid

    return os.path.join(work_dir(spark, name), f"run-{uuid.uuid4().hex}")
