"""Intermediate tables of one job run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.sources import files
from vacancy_analytics.sources.tables import fresh_work_dir


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one run.

    Storing a table cuts its lineage and keeps its rows readable after the
    loss of any executor.  :meth:`drop` removes only tables this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = fresh_work_dir(spark, job)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return a plan that reads it."""
        df.write.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table written by :meth:`store` that no later step reads."""
        if name in self._written:
            self._written.remove(name)
            files.delete(self.spark, self.path(name))
