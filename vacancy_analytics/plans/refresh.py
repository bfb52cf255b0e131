"""Keeping stored derived tables up to date with new loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.operators import marts, staging
from vacancy_analytics.operators.history import daily_company_names, merge_daily_names, versions_from_days
from vacancy_analytics.schemas import RAW_POSTINGS
from vacancy_analytics.sources import files
from vacancy_analytics.sources.sinks import current_version, publish_version, read_published


def _finished_builds(spark: SparkSession, fact_dir: str) -> list[str]:
    """Builds whose fact rows were written to the end."""
    folders = files.list_folders(spark, f"{fact_dir.rstrip('/')}/builds")
    return [f for f in folders if files.exists(spark, f"{f}/facts/_SUCCESS")]


def read_fact_table(spark: SparkSession, fact_dir: str) -> DataFrame:
    """All finished builds of an incrementally maintained fact table; none yet read as an empty table."""
    nothing = marts.fct_postings(staging.stg_postings(spark.createDataFrame([], RAW_POSTINGS)))
    builds = [f"{f}/facts" for f in _finished_builds(spark, fact_dir)]
    return spark.read.schema(nothing.schema).parquet(*builds) if builds else nothing


def refresh_fact(spark: SparkSession, raw: DataFrame, fact_dir: str, built_at: dt.datetime) -> int:
    """Append fact rows for the raw rows that no finished build holds; return their number.

    Which rows are built is known by their stored advert ids, not by a time, so rows
    that arrive late or share a load time with built ones are never missed.  A build
    first lists its ids and then writes its facts; the end of that second write is what
    makes both count, so a refresh stopped anywhere is simply repeated.
    """
    ids = raw.select("job_id")
    built = [f"{f}/ids" for f in _finished_builds(spark, fact_dir)]
    if built:
        ids = ids.join(spark.read.schema(ids.schema).parquet(*built), "job_id", "left_anti")
    build = f"{fact_dir.rstrip('/')}/builds/build-{len(built):06d}-{uuid.uuid4().hex}"
    ids.distinct().write.parquet(f"{build}/ids")
    new_ids = spark.read.schema(ids.schema).parquet(f"{build}/ids")
    count = new_ids.count()
    if count:
        rows = raw.join(new_ids, "job_id", "left_semi")
        marts.fct_postings(staging.stg_postings(rows), built_at).write.parquet(f"{build}/facts")
    return count


def update_company_history(spark: SparkSession, new_raw: DataFrame, history_dir: str) -> DataFrame:
    """Merge one load into the published employer history and publish the result.

    The names per employer and day are stored beside the versions derived from them,
    so several loads of one day, and loads out of order, end like a full build.
    """
    days_dir = f"{history_dir.rstrip('/')}/days"
    days = daily_company_names(new_raw)
    if current_version(spark, days_dir):
        days = merge_daily_names(read_published(spark, days_dir), days)
    publish_version(days, days_dir)
    publish_version(versions_from_days(read_published(spark, days_dir)), history_dir)
    return read_published(spark, history_dir)
