"""Streaming jobs end where the batch jobs end, across arrivals and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vacancy_analytics.plans.warehouse import Warehouse
from vacancy_analytics.sources.tables import read_table
from vacancy_analytics.streaming.disclosure import disclosure_report, start_disclosure_stream
from vacancy_analytics.streaming.pages_per_hour import pages_per_hour, read_pages_per_hour, start_pages_per_hour


def _repr_rows(df):
    return sorted(map(repr, df.collect()))


def test_pages_per_hour_survives_restart_and_late_pages(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-")
    pages = read_table(spark, folder, "search_pages")
    late = F.col("run_id") >= F.lit(100000)
    pages.where(late).repartition(2).write.parquet(f"{work}/landing/a")
    start_pages_per_hour(spark, f"{work}/landing/*", f"{work}/ck", f"{work}/out", max_files_per_trigger=1).awaitTermination()
    pages.where(~late).repartition(2).write.parquet(f"{work}/landing/b")
    pages.where(~late).limit(5).write.parquet(f"{work}/landing/c")
    start_pages_per_hour(spark, f"{work}/landing/*", f"{work}/ck", f"{work}/out", max_files_per_trigger=1).awaitTermination()
    assert _repr_rows(read_pages_per_hour(spark, f"{work}/out")) == _repr_rows(pages_per_hour(pages))


def test_streamed_disclosure_equals_batch_report(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-")
    raw = read_table(spark, folder, "raw_postings")
    part = F.pmod(F.xxhash64("job_id"), F.lit(3))
    for i in range(3):
        raw.where(part == i).write.parquet(f"{work}/landing/{i}")
        start_disclosure_stream(spark, f"{work}/landing/*", f"{work}/ck", f"{work}/state").awaitTermination()
    categories = read_table(spark, folder, "search_categories")
    batch = Warehouse.from_folder(spark, folder).agg_disclosure_by_category
    assert _repr_rows(disclosure_report(spark, f"{work}/state", categories)) == _repr_rows(batch)
