"""Loads into the stored raw table: stopped, repeated, corrected and mixed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vacancy_analytics import jobs
from vacancy_analytics.plans.load import load_errors, load_pages, new_postings, store_load
from vacancy_analytics.schemas import RAW_COLUMNS
from vacancy_analytics.sources.tables import read_raw_postings, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.select(*RAW_COLUMNS).collect())


@pytest.fixture
def landed(spark):
    names = ("search_pages", "search_countries", "search_categories")
    return [read_table(spark, data_dir("odd"), name) for name in names]


@pytest.fixture
def raw_path():
    return os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw_postings")


def test_a_stopped_load_adds_nothing_and_a_repeated_one_replaces_itself(spark, landed, raw_path):
    stored = read_table(spark, data_dir("odd"), "raw_postings")
    store_load(stored, raw_path, "before")
    expected = _rows(jobs.ingest_search_pages(spark, data_dir("odd")))
    pages, *lists = landed
    damaged = F.when(F.col("page") == 2, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("body"))
    with pytest.raises(PySparkException):
        load_pages(spark, pages.withColumn("body", damaged), *lists, raw_path, "one")
    assert _rows(read_raw_postings(spark, raw_path)) == _rows(stored)
    for load_id, added in (("one", len(expected)), ("one", len(expected)), ("two", 0)):
        assert load_pages(spark, *landed, raw_path, load_id).rows_added == added
        assert _rows(read_raw_postings(spark, raw_path)) == sorted(_rows(stored) + expected)
    assert load_errors(spark, raw_path, "one").count() == jobs.ingest_load_errors(spark, data_dir("odd")).count()
