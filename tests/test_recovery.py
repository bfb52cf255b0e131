"""Loads, refreshes and checks that are stopped, mixed or fed damaged values."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import categories_df, clean_set, countries_seed_df, raw_df, row
from vacancy_analytics.functions import parse_posting_time
from vacancy_analytics.functions.location import parse_area
from vacancy_analytics.operators import quality
from vacancy_analytics.operators.components import connected_components
from vacancy_analytics.plans.load import load_pages
from vacancy_analytics.plans.refresh import read_fact_table, refresh_fact
from vacancy_analytics.plans.warehouse import Warehouse
from vacancy_analytics.schemas import SEARCH_PAGES
from vacancy_analytics.sources.scratch import Scratch
from vacancy_analytics.sources.tables import read_raw_postings
from vacancy_analytics.streaming.ingest import start_ingest_stream

LANDED = dt.datetime(2026, 6, 1, 6, tzinfo=dt.timezone.utc)


def _page(run, page, body, status=200):
    return (run, "gb", "it-jobs", page, LANDED, status, None, body)


def _body(*ids, **more):
    return json.dumps({"count": 40, "mean": 30000.5, "results": [{"id": str(i), "title": "Fitter"} for i in ids], **more})


def _lookups(spark):
    countries = spark.createDataFrame([("gb", 0)], "country_code string, position int")
    return countries, spark.createDataFrame([("it-jobs", 0)], "tag string, position int")


def test_mixed_loads_store_every_id_once_and_take_corrected_pages(spark):
    target = f"{tempfile.mkdtemp(prefix='loads-')}/raw"
    first = spark.createDataFrame([_page(1, 1, _body(1, 2, 3))], SEARCH_PAGES)
    second = spark.createDataFrame([_page(2, 1, _body(2, 3, 4))], SEARCH_PAGES)
    for pages, load_id in ((first, "a"), (second, "b"), (first, "a")):
        load_pages(spark, pages, *_lookups(spark), target, load_id)
        ids = sorted(r.job_id for r in read_raw_postings(spark, target).collect())
        assert ids == (["1", "2", "3"] if len(ids) == 3 else ["1", "2", "3", "4"])
    corrected = spark.createDataFrame([_page(1, 1, _body(1, 5))], SEARCH_PAGES)
    load_pages(spark, corrected, *_lookups(spark), target, "a")
    assert sorted(r.job_id for r in read_raw_postings(spark, target).collect()) == ["1", "4", "5"]


def test_two_streams_load_into_one_table(spark):
    work = tempfile.mkdtemp(prefix="streams-")
    for name, ids in (("a", (1, 2)), ("b", (2, 3))):
        spark.createDataFrame([_page(len(name), 1, _body(*ids))], SEARCH_PAGES).write.parquet(f"{work}/{name}")
        start_ingest_stream(
            spark, f"{work}/{name}", f"{work}/checkpoint-{name}", f"{work}/landed", f"{work}/raw", *_lookups(spark)
        ).awaitTermination()
    assert {r.job_id for r in read_raw_postings(spark, f"{work}/raw").collect()} >= {"1", "2"}
    assert read_raw_postings(spark, f"{work}/raw").groupBy("job_id").count().where("count > 1").count() == 0


def test_refresh_builds_late_rows_and_survives_a_stop(spark):
    times = [LANDED, LANDED + dt.timedelta(days=2), LANDED + dt.timedelta(days=1), LANDED + dt.timedelta(days=2)]
    rows = [row(job_id=str(i), ingested_at=t) for i, t in enumerate(times)]
    target = tempfile.mkdtemp(prefix="fact-")
    built = dt.datetime(2026, 7, 1)
    assert refresh_fact(spark, raw_df(spark, []), target, built) == 0
    assert read_fact_table(spark, target).count() == 0
    assert refresh_fact(spark, raw_df(spark, rows[:2]), target, built) == 2
    # a build that listed its ids and was stopped before its facts were written
    raw_df(spark, rows[2:]).select("job_id").write.parquet(f"{target}/builds/build-000001-stopped/ids")
    assert refresh_fact(spark, raw_df(spark, rows), target, built) == 2
    assert refresh_fact(spark, raw_df(spark, rows), target, built) == 0
    assert sorted(r.job_id for r in read_fact_table(spark, target).collect()) == ["0", "1", "2", "3"]


@pytest.mark.parametrize("damage", [{"salary_is_predicted": "2"}, {"location_area": "['UK'] junk"}])
def test_quality_report_counts_damage_instead_of_failing(spark, damage):
    raw = raw_df(spark, [*clean_set(), row(job_id="990", **damage)])
    w = Warehouse(raw, categories_df(spark), countries_seed_df(spark)).for_checks(Scratch(spark, "test"))
    report = quality.evaluate(quality.all_checks(), {"raw_postings": raw, **w.relations()}).collect()
    failed = {(r.relation, r.check_kind, r.column_name) for r in report if not r.passed}
    assert len(report) == 67
    if "salary_is_predicted" in damage:
        assert ("raw_postings", "accepted_values", "salary_is_predicted") in failed
    else:
        assert ("stg_postings", "not_null", "country_name") in failed


def test_where_limits_checks_of_every_kind(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    scope = {"where": lambda: F.col("k") == 2}
    checks = [quality.Check("t", "unique", "k", **scope), quality.Check("t", "accepted_values", "v", values=["b"], **scope)]
    assert all(r.passed for r in quality.evaluate(checks, {"t": df}).collect())


def test_times_and_places_are_read_strictly(spark):
    times = spark.createDataFrame([("2026-06-01T12:00:00Z",), ("2026-06-01T12:00:00Z\n",), ("2026-06-01\n",)], "t string")
    assert [r[0] is not None for r in times.select(parse_posting_time("t")).collect()] == [True, False, False]
    for text in ('["UK"] junk', "['UK','London']"):
        with pytest.raises(Exception, match="not JSON"):
            spark.createDataFrame([(text,)], "a string").select(parse_area(F.col("a"))).collect()


def test_long_chains_take_few_rounds(spark):
    scratch = Scratch(spark, "chain")
    found = connected_components(spark.range(300).selectExpr("id as src", "id + 1 as dst"), scratch)
    assert found.count() == 300 and found.where("root != 0").count() == 0
    assert int(next(iter(scratch._written)).split("-")[1]) <= 12
    assert connected_components(spark.range(0).selectExpr("id as src", "id as dst"), Scratch(spark, "none")).count() == 0
