"""Employer history merging, incremental fact refresh and the checked publish."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.rows import categories_df, clean_set, countries_seed_df, raw_df, row
from vacancy_analytics.operators.history import company_history, daily_company_names, merge_daily_names, versions_from_days
from vacancy_analytics.plans.publish import publish_warehouse
from vacancy_analytics.plans.refresh import read_fact_table, refresh_fact, update_company_history
from vacancy_analytics.plans.warehouse import Warehouse
from vacancy_analytics.sources.sinks import read_published


def _day(d):
    return dt.datetime(2026, 6, d, 6, 0, tzinfo=dt.timezone.utc)


def _history_rows():
    # Invented employer spellings across five load days.
    return [
        row(job_id="1", company="Acme", ingested_at=_day(1)),
        row(job_id="2", company="ACME", ingested_at=_day(1)),
        row(job_id="3", company="acme", ingested_at=_day(2)),
        row(job_id="4", company="acme", ingested_at=_day(3)),
        row(job_id="5", company="Acme", ingested_at=_day(4)),
        row(job_id="6", company="Beta", ingested_at=_day(4)),
        row(job_id="7", company=None, ingested_at=_day(5)),
    ]


def test_history_versions(spark):
    got = sorted(map(tuple, company_history(raw_df(spark, _history_rows())).collect()))
    assert got == [
        ("acme", "Acme", dt.date(2026, 6, 1), dt.date(2026, 6, 2), False),
        ("acme", "Acme", dt.date(2026, 6, 4), None, True),
        ("acme", "acme", dt.date(2026, 6, 2), dt.date(2026, 6, 4), False),
        ("beta", "Beta", dt.date(2026, 6, 4), None, True),
    ]


def test_merging_loads_in_order_equals_full_history(spark):
    rows = _history_rows()
    target = tempfile.mkdtemp(prefix="history-")
    for day in range(1, 6):
        load = raw_df(spark, [r for r in rows if r["ingested_at"] == _day(day)])
        update_company_history(spark, load, target)
    merged = sorted(map(tuple, read_published(spark, target).collect()))
    assert merged == sorted(map(tuple, company_history(raw_df(spark, rows)).collect()))
    first, rest = (daily_company_names(raw_df(spark, part)) for part in (rows[:1], rows[1:]))  # one day in two loads
    again = versions_from_days(merge_daily_names(first, rest))
    assert sorted(map(tuple, again.collect())) == merged


def test_incremental_refresh_appends_only_new_rows(spark):
    rows = [row(job_id=str(i), ingested_at=_day(i)) for i in range(1, 6)]
    fact_dir = tempfile.mkdtemp(prefix="fact-")
    b0, b1 = dt.datetime(2026, 6, 3), dt.datetime(2026, 7, 1)
    refresh_fact(spark, raw_df(spark, rows[:3]), fact_dir, b0)
    refresh_fact(spark, raw_df(spark, rows), fact_dir, b1)
    refresh_fact(spark, raw_df(spark, rows), fact_dir, b1)
    got = {r.job_id: r.built_at for r in read_fact_table(spark, fact_dir).collect()}
    assert got == {"1": b0, "2": b0, "3": b0, "4": b1, "5": b1}


def test_publish_when_checks_pass_and_refuse_when_they_fail(spark):
    target = tempfile.mkdtemp(prefix="warehouse-")
    w = Warehouse(raw_df(spark, clean_set()), categories_df(spark), countries_seed_df(spark))
    out = {r.relation: (r.row_count, r.published) for r in publish_warehouse(w, target).collect()}
    assert out["fct_postings"] == (5, True) and out["dim_date"] == (365, True) and len(out) == 9
    assert read_published(spark, target, "dim_location").count() == 2
    assert read_published(spark, f"{target}/quality_report").where(~F.col("passed")).count() == 0

    dirty = Warehouse(
        raw_df(spark, clean_set() + [row(job_id="6", salary_min=90000.0)]), categories_df(spark), countries_seed_df(spark)
    )
    refused = {r.relation: r.published for r in publish_warehouse(dirty, target).collect()}
    assert not any(refused.values())
    assert read_published(spark, target, "fct_postings").count() == 5
    forced = {r.relation: r.published for r in publish_warehouse(dirty, target, allow_failures=True).collect()}
    assert all(forced.values())
    assert read_published(spark, target, "fct_postings").count() == 6
