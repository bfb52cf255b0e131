"""Joins with one key on most rows: right results, dealt over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import categories_df, countries_seed_df, raw_df, row
from vacancy_analytics.operators.level_join import level_left_join
from vacancy_analytics.operators.reports import star_join
from vacancy_analytics.plans.warehouse import Warehouse


@pytest.fixture
def shuffled_joins(spark):
    changes = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_hot_key_is_dealt_over_tasks(spark, shuffled_joins):
    keys = F.expr("case when id % 10 < 7 then 'hot' when id % 10 = 7 then null when id % 10 = 8 then 'unknown' else concat('k', id) end")
    rows = spark.range(5000).withColumn("key", keys)
    lookup = rows.where("key != 'unknown'").groupBy("key").agg(F.min("id").alias("first"))
    found = level_left_join(rows, lookup, "key", "id").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in found) == list(range(5000))
    for r in found:
        assert r.first == {"hot": 0, None: None, "unknown": None}.get(r.key, r.id)
    assert all(len({r.task for r in found if r.key == key}) == 8 for key in ("hot", None))
    assert level_left_join(rows.limit(0), lookup, "key", "id").count() == 0


def test_star_join_with_one_employer_on_most_rows(spark):
    raw = [row(job_id=str(i), company=" ACME" if i % 5 else f"Firm {i}", location_area='["UK","North"]' if i % 7 else '["UK"]') for i in range(40)]
    raw += [row(job_id="40", company=None, category_tag="graduate-jobs", created="2026-06-03T00:00:00Z")]
    found = {r.job_id: r for r in star_join(Warehouse(raw_df(spark, raw), categories_df(spark), countries_seed_df(spark))).collect()}
    assert len(found) == 41
    for i in range(40):
        r = found[str(i)]
        assert r.company_key == r.company_name.strip().lower() == ("acme" if i % 5 else f"firm {i}")
        assert r.country_code == "gb" and ("North" in r.location_path) == bool(i % 7)
        assert (r.posted_date_key, str(r.full_date)[:10], r.day_name, r.salary_mid) == (20260601, "2026-06-01", "Monday", 35000.0)
    assert found["40"].tag_type != found["0"].tag_type and found["40"].posted_date_key == 20260603
