"""Plan shape: built-in expressions only, pruned scans, no shuffle in projections."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vacancy_analytics import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "agg_disclosure_by_category", "ingest_search_pages", "pull_page_budget", "fct_postings", "star_join",
        "salary_quantiles_by_category", "quality_report", "repost_clusters", "title_term_frequency",
    ],
)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_reads_only_needed_columns(spark):
    plan = _plan(jobs.agg_disclosure_by_category(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "raw_postings" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
        columns = {c.split(":")[0] for c in read.split(",")}
        assert columns <= {"category_tag", "category_label", "salary_is_predicted", "mean", "count"}


def test_staging_and_fact_do_not_shuffle(spark):
    for name in ["stg_postings", "fct_postings"]:
        assert "Exchange" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
