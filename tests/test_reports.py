"""Reports against brute-force versions computed in pandas from the fact rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.conftest import data_dir
from vacancy_analytics.operators import reports
from vacancy_analytics.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse.from_folder(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def fct(w):
    return w.fct_postings.toPandas()


def _rows(df):
    return sorted(map(repr, df.collect()))


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_exact_quantiles(w, fct):
    got = {r.category_key: (r.n, r.p25, r.p50, r.p75) for r in reports.salary_quantiles_by_category(w.fct_postings).collect()}
    expected = {}
    for key, grp in fct[fct.salary_mid.notna()].groupby(fct.category_key.fillna("<null>"), dropna=False):
        xs = sorted(grp.salary_mid)
        n = len(xs)
        pick = [xs[max(math.ceil(q * n), 1) - 1] for q in (0.25, 0.5, 0.75)]
        expected[None if key == "<null>" else key] = (n, *pick)
    assert got == expected


def test_approx_quantiles_within_rank_error(w, fct):
    got = reports.approx_salary_quantiles_by_category(w.fct_postings).collect()
    for r in got:
        grp = fct[(fct.category_key == r.category_key) if r.category_key is not None else fct.category_key.isna()]
        xs = sorted(grp.salary_mid.dropna())
        n = len(xs)
        assert r.n == n
        for q, v in zip((0.25, 0.5, 0.75), (r.p25, r.p50, r.p75)):
            lo_rank = xs.index(v) + 1
            hi_rank = n - xs[::-1].index(v)
            assert hi_rank >= math.floor((q - 0.01) * n) and lo_rank <= math.ceil((q + 0.01) * n)


def test_top_companies_per_category_keeps_ties(w, fct):
    got = {(r.category_key, r.company_key): (r.rank, r.postings) for r in reports.top_companies_per_category(w.fct_postings, 3).collect()}
    known = fct[fct.company_key != "__UNKNOWN__"]
    counts = known.groupby([known.category_key.fillna("<null>"), "company_key"]).size().reset_index(name="n")
    expected = {}
    for cat, grp in counts.groupby("category_key"):
        for _, r in grp.iterrows():
            rank = 1 + int((grp.n > r.n).sum())
            if rank <= 3:
                expected[(None if cat == "<null>" else cat, r.company_key)] = (rank, int(r.n))
    assert got == expected


def test_concentration(w, fct):
    got = {r.category_key: r for r in reports.company_concentration_by_category(w.fct_postings).collect()}
    known = fct[fct.company_key != "__UNKNOWN__"]
    for cat, grp in known.groupby(known.category_key.fillna("<null>")):
        shares = grp.company_key.value_counts() / len(grp)
        r = got[None if cat == "<null>" else cat]
        assert r.postings == len(grp) and r.companies == len(shares)
        assert r.top_share == pytest.approx(shares.max()) and r.hhi == pytest.approx((shares**2).sum())


def test_disclosure_overall(w, fct):
    r = reports.disclosure_overall(w.fct_postings).first()
    pred = fct.is_salary_predicted
    assert (r.postings, r.disclosed, r.predicted, r.unknown_flag) == (
        len(fct), int(pred.eq(False).sum()), int(pred.eq(True).sum()), int(pred.isna().sum())
    )


def test_postings_per_day_and_rolling(w, fct):
    per_day = reports.postings_per_day(w.fct_postings, w.dim_date)
    days = per_day.toPandas().sort_values("date_key").reset_index(drop=True)
    assert len(days) == 365
    in_cal = fct[fct.posted_date_key.isin(days.date_key)]
    assert days.postings.sum() == len(in_cal)
    rolled = reports.rolling_7day_postings(per_day).toPandas().sort_values("date_key").reset_index(drop=True)
    expected = days.postings.rolling(7, min_periods=1).sum()
    assert list(rolled.postings_7d) == list(expected.astype(int))
    assert list(rolled.days_in_window[:8]) == [1, 2, 3, 4, 5, 6, 7, 7]


def test_title_terms_each_counted_once_per_row(spark):
    from vacancy_analytics.schemas import RAW_POSTINGS

    rows = [
        {"job_id": "1", "title": "Care Assistant – Care Home", "category_tag": "a"},
        {"job_id": "2", "title": "care ASSISTANT", "category_tag": "a"},
        {"job_id": "3", "title": "Nurse (Nights) 2", "category_tag": "a"},
        {"job_id": "4", "title": None, "category_tag": "a"},
    ]
    df = spark.createDataFrame([tuple(r.get(c) for c in RAW_POSTINGS.fieldNames()) for r in rows], RAW_POSTINGS)
    got = {(r.term, r.rows, r.rank) for r in reports.title_term_frequency(df, 2).collect()}
    assert got == {("care", 2, 1), ("assistant", 2, 1)}


def test_quarantine_reasons_in_rule_order(spark):
    from tests.rows import raw_df, row

    rows = [
        row(job_id="1"),
        row(job_id=" 1", salary_min=50000.0, created="soon"),
        row(job_id="2", salary_is_predicted=" 1", category_tag=None, created=None),
        row(job_id="3", salary_is_predicted=None),
    ]
    got = {r.job_id: r.reasons for r in reports.quarantine_invalid_postings(raw_df(spark, rows)).collect()}
    assert got == {
        "1": ["duplicate_job_id"],
        " 1": ["salary_order", "bad_created", "duplicate_job_id"],
        "2": ["null_category_tag", "bad_salary_is_predicted", "null_created"],
        "3": ["null_salary_is_predicted"],
    }


def test_salary_outliers(spark):
    from tests.rows import raw_df, row

    rows = [
        row(job_id="1"),
        row(job_id="2", salary_min=40000.0, salary_max=30000.0),
        row(job_id="3", salary_min=12.5, salary_max=None),
        row(job_id="4", salary_min=1250000.0, salary_max=1250000.0),
        row(job_id="5", salary_min=None, salary_max=None),
    ]
    got = {r.job_id: r.reasons for r in reports.salary_outliers(raw_df(spark, rows)).collect()}
    assert got == {"2": ["inverted"], "3": ["below_1000"], "4": ["above_500000"]}


def test_scope_filter(spark):
    import datetime as dt

    from tests.rows import categories_df, raw_df, row
    from vacancy_analytics.schemas import SEARCH_COUNTRIES

    rows = [
        row(job_id="1", created="2027-04-15T00:00:00Z"),
        row(job_id="2", created="2027-03-01T00:00:00Z"),
        row(job_id="3", created="2027-04-15", country="GB"),
        row(job_id="4", created="2027-04-01T00:00:00Z"),
        row(job_id="5", created="2027-04-20", search_params='{"category":"nope"}'),
        row(job_id="6", created="junk"),
    ]
    countries = spark.createDataFrame([("gb", 0), ("ie", 1)], SEARCH_COUNTRIES)
    out = reports.filter_search_scope(
        raw_df(spark, rows), countries, categories_df(spark), as_of=dt.datetime(2027, 5, 1, tzinfo=dt.timezone.utc)
    )
    assert sorted(r.job_id for r in out.collect()) == ["1", "4"]


def test_salary_band_by_location_depth_against_pandas(w):
    got = {r["granularity_level"]: tuple(r)[1:] for r in reports.salary_band_by_location_depth(w.stg_postings).collect()}
    stg = w.stg_postings.select("granularity_level", "salary_min", "salary_max").toPandas()
    stg["mid"] = (stg["salary_min"] + stg["salary_max"]) / 2.0
    expected = {}
    for level, g in stg.dropna(subset=["mid"]).groupby("granularity_level"):
        xs = sorted(g["mid"])
        n = len(xs)
        expected[level] = (n, *[xs[max(math.ceil(q * n), 1) - 1] for q in (0.25, 0.5, 0.75)])
    assert got == expected
