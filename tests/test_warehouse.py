"""The staged relation, the star schema and the flagship report on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import categories_df, clean_set, countries_seed_df, raw_df, row
from vacancy_analytics import jobs
from vacancy_analytics.operators import quality
from vacancy_analytics.plans.warehouse import Warehouse


def _w(spark, rows):
    return Warehouse(raw_df(spark, rows), categories_df(spark), countries_seed_df(spark))


def test_flagship_on_clean_set(spark):
    w = _w(spark, clean_set())
    assert [tuple(r) for r in w.agg_disclosure_by_category.collect()] == [("IT Jobs", 4, 3, 0.75)]


def test_staged_columns_on_clean_set(spark):
    w = _w(spark, clean_set())
    stg = {r.job_id: r for r in w.stg_postings.collect()}
    assert len(w.stg_postings.columns) == 26
    one, two, three, four = stg["1"], stg["2"], stg["3"], stg["4"]
    assert one.company_key == "acme" and one.granularity_level == 4 and one.lowest_level_name == "Armley"
    assert one.location_key == "60c567afe4795a40a01009cf08c9b318"
    assert one.date_key == 20260601 and one.currency == "GBP"
    assert two.company_key == "acme" and two.granularity_level == 1
    assert two.location_key == "be6d4dbaec9e3af7617e0a728f4fff5c"
    assert (two.area_level_2, two.area_level_3, two.area_level_4) == ("__UNKNOWN__",) * 3
    assert three.company_key == "__UNKNOWN__" and three.location_key == one.location_key
    assert three.date_key == 20260602
    assert four.job_title is None
    assert one.posted_at_utc == dt.datetime(2026, 6, 1, 12, 0)
    assert three.posted_at_utc == dt.datetime(2026, 6, 2, 1, 30)


def test_fact_measures(spark):
    w = _w(spark, clean_set())
    fct = {r.job_id: r for r in w.fct_postings.collect()}
    assert (fct["1"].salary_mid, fct["1"].salary_range_width, fct["1"].salary_bounds_available) == (35000.0, 10000.0, "both")
    assert (fct["2"].salary_mid, fct["2"].salary_bounds_available, fct["2"].is_salary_disclosed) == (None, "max_only", False)
    assert fct["3"].salary_bounds_available == "min_only"
    assert fct["4"].salary_bounds_available == "none" and fct["4"].is_salary_disclosed is True
    assert w.fct_postings.columns[-1] == "built_at"


def test_dimensions(spark):
    w = _w(spark, clean_set())
    assert sorted(map(tuple, w.dim_company.collect()), key=repr) == sorted(
        [("acme", "Acme"), ("__UNKNOWN__", None)], key=repr
    )
    assert w.dim_location.count() == 2
    paths = {r.location_path for r in w.dim_location.collect()}
    assert "UK > __UNKNOWN__ > __UNKNOWN__ > __UNKNOWN__" in paths
    cal = w.dim_date
    assert cal.count() == 365
    assert cal.where(F.col("is_weekend")).count() == 104
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.day_of_week, first.day_name, first.month_name) == (20260501, 5, "Friday", "May")


def test_all_checks_pass_on_clean_set(spark):
    w = _w(spark, clean_set())
    res = quality.evaluate(quality.all_checks(), {"raw_postings": w.raw, **w.relations()}).collect()
    assert len(res) == 67
    assert [r for r in res if not r.passed] == []


def test_repeated_statistics_multiply_flagship(spark):
    rows = clean_set() + [row(job_id="6", count=1001)]
    w = _w(spark, rows)
    assert [tuple(r) for r in w.agg_disclosure_by_category.collect()] == [("IT Jobs", 10, 8, 0.8)]
    latest = [tuple(r) for r in w.agg_disclosure_latest_pulls.collect()]
    assert latest == [("IT Jobs", 5, 4, 0.8)]


def test_blank_flag_counts_as_posting_outside_rate(spark):
    w = _w(spark, clean_set() + [row(job_id="6", salary_is_predicted="")])
    assert [tuple(r) for r in w.agg_disclosure_by_category.collect()] == [("IT Jobs", 5, 3, 0.75)]


def test_unreadable_flag_fails_the_job(spark):
    w = _w(spark, clean_set() + [row(job_id="6", salary_is_predicted="maybe")])
    with pytest.raises(Exception):
        w.fct_postings.select("is_salary_predicted").collect()


def test_invalid_location_json_fails_the_job(spark):
    w = _w(spark, clean_set() + [row(job_id="6", location_area="[oops")])
    with pytest.raises(Exception):
        w.stg_postings.select("location_key").collect()


def test_odd_location_levels(spark):
    w = _w(spark, [row(job_id="7", location_area='["UK","","Leeds"]'), row(job_id="8", location_area="[]")])
    stg = {r.job_id: r for r in w.stg_postings.collect()}
    assert (stg["7"].granularity_level, stg["7"].lowest_level_name) == (2, "Leeds")
    assert (stg["8"].granularity_level, stg["8"].country_name) == (0, None)


@pytest.mark.parametrize(
    "changes, failing",
    [
        ({"count": 1001}, {("stg_category_pulls", "unique"), ("dim_category", "unique")}),
        ({"salary_is_predicted": ""}, {("raw_postings", "accepted_values"), ("stg_postings", "not_null")}),
        ({"salary_min": 50000.0}, {("raw_postings", "expression")}),
        ({"created": "soon"}, {("stg_postings", "not_null")}),
        (
            {"location_area": "[]"},
            {("stg_postings", "accepted_values"), ("stg_postings", "not_null"), ("dim_location", "country_mapping")},
        ),
        ({"country": "us"}, {("dim_location", "unique"), ("dim_location", "country_mapping")}),
        ({"job_id": " 1"}, {("stg_postings", "unique")}),
        ({"category_tag": "new-jobs", "mean": 9999.0}, {("dim_category", "not_null"), ("stg_category_pulls", "accepted_range")}),
        ({"contract_time": "casual"}, {("stg_postings", "accepted_values")}),
    ],
)
def test_planted_faults_are_found(spark, changes, failing):
    w = _w(spark, clean_set() + [row(**{"job_id": "6", **changes})])
    res = quality.evaluate(quality.all_checks(), {"raw_postings": w.raw, **w.relations()}).collect()
    found = {(r.relation, r.check_kind) for r in res if not r.passed}
    assert found == failing


def test_posting_time_forms_do_not_depend_on_session_zone(spark):
    from vacancy_analytics.functions import parse_posting_time, utc_wall_clock

    cases = [
        ("2026-06-01T12:00:00Z", dt.datetime(2026, 6, 1, 12, 0)),
        (" 2026-06-01T23:30:00-02:00 ", dt.datetime(2026, 6, 2, 1, 30)),
        ("2026-06-01T00:30:00+01:00", dt.datetime(2026, 5, 31, 23, 30)),
        ("2026-05-21", dt.datetime(2026, 5, 21, 0, 0)),
        ("2026-05-21T08:15:00", dt.datetime(2026, 5, 21, 8, 15)),
        ("31/12/2026", None),
        ("N/A", None),
        ("soon", None),
        ("2024", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "created string, expected timestamp_ntz")
    for zone in ["UTC", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(utc_wall_clock(parse_posting_time(F.col("created"))).alias("t"), "expected").collect()
        assert [r.t for r in got] == [r.expected for r in got]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_clean_and_company_key(spark):
    from vacancy_analytics.functions import clean, company_key

    # Invented spellings: no-break and ideographic spaces, dotted capital I, final sigma.
    cases = [
        (" Acme Ltd　", "Acme Ltd", "acme ltd"),
        ("\tAcme\t", "\tAcme\t", "\tacme\t"),
        ("   ", None, "__UNKNOWN__"),
        ("İSTANBUL ΟΔΟΣ", "İSTANBUL ΟΔΟΣ", "istanbul οδοσ"),
        (None, None, "__UNKNOWN__"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(clean("s").alias("c")).select("c", company_key(F.col("c")).alias("k")).collect()
    assert [(r.c, r.k) for r in got] == [(c[1], c[2]) for c in cases]


def test_disclosure_change_by_company(spark):
    from vacancy_analytics.operators import reports

    june = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    august = dt.datetime(2026, 8, 5, tzinfo=dt.timezone.utc)
    # 23:30 at UTC-2 on 30 June is 01:30 UTC on 1 July.
    july_by_utc = dt.datetime(2026, 6, 30, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-2)))
    rows = [
        row(job_id="a1", company="Acme", ingested_at=june, salary_is_predicted="0"),
        row(job_id="a2", company=" ACME ", ingested_at=june, salary_is_predicted="1"),
        row(job_id="a3", company="Acme", ingested_at=august, salary_is_predicted="0"),
        row(job_id="b1", company="Beta", ingested_at=june),
        row(job_id="g1", company="Gamma", ingested_at=june, salary_is_predicted="1"),
        row(job_id="g2", company="Gamma", ingested_at=july_by_utc, salary_is_predicted=" "),
        row(job_id="u1", company="  ", ingested_at=june),
        row(job_id="u2", company=None, ingested_at=august),
    ]
    got = {r["company_key"]: r for r in reports.disclosure_change_by_company(_w(spark, rows).fct_postings).collect()}
    assert set(got) == {"acme", "gamma"}
    acme = got["acme"]
    assert (acme.load_months, acme.first_month, acme.first_postings, acme.first_rate) == (2, dt.date(2026, 6, 1), 2, 0.5)
    assert (acme.last_month, acme.last_postings, acme.last_rate, acme.rate_change) == (dt.date(2026, 8, 1), 1, 1.0, 0.5)
    gamma = got["gamma"]
    assert (gamma.first_rate, gamma.last_month, gamma.last_rate, gamma.rate_change) == (0.0, dt.date(2026, 7, 1), None, None)


def test_location_reports_on_hand_made_rows(spark, tmp_path):
    places = [("gb", '["UK","North"]'), ("ie", '["UK","North"]'), ("gb", '["UK","North"]'), ("gb", "[]"), (" ", '["UK"]')]
    raw = raw_df(spark, [row(job_id=str(i), country=c, location_area=a) for i, (c, a) in enumerate(places)])
    raw.write.parquet(f"{tmp_path}/raw_postings.parquet")
    categories_df(spark).write.parquet(f"{tmp_path}/search_categories.parquet")
    countries_seed_df(spark).write.parquet(f"{tmp_path}/country_codes.parquet")
    profile = {tuple(r) for r in jobs.location_granularity_profile(spark, str(tmp_path)).collect()}
    assert profile == {("gb", 2, 2), ("ie", 2, 1), ("gb", 0, 1), (None, 1, 1)}
    shared = [r.n_records for r in jobs.location_key_collisions(spark, str(tmp_path)).collect()]
    assert shared == [2]
