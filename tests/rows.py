"""Small hand-made raw rows for the tests (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from vacancy_analytics.schemas import RAW_POSTINGS, SEARCH_CATEGORIES, COUNTRY_CODES

TAGS = [
    "accounting-finance-jobs", "it-jobs", "sales-jobs", "customer-services-jobs", "engineering-jobs",
    "hr-jobs", "healthcare-nursing-jobs", "hospitality-catering-jobs", "pr-advertising-marketing-jobs",
    "logistics-warehouse-jobs", "teaching-jobs", "trade-construction-jobs", "admin-jobs", "legal-jobs",
    "creative-design-jobs", "graduate-jobs", "retail-jobs", "consultancy-jobs", "manufacturing-jobs",
    "scientific-qa-jobs", "social-work-jobs", "travel-jobs", "energy-oil-gas-jobs", "property-jobs",
    "charity-voluntary-jobs", "domestic-help-cleaning-jobs", "maintenance-jobs", "part-time-jobs",
    "other-general-jobs", "unknown",
]

BASE = {
    "job_id": "1",
    "title": "Analyst",
    "company": "Acme",
    "location_display": "Armley, Leeds",
    "location_area": '["UK","North","Leeds","Armley"]',
    "latitude": 53.8,
    "longitude": -1.6,
    "category_tag": "it-jobs",
    "category_label": "IT Jobs",
    "salary_min": 30000.0,
    "salary_max": 40000.0,
    "salary_is_predicted": "0",
    "contract_time": "full_time",
    "contract_type": "permanent",
    "created": "2026-06-01T12:00:00Z",
    "description": "text",
    "redirect_url": "https://example.com/ad",
    "country": "gb",
    "page": 1,
    "search_params": '{"category":"it-jobs"}',
    "mean": 50000.0,
    "count": 1000,
    "ingested_at": dt.datetime(2026, 6, 2, 0, 0, tzinfo=dt.timezone.utc),
}


def row(**changes) -> dict:
    r = dict(BASE)
    r.update(changes)
    return r


def clean_set() -> list[dict]:
    """Five rows: the base row and four variations of it."""
    return [
        row(job_id="1"),
        row(job_id="2", company=" ACME ", location_area='["UK"]', salary_is_predicted="1", salary_min=None),
        row(
            job_id="3",
            company="  ",
            location_area='["UK","North","Leeds","Armley","Street"]',
            salary_max=None,
            created="2026-06-01T23:30:00-02:00",
        ),
        row(job_id="4", salary_min=None, salary_max=None, contract_time=None, contract_type=None, title=""),
        row(job_id="5", category_tag="graduate-jobs", category_label="Graduate Jobs"),
    ]


def raw_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_POSTINGS.fieldNames()) for r in rows], RAW_POSTINGS)


def categories_df(spark):
    return spark.createDataFrame([(t, i) for i, t in enumerate(TAGS)], SEARCH_CATEGORIES)


def countries_seed_df(spark):
    return spark.createDataFrame([("gb", "UK")], COUNTRY_CODES)
