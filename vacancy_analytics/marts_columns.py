"""Column lists of derived tables that several jobs share."""

INCREMENTAL_FACT_COLUMNS = [
    "job_id", "category_key", "company_key", "location_key", "posted_date_key", "salary_mid",
    "is_salary_disclosed", "ingested_at_utc", "built_at",
]
