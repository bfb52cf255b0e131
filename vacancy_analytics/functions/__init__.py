"""Column expressions shared by the jobs: cleaning, keys, times and measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from vacancy_analytics.functions.location import location_columns
from vacancy_analytics.functions.salary import salary_bounds_available, salary_mid, salary_range_width
from vacancy_analytics.functions.text import (
    clean,
    company_key,
    date_key,
    parse_posting_time,
    predicted_flag,
    requested_category,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    "clean",
    "company_key",
    "date_key",
    "location_columns",
    "parse_posting_time",
    "predicted_flag",
    "requested_category",
    "salary_bounds_available",
    "salary_mid",
    "salary_range_width",
    "utc_date",
    "utc_wall_clock",
]
