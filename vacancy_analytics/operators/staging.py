"""Staging: clean, parse and key the stored raw postings.

``stg_postings`` is a pure projection (one row out per row in, no shuffle).
``stg_category_pulls`` recovers the statistics each search reported from the
rows it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions import (
    clean,
    company_key,
    date_key,
    location_columns,
    parse_posting_time,
    predicted_flag,
    utc_wall_clock,
)
from vacancy_analytics.config import CURRENCY_BY_COUNTRY
from vacancy_analytics.functions.location import parse_area

STG_COLUMNS = [
    "salary_min", "salary_max", "company_name", "granularity_level", "lowest_level_name",
    "posted_at_utc", "location_key", "currency", "country_code", "country_name",
    "ingested_at_utc", "job_id", "job_title", "company_key", "location_display",
    "area_level_2", "area_level_3", "area_level_4", "category_tag", "category_label",
    "is_salary_predicted", "contract_time", "contract_type", "date_key",
    "job_description", "redirect_url",
]


def currency(country_code) -> F.Column:
    """Currency of a cleaned country code; 'UNKNOWN' for any other code."""
    expr = None
    for code, cur in CURRENCY_BY_COUNTRY.items():
        expr = (F.when(country_code == code, F.lit(cur)) if expr is None
                else expr.when(country_code == code, F.lit(cur)))
    return expr.otherwise(F.lit("UNKNOWN"))


def stg_postings(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The 26-column staged posting relation, one row per raw row.

    An unreadable salary flag or place list fails the job, or is NULL if not ``strict``.
    """
    parsed = raw.select(
        "*",
        parse_area(F.col("location_area"), strict).alias("_area"),
        parse_posting_time(F.col("created")).alias("_posted"),
    )
    loc = location_columns(F.col("_area"), F.col("country"))
    staged = parsed.select(
        "*",
        clean("company").alias("company_name"),
        utc_wall_clock(F.col("_posted")).alias("posted_at_utc"),
        *[v.alias(k) for k, v in loc.items()],
    )
    return staged.select(
        "salary_min",
        "salary_max",
        "company_name",
        "granularity_level",
        "lowest_level_name",
        "posted_at_utc",
        "location_key",
        currency(F.col("country_code")).alias("currency"),
        "country_code",
        "country_name",
        utc_wall_clock(F.col("ingested_at")).alias("ingested_at_utc"),
        clean("job_id").alias("job_id"),
        clean("title").alias("job_title"),
        company_key(F.col("company_name")).alias("company_key"),
        clean("location_display").alias("location_display"),
        "area_level_2",
        "area_level_3",
        "area_level_4",
        clean("category_tag").alias("category_tag"),
        clean("category_label").alias("category_label"),
        predicted_flag("salary_is_predicted", strict).alias("is_salary_predicted"),
        clean("contract_time").alias("contract_time"),
        clean("contract_type").alias("contract_type"),
        date_key(F.to_date(F.col("posted_at_utc"))).alias("date_key"),
        clean("description").alias("job_description"),
        clean("redirect_url").alias("redirect_url"),
    )


def stg_category_pulls(raw: DataFrame) -> DataFrame:
    """Distinct (reported mean, reported count, tag, label) over the raw rows.

    Each load stores its own statistics, so a tag usually has several rows;
    they are kept, not reduced.
    """
    return raw.select(
        F.col("mean").alias("reported_mean_salary"),
        F.col("count").alias("reported_total_count"),
        clean("category_tag").alias("category_tag"),
        clean("category_label").alias("category_label"),
    ).distinct()


def stg_category_pulls_latest(raw: DataFrame) -> DataFrame:
    """Per cleaned tag, the statistics of its most recent load.

    The winner has the latest ingested_at; ties go to the greatest count, then
    mean, then cleaned label, NULL lowest each time.  Computed as one
    aggregate of a struct, so it is combined map-side before the shuffle.
    """
    best = F.max(
        F.struct(
            F.col("ingested_at"),
            F.col("count").alias("count"),
            F.col("mean").alias("mean"),
            clean("category_label").alias("label"),
        )
    )
    return (
        raw.groupBy(clean("category_tag").alias("category_tag"))
        .agg(best.alias("w"))
        .select(
            "category_tag",
            F.col("w.mean").alias("reported_mean_salary"),
            F.col("w.count").alias("reported_total_count"),
            F.col("w.label").alias("category_label"),
        )
    )
