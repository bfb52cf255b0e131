"""Star schema: category, company, location and date dimensions, the posting
fact table and the disclosure-by-category report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.config import (
    CALENDAR_END,
    CALENDAR_START,
    DEFAULT_BUILT_AT,
    NON_OCCUPATION_CLASSES,
    OCCUPATION,
)
from vacancy_analytics.functions import salary_bounds_available, salary_mid, salary_range_width

FACT_COLUMNS = [
    "job_id", "job_title", "redirect_url", "category_key", "company_key", "location_key",
    "posted_date_key", "salary_min", "salary_max", "salary_mid", "salary_bounds_available",
    "salary_range_width", "is_salary_disclosed", "is_salary_predicted", "currency",
    "contract_type", "contract_time", "ingested_at_utc", "built_at",
]

LOCATION_COLUMNS = [
    "location_key", "country_code", "country_name", "area_level_2", "area_level_3",
    "area_level_4", "granularity_level", "lowest_level_name", "location_path",
]


def tag_type(tag: F.Column, is_listed: F.Column) -> F.Column:
    """Class of a category tag.

    The non-occupation tags have fixed classes; every other tag of the searched
    list is an occupation; a tag outside the list has no class.
    """
    expr = None
    for t, cls in NON_OCCUPATION_CLASSES.items():
        expr = F.when(tag == t, F.lit(cls)) if expr is None else expr.when(tag == t, F.lit(cls))
    return expr.when(is_listed, F.lit(OCCUPATION))


def classify_categories(df: DataFrame, key: str, search_categories: DataFrame) -> DataFrame:
    """Add ``tag_type`` for the tag held in column ``key``.

    The searched list is a small lookup; Spark broadcasts it when its size
    estimate is under the broadcast threshold and shuffles otherwise.
    """
    listed = search_categories.select(F.col("tag").alias("_listed_tag")).dropDuplicates()
    joined = df.join(listed, df[key] == listed["_listed_tag"], "left")
    return joined.withColumn("tag_type", tag_type(F.col(key), F.col("_listed_tag").isNotNull())).drop(
        "_listed_tag"
    )


def dim_category(category_pulls: DataFrame, search_categories: DataFrame) -> DataFrame:
    """One row per recovered category pull, with its class."""
    keyed = category_pulls.select(
        F.col("category_tag").alias("category_key"),
        "category_label",
        "reported_mean_salary",
        "reported_total_count",
    )
    return classify_categories(keyed, "category_key", search_categories).select(
        "category_key", "category_label", "reported_mean_salary", "reported_total_count", "tag_type"
    )


def dim_company(stg: DataFrame) -> DataFrame:
    """One row per employer key; the name is the greatest spelling in code-point order."""
    return stg.groupBy("company_key").agg(F.max("company_name").alias("company_name"))


def dim_location(stg: DataFrame) -> DataFrame:
    """Distinct flattened place hierarchies; the key can repeat across country codes."""
    path = F.concat_ws(" > ", "country_name", "area_level_2", "area_level_3", "area_level_4")
    return stg.select(*LOCATION_COLUMNS[:-1], path.alias("location_path")).distinct()


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day of [start, end) with its calendar attributes."""
    n_days = max((end - start).days, 0)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n_days, numPartitions=1).select(day.alias("d"))
    dow = (F.dayofweek("d") - 1).cast("long")
    return days.select(
        F.col("d").cast("timestamp_ntz").alias("full_date"),
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("int").alias("date_key"),
        F.dayofmonth("d").cast("long").alias("day_of_month"),
        F.month("d").cast("long").alias("month_of_year"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.quarter("d").cast("long").alias("quarter_of_year"),
        F.year("d").cast("long").alias("year_number"),
        dow.alias("day_of_week"),
        F.date_format("d", "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def fct_postings(stg: DataFrame, built_at: dt.datetime = DEFAULT_BUILT_AT) -> DataFrame:
    """The posting fact table, one row per staged posting; a projection, no shuffle."""
    lo, hi = F.col("salary_min"), F.col("salary_max")
    return stg.select(
        "job_id",
        "job_title",
        "redirect_url",
        F.col("category_tag").alias("category_key"),
        "company_key",
        "location_key",
        F.col("date_key").alias("posted_date_key"),
        "salary_min",
        "salary_max",
        salary_mid(lo, hi).alias("salary_mid"),
        salary_bounds_available(lo, hi).alias("salary_bounds_available"),
        salary_range_width(lo, hi).alias("salary_range_width"),
        (~F.col("is_salary_predicted")).alias("is_salary_disclosed"),
        "is_salary_predicted",
        "currency",
        "contract_type",
        "contract_time",
        "ingested_at_utc",
        F.lit(built_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("built_at"),
    )


def disclosure_counts(fct: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: fact rows ``n``, non-NULL flags ``m`` and disclosed flags ``d``.

    ``d`` is NULL when no flag is non-NULL, as a SQL sum over nothing.
    """
    flag = F.col("is_salary_disclosed").cast("int")
    return fct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(flag).alias("m"),
        F.sum(flag).alias("d"),
    )


def disclosure_by_category_rows(categories: DataFrame, fct: DataFrame) -> DataFrame:
    """Disclosure per (category_key, category_label) row of ``categories``.

    Each category row joins every fact row of its key; one with no fact rows
    counts as one posting with a NULL flag.  The facts are aggregated per key
    first, so only one small row per category crosses the shuffle instead of
    the whole fact table.
    """
    return disclosure_from_counts(categories, disclosure_counts(fct, ["category_key"]))


def disclosure_from_counts(categories: DataFrame, per_key: DataFrame) -> DataFrame:
    """The flagship arithmetic from per-key counts (category_key, n, m, d)."""
    joined = categories.join(per_key, "category_key", "left")
    return joined.groupBy("category_key", "category_label").agg(
        F.sum(F.coalesce(F.col("n"), F.lit(1))).cast("long").alias("postings"),
        F.sum("d").cast("long").alias("disclosed"),
        F.try_divide(F.sum("d").cast("double"), F.sum("m").cast("double")).alias("disclosure_rate"),
    )


def agg_disclosure_by_category(dim_cat: DataFrame, fct: DataFrame) -> DataFrame:
    """Flagship report: postings, disclosed postings and disclosure rate per occupation.

    A tag with several recovered pulls counts its postings once per pull; the
    rate is unchanged.
    """
    occupations = dim_cat.where(F.col("tag_type") == OCCUPATION).select("category_key", "category_label")
    return disclosure_by_category_rows(occupations, fct).select(
        "category_label", "postings", "disclosed", "disclosure_rate"
    )


def agg_disclosure_latest_pulls(latest_pulls: DataFrame, fct: DataFrame, search_categories: DataFrame) -> DataFrame:
    """The flagship report with each category's latest statistics only, one row per tag."""
    keyed = latest_pulls.select(F.col("category_tag").alias("category_key"), "category_label")
    occupations = classify_categories(keyed, "category_key", search_categories).where(
        F.col("tag_type") == OCCUPATION
    )
    return disclosure_by_category_rows(occupations.select("category_key", "category_label"), fct).select(
        "category_label", "postings", "disclosed", "disclosure_rate"
    )
