"""Dated history of each employer's representative name (one version per change)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.config import UNKNOWN
from vacancy_analytics.functions import clean, company_key, utc_date


def daily_company_names(raw: DataFrame) -> DataFrame:
    """(company_key, day, company_name): the greatest cleaned name per key and UTC load day."""
    name = clean("company")
    rows = raw.select(
        company_key(name).alias("company_key"),
        name.alias("company_name"),
        utc_date(F.col("ingested_at")).alias("day"),
    ).where(F.col("company_key") != UNKNOWN)
    return rows.groupBy("company_key", "day").agg(F.max("company_name").alias("company_name"))


def versions_from_days(days: DataFrame) -> DataFrame:
    """Collapse consecutive days with the same name into versions.

    The windows run per employer over its load days (one row per day), so a
    window's size is bounded by the number of load days, not by postings.
    """
    by_key = Window.partitionBy("company_key").orderBy("day")
    starts = days.withColumn(
        "_changed", ~F.lag("company_name").over(by_key).eqNullSafe(F.col("company_name"))
    ).where(F.coalesce(F.col("_changed"), F.lit(True)))
    by_start = Window.partitionBy("company_key").orderBy("day")
    return starts.select(
        "company_key",
        "company_name",
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def company_history(raw: DataFrame) -> DataFrame:
    """The full history from all stored rows."""
    return versions_from_days(daily_company_names(raw))


def merge_daily_names(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Names per employer and day of two sets of loads, by the same greatest-name rule."""
    return stored.unionByName(new).groupBy("company_key", "day").agg(F.max("company_name").alias("company_name"))


# Reference statement of the full history in DuckDB SQL over the stored rows
# (registered as a view under its name).  DuckDB's trim() strips the same
# space characters as clean().
COMPANY_HISTORY_SQL = f"""
with named as (
    select coalesce(lower(translate(nullif(trim(company), ''), 'İΣ', 'iσ')), '{UNKNOWN}') as company_key,
           nullif(trim(company), '') as company_name,
           timezone('UTC', ingested_at)::date as day
    from raw_postings
),
days as (
    select company_key, day, max(company_name) as company_name
    from named where company_key <> '{UNKNOWN}'
    group by 1, 2
),
marked as (
    select *, company_name is distinct from lag(company_name) over (partition by company_key order by day)
                  or lag(day) over (partition by company_key order by day) is null as starts
    from days
),
versions as (select company_key, company_name, day as valid_from from marked where starts)
select company_key, company_name, valid_from,
       lead(valid_from) over (partition by company_key order by valid_from) as valid_to,
       lead(valid_from) over (partition by company_key order by valid_from) is null as is_current
from versions
"""
