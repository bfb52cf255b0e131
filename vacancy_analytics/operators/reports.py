"""Reports over the star schema and the raw table.

Each report is an aggregation that Spark combines map-side before its
shuffle; reports that need the calendar join the facts only after reducing
them to one row per day.  Ranked lists use ``rank() <= k``, which Spark plans
with a per-partition group limit so only candidates for the top reach the
final sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.config import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF, MAX_DAYS_OLD, OCCUPATION, UNKNOWN
from vacancy_analytics.functions import (
    clean,
    company_key,
    parse_posting_time,
    predicted_flag,
    requested_category,
    salary_mid,
)
from vacancy_analytics.operators.level_join import level_left_join
from vacancy_analytics.operators.marts import classify_categories, disclosure_counts

_MICROS_PER_DAY = 86_400_000_000


def _disclosure_summary(grouped_counts: DataFrame, keys: list[str]) -> DataFrame:
    """postings, disclosed (TRUE flags) and rate from per-group n/m/d counts."""
    return grouped_counts.select(
        *keys,
        F.col("n").cast("long").alias("postings"),
        F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("disclosed"),
        F.try_divide(F.col("d").cast("double"), F.col("m").cast("double")).alias("disclosure_rate"),
    )


def disclosure_by(fct: DataFrame, keys: list[str]) -> DataFrame:
    """Postings, disclosed postings and disclosure rate per group of fact rows."""
    return _disclosure_summary(disclosure_counts(fct, keys), keys)


def disclosure_overall(fct: DataFrame) -> DataFrame:
    """One row: postings, disclosed, predicted, unknown flags and the two shares."""
    flag = F.col("is_salary_predicted")
    agg = fct.agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~flag).alias("disclosed"),
        F.count_if(flag).alias("predicted"),
        F.count_if(flag.isNull()).alias("unknown_flag"),
    )
    known = (F.col("disclosed") + F.col("predicted")).cast("double")
    return agg.select(
        "postings",
        "disclosed",
        "predicted",
        "unknown_flag",
        F.try_divide(F.col("disclosed").cast("double"), known).alias("disclosed_share"),
        F.try_divide(F.col("predicted").cast("double"), known).alias("predicted_share"),
    )


def disclosure_by_region(stg: DataFrame) -> DataFrame:
    """Disclosure per (country_name, area_level_2) of each posting's own location."""
    facts = stg.select("country_name", "area_level_2", (~F.col("is_salary_predicted")).alias("is_salary_disclosed"))
    return disclosure_by(facts, ["country_name", "area_level_2"])


def disclosure_by_company(stg: DataFrame, min_postings: int = 20) -> DataFrame:
    """Disclosure per employer with at least ``min_postings`` postings.

    The representative name is the employer dimension's (greatest spelling),
    computed in the same aggregation instead of a join.
    """
    flag = (~F.col("is_salary_predicted")).cast("int")
    agg = stg.groupBy("company_key").agg(
        F.max("company_name").alias("company_name"),
        F.count(F.lit(1)).alias("n"),
        F.count(flag).alias("m"),
        F.sum(flag).alias("d"),
    )
    return _disclosure_summary(agg.where(F.col("n") >= min_postings), ["company_key", "company_name"])


def _per_day(fct: DataFrame) -> DataFrame:
    return disclosure_counts(fct, ["posted_date_key"])


def _calendar_rollup(fct: DataFrame, dim_date: DataFrame, keys: list[str]) -> DataFrame:
    """Facts reduced per day, joined to the calendar and rolled up to ``keys``."""
    per_day = _per_day(fct)
    cal = dim_date.select("date_key", *keys)
    joined = cal.join(per_day, cal["date_key"] == per_day["posted_date_key"], "left")
    agg = joined.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("n"),
        F.sum("m").alias("m"),
        F.sum("d").alias("d"),
    )
    return _disclosure_summary(agg, keys)


def disclosure_by_posted_month(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Disclosure per calendar month by posting date; months without postings included."""
    return _calendar_rollup(fct, dim_date, ["year_number", "month_of_year", "month_name"])


def disclosure_by_weekday(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Disclosure per weekday (Sunday 0) of postings dated inside the calendar."""
    return _calendar_rollup(fct, dim_date, ["day_of_week", "day_name"])


def disclosure_by_ingest_day(fct: DataFrame) -> DataFrame:
    """Disclosure per UTC load day."""
    facts = fct.select(F.to_date("ingested_at_utc").alias("ingest_date"), "is_salary_disclosed")
    return disclosure_by(facts, ["ingest_date"])


def disclosure_rate_interval(fct: DataFrame, search_categories: DataFrame, z: float = 1.96) -> DataFrame:
    """Per occupation: disclosure rate with its Wilson score interval."""
    per_key = fct.groupBy("category_key").agg(
        F.count("is_salary_disclosed").alias("n"),
        F.count_if(F.col("is_salary_disclosed")).alias("k"),
    )
    classed = classify_categories(per_key, "category_key", search_categories)
    occ = classed.where(F.col("tag_type") == OCCUPATION)
    n = F.col("n").cast("double")
    p = F.col("rate")
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n)
    spread = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    denom = 1 + F.lit(z2) / n
    return occ.withColumn("rate", F.when(F.col("n") > 0, F.col("k") / n)).select(
        "category_key",
        "n",
        "k",
        "rate",
        F.when(F.col("n") > 0, (centre - spread) / denom).alias("lower"),
        F.when(F.col("n") > 0, (centre + spread) / denom).alias("upper"),
    )


def salary_stats_by_category(fct: DataFrame) -> DataFrame:
    """Midpoint statistics per (category, estimated flag)."""
    mid = F.col("salary_mid")
    return fct.groupBy("category_key", "is_salary_predicted").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(mid).alias("with_range"),
        F.avg(mid).alias("avg_mid"),
        F.min(mid).alias("min_mid"),
        F.max(mid).alias("max_mid"),
        F.avg(F.when(mid.isNotNull(), F.col("salary_range_width"))).alias("avg_width"),
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, NULL values left out.

    The q-quantile is the value at rank ceil(q * n) (rank 1 when q * n < 1).
    Rows are first reduced to (keys, value, count), combined map-side, then a
    running count over the sorted distinct values finds each rank; a group's
    window holds its distinct values only, and the sort spills to disk if
    they are many.  Columns: the keys, ``n`` and one ``pNN`` per quantile.
    """
    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vals.withColumn("cum", F.sum("c").over(running)).withColumn("n", F.sum("c").over(by_group))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = [F.max("n").alias("n")]
    for q, name in zip(quantiles, names):
        target = F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, F.col("n").cast("long").alias("n"), *names)


def salary_quantiles_by_category(fct: DataFrame, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quartiles of salary midpoints per category."""
    return exact_quantiles(fct, ["category_key"], "salary_mid", quantiles)


def salary_band_by_location_depth(stg: DataFrame, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact salary midpoint quartiles by how many place levels a posting's location gives.

    Shows whether adverts with vague locations (country only, or none) pay
    differently from precisely placed ones.
    """
    mid = salary_mid(F.col("salary_min"), F.col("salary_max"))
    rows = stg.select("granularity_level", mid.alias("salary_mid"))
    return exact_quantiles(rows, ["granularity_level"], "salary_mid", quantiles)


def approx_salary_quantiles_by_category(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per category with a rank error of at most 1/accuracy of n."""
    mid = F.col("salary_mid")
    q = F.percentile_approx(mid, [0.25, 0.5, 0.75], accuracy)
    return (
        fct.where(mid.isNotNull())
        .groupBy("category_key")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category_key", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def salary_by_region(stg: DataFrame) -> DataFrame:
    """Mean salary midpoint per (country_name, area_level_2)."""
    mid = (F.col("salary_min") + F.col("salary_max")) / F.lit(2.0)
    return (
        stg.select("country_name", "area_level_2", mid.alias("mid"))
        .where(F.col("mid").isNotNull())
        .groupBy("country_name", "area_level_2")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("mid").alias("avg_mid"))
    )


def salary_bounds_mix_by_category(fct: DataFrame) -> DataFrame:
    """Per category: postings with both bounds, only one, or none."""
    b = F.col("salary_bounds_available")
    return fct.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(b == "both").alias("both"),
        F.count_if(b == "min_only").alias("min_only"),
        F.count_if(b == "max_only").alias("max_only"),
        F.count_if(b == "none").alias("none"),
    )


def salary_histogram_by_category(fct: DataFrame, band: float = 5000.0) -> DataFrame:
    """Postings per category and salary band of ``band`` width."""
    start = (F.floor(F.col("salary_mid") / band) * F.lit(band)).cast("double")
    return (
        fct.where(F.col("salary_mid").isNotNull())
        .groupBy("category_key", start.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def reported_vs_observed_mean_salary(latest_pulls: DataFrame, fct: DataFrame) -> DataFrame:
    """Latest reported mean salary per tag against the mean observed midpoint."""
    observed = (
        fct.where(F.col("salary_mid").isNotNull())
        .groupBy("category_key")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("salary_mid").alias("observed_mean"))
    )
    tags = latest_pulls.where(F.col("category_tag").isNotNull()).select(
        "category_tag", F.col("reported_mean_salary").alias("reported_mean")
    )
    joined = tags.join(observed, tags["category_tag"] == observed["category_key"], "left")
    return joined.select(
        "category_tag",
        "reported_mean",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "observed_mean",
        (F.col("observed_mean") - F.col("reported_mean")).alias("difference"),
    )


def predicted_vs_disclosed_salary_gap(fct: DataFrame) -> DataFrame:
    """Per category: mean midpoint of estimated minus employer-given salaries."""
    flag = F.col("is_salary_predicted")
    mid = F.col("salary_mid")
    agg = (
        fct.where(mid.isNotNull() & flag.isNotNull())
        .groupBy("category_key")
        .agg(
            F.count_if(~flag).alias("n_disclosed"),
            F.count_if(flag).alias("n_predicted"),
            F.avg(F.when(~flag, mid)).alias("mean_disclosed"),
            F.avg(F.when(flag, mid)).alias("mean_predicted"),
        )
    )
    return agg.withColumn("gap", F.col("mean_predicted") - F.col("mean_disclosed"))


def salary_outliers(raw: DataFrame, low: float = 1000.0, high: float = 500000.0) -> DataFrame:
    """Stored postings whose bounds look wrong for a yearly salary, with the reasons."""
    lo, hi = F.col("salary_min"), F.col("salary_max")
    reasons = F.array_compact(
        F.array(
            F.when(lo.isNotNull() & hi.isNotNull() & (hi < lo), F.lit("inverted")),
            F.when((lo < low) | (hi < low), F.lit("below_1000")),
            F.when((lo > high) | (hi > high), F.lit("above_500000")),
        )
    )
    return raw.select("job_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def postings_per_day(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Postings and disclosed postings per calendar day, empty days included."""
    per_day = fct.groupBy("posted_date_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_salary_disclosed")).alias("k")
    )
    cal = dim_date.select("date_key", "full_date")
    joined = cal.join(per_day, cal["date_key"] == per_day["posted_date_key"], "left")
    return joined.select(
        "date_key",
        "full_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("postings"),
        F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("disclosed"),
    )


def rolling_7day_postings(per_day: DataFrame) -> DataFrame:
    """Seven-day moving total and mean of daily postings.

    The window runs over the calendar dimension, one row per day, so its
    single sorted partition is bounded by the calendar's length, not by data.
    """
    w = Window.orderBy("date_key").rowsBetween(-6, Window.currentRow)
    return per_day.select(
        "date_key",
        F.sum("postings").over(w).cast("long").alias("postings_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    ).withColumn("avg_7d", F.col("postings_7d") / F.col("days_in_window"))


def posting_age_at_ingest(raw: DataFrame, limit_days: int = MAX_DAYS_OLD) -> DataFrame:
    """Per category: age of adverts at load, in whole days rounded down."""
    posted = parse_posting_time(F.col("created"))
    age = F.floor((F.unix_micros("ingested_at") - F.unix_micros(posted)) / F.lit(_MICROS_PER_DAY))
    rows = raw.select(clean("category_tag").alias("category_key"), age.alias("age")).where(F.col("age").isNotNull())
    return rows.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("avg_age_days"),
        F.max("age").cast("int").alias("max_age_days"),
        F.avg((F.col("age") > limit_days).cast("double")).alias("share_over_30"),
    )


def postings_outside_calendar(
    fct: DataFrame, dim_date: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Fact rows whose posting date is missing or not a calendar day."""
    first = start.year * 10000 + start.month * 100 + start.day
    last_day = end - dt.timedelta(days=1)
    last = last_day.year * 10000 + last_day.month * 100 + last_day.day
    key = F.col("posted_date_key")
    outside = fct.select("job_id", "posted_date_key").join(
        dim_date.select("date_key"), key == F.col("date_key"), "left_anti"
    )
    reason = (
        F.when(key.isNull(), F.lit("no_date"))
        .when(key < first, F.lit("before_calendar"))
        .when(key > last, F.lit("after_calendar"))
        .otherwise(F.lit("not_in_calendar"))
    )
    return outside.select("job_id", "posted_date_key", reason.alias("reason"))


def category_mismatch_postings(raw: DataFrame) -> DataFrame:
    """Stored postings whose own category differs from the requested one, per pair."""
    req = requested_category(F.col("search_params"))
    tag = clean("category_tag")
    rows = raw.select(req.alias("requested_category"), tag.alias("category_tag"))
    differs = F.col("category_tag").isNull() | ~F.col("requested_category").eqNullSafe(F.col("category_tag"))
    return rows.where(differs).groupBy("requested_category", "category_tag").agg(
        F.count(F.lit(1)).alias("postings")
    )


def top_with_ties(df: DataFrame, partition: list[str], value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows of their partition with a greater value) is at most k."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc()) if partition else Window.orderBy(
        F.col(value).desc()
    )
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_companies_by_postings(stg: DataFrame, k: int = 20) -> DataFrame:
    """Employers with the most postings, ties kept at the boundary."""
    counts = (
        stg.where(F.col("company_key") != UNKNOWN)
        .groupBy("company_key")
        .agg(F.max("company_name").alias("company_name"), F.count(F.lit(1)).alias("postings"))
    )
    return top_with_ties(counts, [], "postings", k).select(
        F.col("rank").cast("int").alias("rank"), "company_key", "company_name", "postings"
    )


def top_companies_per_category(fct: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the employers with the most postings, ties kept."""
    counts = (
        fct.where(F.col("company_key") != UNKNOWN)
        .groupBy("category_key", "company_key")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return top_with_ties(counts, ["category_key"], "postings", k).select(
        "category_key", F.col("rank").cast("int").alias("rank"), "company_key", "postings"
    )


def company_category_breadth(fct: DataFrame) -> DataFrame:
    """Per employer: postings, distinct categories and first/last posting day."""
    return fct.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("category_key").alias("categories"),
        F.min("posted_date_key").alias("first_posted_date_key"),
        F.max("posted_date_key").alias("last_posted_date_key"),
    )


def company_concentration_by_category(fct: DataFrame) -> DataFrame:
    """Per category: top employer share and Herfindahl index over employers."""
    per_company = (
        fct.where(F.col("company_key") != UNKNOWN)
        .groupBy("category_key", "company_key")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    agg = per_company.groupBy("category_key").agg(
        F.sum("c").alias("postings"),
        F.count(F.lit(1)).alias("companies"),
        F.max("c").alias("top"),
        F.sum(F.col("c") * F.col("c")).alias("sq"),
    )
    total = F.col("postings").cast("double")
    return agg.select(
        "category_key",
        F.col("postings").cast("long").alias("postings"),
        "companies",
        (F.col("top") / total).alias("top_share"),
        (F.col("sq").cast("double") / (total * total)).alias("hhi"),
    )


def distinct_companies_by_category(fct: DataFrame) -> DataFrame:
    """Exact distinct employers per category."""
    key = F.when(F.col("company_key") != UNKNOWN, F.col("company_key"))
    return fct.groupBy("category_key").agg(F.count_distinct(key).alias("companies"))


def approx_distinct_companies_by_category(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct employers per category from a HyperLogLog++ sketch (relative error ``rsd``)."""
    key = F.when(F.col("company_key") != UNKNOWN, F.col("company_key"))
    return fct.groupBy("category_key").agg(F.approx_count_distinct(key, rsd).alias("companies"))


def disclosure_change_by_company(fct: DataFrame) -> DataFrame:
    """Per employer, the disclosure share of its first and latest UTC load month and the change.

    Shows which employers started or stopped giving salaries.  Facts are
    first reduced per (employer, month); the per-employer step picks the
    first and the latest month with ``min_by``/``max_by``, both combined
    map-side, so an employer holding a large share of the rows never gathers
    them in one task.  Postings without an employer or a load time are left
    out, and so are employers loaded in one month only.  A rate is disclosed
    over non-NULL flags, NULL when there are none.
    """
    flag = F.col("is_salary_disclosed").cast("int")
    month = F.to_date(F.date_trunc("month", F.col("ingested_at_utc")))
    per_month = (
        fct.where((F.col("company_key") != UNKNOWN) & F.col("ingested_at_utc").isNotNull())
        .groupBy("company_key", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(flag).alias("m"), F.sum(flag).alias("d"))
    )
    stats = F.struct("month", "n", "m", "d")
    per_company = per_month.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by(stats, F.col("month")).alias("f"),
        F.max_by(stats, F.col("month")).alias("l"),
    )

    def rate(side: str) -> Column:
        return F.try_divide(F.col(f"{side}.d").cast("double"), F.col(f"{side}.m").cast("double"))

    return per_company.where(F.col("months") >= 2).select(
        "company_key",
        F.col("months").cast("long").alias("load_months"),
        F.col("f.month").alias("first_month"),
        F.col("f.n").cast("long").alias("first_postings"),
        rate("f").alias("first_rate"),
        F.col("l.month").alias("last_month"),
        F.col("l.n").cast("long").alias("last_postings"),
        rate("l").alias("last_rate"),
        (rate("l") - rate("f")).alias("rate_change"),
    )


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Per employer key, the distinct raw spellings of its name (when more than one)."""
    name = clean("company")
    rows = raw.where(name.isNotNull()).select(company_key(name).alias("company_key"), "company")
    spellings = rows.groupBy("company_key", "company").agg(F.count(F.lit(1)).alias("c"))
    agg = spellings.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("company")).alias("variants"),
        F.sum("c").alias("postings"),
    )
    return agg.where(F.col("n_variants") >= 2).select(
        "company_key", "n_variants", "variants", F.col("postings").cast("long").alias("postings")
    )


def contract_mix_by_category(fct: DataFrame) -> DataFrame:
    """Share of each working-time value within each category."""
    counts = fct.groupBy("category_key", "contract_time").agg(F.count(F.lit(1)).alias("postings"))
    per_cat = Window.partitionBy("category_key")
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(per_cat))


def location_granularity_profile(stg: DataFrame) -> DataFrame:
    """Postings per (country code, number of place levels)."""
    return stg.groupBy("country_code", "granularity_level").agg(F.count(F.lit(1)).alias("postings"))


def geo_grid_density(raw: DataFrame, cell: float = 0.5) -> DataFrame:
    """Postings and disclosed postings per half-degree grid cell."""
    disclosed = ~predicted_flag("salary_is_predicted")
    rows = raw.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        (F.floor(F.col("latitude") / cell) * F.lit(cell)).cast("double").alias("lat_cell"),
        (F.floor(F.col("longitude") / cell) * F.lit(cell)).cast("double").alias("lon_cell"),
        disclosed.alias("disclosed"),
    )
    return rows.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("disclosed")).alias("disclosed")
    )


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def filter_search_scope(
    raw: DataFrame,
    search_countries: DataFrame,
    search_categories: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_days_old: int = MAX_DAYS_OLD,
    extra_filters: dict[str, str] | None = None,
) -> DataFrame:
    """Stored postings in the configured countries and categories and recent enough.

    ``extra_filters`` keeps only postings whose search was made with these parameters.
    The two lists are joined as semi-joins, which Spark broadcasts while they
    are small; the age test compares instants as microseconds, so the session
    time zone does not matter.
    """
    hi = _micros(as_of)
    lo = hi - max_days_old * _MICROS_PER_DAY
    posted = F.unix_micros(parse_posting_time(F.col("created")))
    recent = raw.where(posted.between(lo, hi))
    for name, value in (extra_filters or {}).items():
        recent = recent.where(F.from_json("search_params", "map<string,string>")[name] == value)
    countries = search_countries.select(F.col("country_code").alias("_c"))
    tags = search_categories.select(F.col("tag").alias("_t"))
    with_req = recent.withColumn("_req", requested_category(F.col("search_params")))
    kept = with_req.join(countries, with_req["country"] == countries["_c"], "left_semi")
    kept = kept.join(tags, kept["_req"] == tags["_t"], "left_semi")
    return kept.drop("_req")


def staged_duplicate_job_ids(raw: DataFrame) -> DataFrame:
    """Cleaned advert ids held by two or more raw rows."""
    key = clean("job_id")
    return (
        raw.select(key.alias("job_id"))
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") >= 2)
    )


def location_key_collisions(dim_loc: DataFrame) -> DataFrame:
    """Location keys shared by two or more location dimension rows."""
    return (
        dim_loc.groupBy("location_key")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") >= 2)
    )


QUARANTINE_RULES = [
    "salary_order",
    "null_category_tag",
    "null_salary_is_predicted",
    "bad_salary_is_predicted",
    "null_created",
    "bad_created",
    "duplicate_job_id",
]


def quarantine_invalid_postings(raw: DataFrame) -> DataFrame:
    """Stored rows that break a row-level rule, with the rules broken, in rule order.

    Duplicate ids are found by counting cleaned ids first and joining the
    repeated ones back, so no id's rows are gathered into one window.
    """
    key = clean("job_id")
    repeated = (
        raw.select(key.alias("_k"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_k", F.lit(True).alias("_dup"))
    )
    keyed = raw.withColumn("_k", key)
    rows = keyed.join(repeated, "_k", "left")
    lo, hi = F.col("salary_min"), F.col("salary_max")
    flag = F.col("salary_is_predicted")
    created = F.col("created")
    rules = [
        lo.isNotNull() & hi.isNotNull() & (hi < lo),
        F.col("category_tag").isNull(),
        flag.isNull(),
        flag.isNotNull() & ~flag.isin("0", "1"),
        created.isNull(),
        created.isNotNull() & parse_posting_time(created).isNull(),
        F.coalesce(F.col("_dup"), F.lit(False)),
    ]
    reasons = F.array_compact(F.array(*[F.when(r, F.lit(name)) for r, name in zip(rules, QUARANTINE_RULES)]))
    return rows.select("job_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def star_join(w) -> DataFrame:
    """Facts with their category class, employer, place and calendar attributes.

    Joins are left joins on the dimension keys; Spark picks broadcast or
    shuffle joins from the dimensions' sizes at run time.  An employer or a place
    on a large part of all facts is divided over many tasks.
    """
    fct = w.fct_postings.select(
        "job_id", "category_key", "company_key", "location_key", "posted_date_key", "salary_mid", "is_salary_disclosed"
    )
    classed = classify_categories(fct, "category_key", w.search_categories)
    loc = w.dim_location.select("location_key", "location_path", "country_code")
    cal = w.dim_date.select("date_key", "full_date", "day_name")
    joined = level_left_join(classed, w.dim_company, "company_key", "job_id", counted=fct)
    joined = level_left_join(joined, loc, "location_key", "job_id", counted=fct)
    joined = joined.join(cal, F.col("posted_date_key") == F.col("date_key"), "left")
    return joined.select(
        "job_id", "category_key", "tag_type", "company_key", "company_name", "location_key", "location_path",
        "country_code", "posted_date_key", "full_date", "day_name", "salary_mid", "is_salary_disclosed",
    )


def title_terms(title: Column) -> Column:
    """Distinct lower-case terms of a title, split at anything but letters and digits."""
    pieces = F.split(F.lower(title), r"[^\p{L}\p{Nd}]+")
    return F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))


def title_term_frequency(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the title terms found in the most postings, ties kept."""
    rows = raw.where(F.col("title").isNotNull()).select(
        clean("category_tag").alias("category_key"), F.explode(title_terms(F.col("title"))).alias("term")
    )
    counts = rows.groupBy("category_key", "term").agg(F.count(F.lit(1)).alias("rows"))
    return top_with_ties(counts, ["category_key"], "rows", k).select(
        "category_key", "term", F.col("rank").cast("int").alias("rank"), "rows"
    )


# Reference statements of some reports in DuckDB SQL over the input tables
# (registered as views under their names).  DuckDB's trim() strips the same
# space characters as clean().
_FACTS_SQL = """
    select nullif(trim(category_tag), '') as category_key,
           coalesce(lower(nullif(trim(company), '')), '__UNKNOWN__') as company_key,
           salary_min, salary_max, (salary_min + salary_max) / 2.0 as salary_mid,
           case nullif(trim(salary_is_predicted), '') when '1' then true when '0' then false end
               as is_salary_predicted
    from raw_postings
"""

CATEGORY_MISMATCH_SQL = """
select json_extract_string(search_params, '$.category') as requested_category,
       nullif(trim(category_tag), '') as category_tag,
       count(*)::bigint as postings
from raw_postings
where nullif(trim(category_tag), '') is null
   or json_extract_string(search_params, '$.category') is distinct from nullif(trim(category_tag), '')
group by 1, 2
"""

SALARY_OUTLIERS_SQL = """
select job_id, reasons from (
    select job_id,
           list_filter([
               case when salary_min is not null and salary_max is not null and salary_max < salary_min
                    then 'inverted' end,
               case when salary_min < 1000 or salary_max < 1000 then 'below_1000' end,
               case when salary_min > 500000 or salary_max > 500000 then 'above_500000' end
           ], lambda x: x is not null) as reasons
    from raw_postings
) where len(reasons) > 0
"""

DISCLOSURE_OVERALL_SQL = f"""
with facts as ({_FACTS_SQL})
select count(*)::bigint as postings,
       count(*) filter (where not is_salary_predicted)::bigint as disclosed,
       count(*) filter (where is_salary_predicted)::bigint as predicted,
       count(*) filter (where is_salary_predicted is null)::bigint as unknown_flag,
       (count(*) filter (where not is_salary_predicted))::double
           / nullif(count(is_salary_predicted), 0) as disclosed_share,
       (count(*) filter (where is_salary_predicted))::double
           / nullif(count(is_salary_predicted), 0) as predicted_share
from facts
"""

STAGED_DUPLICATE_IDS_SQL = """
select nullif(trim(job_id), '') as job_id, count(*)::bigint as n_records
from raw_postings
where nullif(trim(job_id), '') is not null
group by 1
having count(*) >= 2
"""

SALARY_BOUNDS_MIX_SQL = """
select nullif(trim(category_tag), '') as category_key,
       count(*)::bigint as postings,
       count(*) filter (where salary_min is not null and salary_max is not null)::bigint as both,
       count(*) filter (where salary_min is not null and salary_max is null)::bigint as min_only,
       count(*) filter (where salary_min is null and salary_max is not null)::bigint as max_only,
       count(*) filter (where salary_min is null and salary_max is null)::bigint as none
from raw_postings
group by 1
"""

DISTINCT_COMPANIES_SQL = f"""
with facts as ({_FACTS_SQL})
select category_key,
       count(distinct case when company_key <> '__UNKNOWN__' then company_key end)::bigint as companies
from facts
group by 1
"""

COMPANY_CONCENTRATION_SQL = f"""
with facts as ({_FACTS_SQL}),
per_company as (
    select category_key, company_key, count(*) as c
    from facts where company_key <> '__UNKNOWN__'
    group by 1, 2
)
select category_key,
       sum(c)::bigint as postings,
       count(*)::bigint as companies,
       max(c)::double / sum(c) as top_share,
       sum(c * c)::double / (sum(c)::double * sum(c)) as hhi
from per_company
group by 1
"""

SALARY_HISTOGRAM_SQL = f"""
with facts as ({_FACTS_SQL})
select category_key, (floor(salary_mid / 5000) * 5000)::double as band_start, count(*)::bigint as postings
from facts
where salary_mid is not null
group by 1, 2
"""

GEO_GRID_SQL = f"""
select (floor(latitude / 0.5) * 0.5)::double as lat_cell,
       (floor(longitude / 0.5) * 0.5)::double as lon_cell,
       count(*)::bigint as postings,
       count(*) filter (where nullif(trim(salary_is_predicted), '') = '0')::bigint as disclosed
from raw_postings
where latitude is not null and longitude is not null
group by 1, 2
"""

TOP_COMPANIES_SQL = """
with named as (
    select coalesce(lower(nullif(trim(company), '')), '__UNKNOWN__') as company_key,
           nullif(trim(company), '') as company_name
    from raw_postings
),
counts as (
    select company_key, max(company_name) as company_name, count(*)::bigint as postings
    from named where company_key <> '__UNKNOWN__'
    group by 1
),
ranked as (select rank() over (order by postings desc)::int as rank, * from counts)
select rank, company_key, company_name, postings from ranked where rank <= 20
"""

# Instant of an ISO-8601 posting time held in column ``t`` (already cleaned):
# a date alone is midnight UTC, a time without offset is UTC, other text none.
POSTING_TIME_SQL = f"""
try_cast(
    case when regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then t || 'T00:00:00Z'
         when regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?')
             then t || 'Z'
         when regexp_full_match(
             t, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)')
             then t end
    as timestamptz)
"""


LATEST_CATEGORY_PULLS_SQL = """
with ranked as (
    select nullif(trim(category_tag), '') as category_tag, mean as reported_mean_salary,
           "count" as reported_total_count, nullif(trim(category_label), '') as category_label,
           row_number() over (
               partition by nullif(trim(category_tag), '')
               order by ingested_at desc nulls last, "count" desc nulls last, mean desc nulls last,
                        nullif(trim(category_label), '') desc nulls last) as rn
    from raw_postings
)
select category_tag, reported_mean_salary, reported_total_count, category_label
from ranked where rn = 1
"""


TITLE_TERMS_SQL = """
with numbered as (
    select row_number() over () as row_id, nullif(trim(category_tag), '') as category_key, title
    from raw_postings
    where title is not null
),
terms as (
    select distinct row_id, category_key, term
    from (select row_id, category_key,
                 unnest(regexp_split_to_array(lower(title), '[^\\p{L}\\p{Nd}]+')) as term
          from numbered)
    where term <> ''
),
counts as (select category_key, term, count(*)::bigint as rows from terms group by 1, 2),
ranked as (select *, rank() over (partition by category_key order by rows desc)::int as rank from counts)
select category_key, term, rank, rows from ranked where rank <= 10
"""


SEARCH_SCOPE_SQL = f"""
select * exclude (t)
from (select *, nullif(trim(created), '') as t from raw_postings)
where country in (select country_code from search_countries)
  and json_extract_string(try_cast(search_params as json), '$.category') in (select tag from search_categories)
  and {POSTING_TIME_SQL}
      between timestamptz '{DEFAULT_AS_OF - dt.timedelta(days=MAX_DAYS_OLD)}' and timestamptz '{DEFAULT_AS_OF}'
"""
