"""Ready-to-run jobs over a data folder.

Every function takes a SparkSession and the folder holding the input tables
(``raw_postings``, ``search_pages``, ``search_categories``,
``search_countries`` and ``country_codes`` as Parquet) and returns the
job's result as a lazy DataFrame.  Jobs that store tables keep them under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.operators import ingest, quality, reports
from vacancy_analytics.plans.warehouse import Warehouse
from vacancy_analytics.sources.scratch import Scratch
from vacancy_analytics.sources.tables import read_table


def _w(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, base_dir)


def _load(spark: SparkSession, base_dir: str) -> ingest.PageLoad:
    return ingest.PageLoad(
        read_table(spark, base_dir, "search_pages"),
        read_table(spark, base_dir, "search_countries"),
        read_table(spark, base_dir, "search_categories"),
    )


# Warehouse relations ------------------------------------------------------


def stg_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored posting cleaned, parsed and keyed (26 columns)."""
    return _w(spark, base_dir).stg_postings


def stg_category_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct search statistics recovered from the stored postings."""
    return _w(spark, base_dir).stg_category_pulls


def stg_category_pulls_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the search statistics of its latest load."""
    return _w(spark, base_dir).stg_category_pulls_latest


def dim_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category dimension with each category's class."""
    return _w(spark, base_dir).dim_category


def dim_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employer dimension: one row per normalised employer key."""
    return _w(spark, base_dir).dim_company


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location dimension: distinct flattened place hierarchies."""
    return _w(spark, base_dir).dim_location


def fct_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting fact table."""
    return _w(spark, base_dir).fct_postings


def agg_disclosure_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: salary disclosure per occupation category."""
    return _w(spark, base_dir).agg_disclosure_by_category


def agg_disclosure_latest_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship report using each category's latest search statistics only."""
    return _w(spark, base_dir).agg_disclosure_latest_pulls


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with the attributes of all their dimensions."""
    return reports.star_join(_w(spark, base_dir))


# Loading ------------------------------------------------------------------


def ingest_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings a load of the landed pages appends: first-seen winners not yet stored."""
    return _load(spark, base_dir).new_postings(read_table(spark, base_dir, "raw_postings"))


def ingest_load_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed pages that ended a pull, and id-less postings on taken pages."""
    return _load(spark, base_dir).errors()


def pull_page_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed pull: reported count, page budget, pages landed and taken, end reason."""
    return _load(spark, base_dir).page_budget_audit()


def pull_grid_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run times every configured (country, category) pair, with landed and failed pages."""
    return ingest.pull_grid_coverage(
        read_table(spark, base_dir, "search_pages"),
        read_table(spark, base_dir, "search_countries"),
        read_table(spark, base_dir, "search_categories"),
    )


def posting_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of stored postings that a later landing shows differently."""
    return _load(spark, base_dir).change_log(read_table(spark, base_dir, "raw_postings"))


def cross_pull_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advert ids landed more than once, and which landing wins."""
    return _load(spark, base_dir).duplicate_ids()


def category_sample_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per searched category: postings retrieved against the reported totals."""
    return ingest.category_sample_coverage(_load(spark, base_dir), read_table(spark, base_dir, "search_categories"))


def pagination_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pull: postings lost to paging."""
    return ingest.pagination_shortfall(_load(spark, base_dir))


def category_demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily demand per category as reported by the search service."""
    return ingest.category_demand_trend(_load(spark, base_dir))


def filter_search_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored postings within the configured countries, categories and age."""
    return reports.filter_search_scope(
        read_table(spark, base_dir, "raw_postings"),
        read_table(spark, base_dir, "search_countries"),
        read_table(spark, base_dir, "search_categories"),
    )


# Checks -------------------------------------------------------------------


def _checked(spark: SparkSession, base_dir: str, checks) -> DataFrame:
    w = _w(spark, base_dir).for_checks(Scratch(spark, "checks"))
    rels = {"raw_postings": w.raw, **w.relations()}
    return quality.results_only(quality.evaluate(checks, rels))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 67 data assertions, one result row each."""
    return _checked(spark, base_dir, quality.all_checks())


def check_raw_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten assertions on the stored raw table."""
    return _checked(spark, base_dir, quality.raw_checks())


def check_staged_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nineteen assertions on the staged postings."""
    return _checked(spark, base_dir, quality.staged_checks())


def check_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve assertions on the category, company and location dimensions."""
    return _checked(spark, base_dir, quality.dimension_checks())


def check_category_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five assertions on recovered category statistics."""
    return _checked(spark, base_dir, quality.category_pull_checks())


def check_country_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations whose country code and name do not match the country lookup."""
    w = _w(spark, base_dir)
    return quality.country_mapping_violations(w.dim_location, w.country_codes)


def staged_duplicate_job_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advert ids that collide once surrounding spaces are removed."""
    return reports.staged_duplicate_job_ids(read_table(spark, base_dir, "raw_postings"))


def location_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location keys shared by several location dimension rows."""
    return reports.location_key_collisions(_w(spark, base_dir).dim_location)


def quarantine_invalid_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows breaking a row-level rule, with the rules broken."""
    return reports.quarantine_invalid_postings(read_table(spark, base_dir, "raw_postings"))


def salary_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored postings with implausible yearly salary bounds."""
    return reports.salary_outliers(read_table(spark, base_dir, "raw_postings"))


# Disclosure reports -------------------------------------------------------


def disclosure_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall shares of disclosed and estimated salaries."""
    return reports.disclosure_overall(_w(spark, base_dir).fct_postings)


def disclosure_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure per country and broad region."""
    return reports.disclosure_by_region(_w(spark, base_dir).stg_postings)


def disclosure_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure per employer with at least 20 postings."""
    return reports.disclosure_by_company(_w(spark, base_dir).stg_postings)


def disclosure_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure per contract type and working time."""
    return reports.disclosure_by(_w(spark, base_dir).fct_postings, ["contract_type", "contract_time"])


def disclosure_by_posted_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure per calendar month of posting."""
    w = _w(spark, base_dir)
    return reports.disclosure_by_posted_month(w.fct_postings, w.dim_date)


def disclosure_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure per weekday of posting."""
    w = _w(spark, base_dir)
    return reports.disclosure_by_weekday(w.fct_postings, w.dim_date)


def disclosure_change_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in each employer's disclosure share between its first and latest load month."""
    return reports.disclosure_change_by_company(_w(spark, base_dir).fct_postings)


def disclosure_by_ingest_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure per load day."""
    return reports.disclosure_by_ingest_day(_w(spark, base_dir).fct_postings)


def disclosure_rate_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disclosure rate per occupation with a 95% Wilson score interval."""
    w = _w(spark, base_dir)
    return reports.disclosure_rate_interval(w.fct_postings, w.search_categories)


# Salary reports -----------------------------------------------------------


def salary_stats_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoint statistics per category and estimated flag."""
    return reports.salary_stats_by_category(_w(spark, base_dir).fct_postings)


def salary_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of salary midpoints per category."""
    return reports.salary_quantiles_by_category(_w(spark, base_dir).fct_postings)


def approx_salary_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of salary midpoints per category."""
    return reports.approx_salary_quantiles_by_category(_w(spark, base_dir).fct_postings)


def salary_band_by_location_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact salary midpoint quartiles by the number of place levels of the location."""
    return reports.salary_band_by_location_depth(_w(spark, base_dir).stg_postings)


def salary_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary midpoint per country and broad region."""
    return reports.salary_by_region(_w(spark, base_dir).stg_postings)


def salary_bounds_mix_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, postings by which salary bounds are given."""
    return reports.salary_bounds_mix_by_category(_w(spark, base_dir).fct_postings)


def salary_histogram_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoints per category in bands of 5,000."""
    return reports.salary_histogram_by_category(_w(spark, base_dir).fct_postings)


def reported_vs_observed_mean_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported mean salary per category against the observed mean midpoint."""
    w = _w(spark, base_dir)
    return reports.reported_vs_observed_mean_salary(w.stg_category_pulls_latest, w.fct_postings)


def predicted_vs_disclosed_salary_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap between estimated and employer-given mean midpoints per category."""
    return reports.predicted_vs_disclosed_salary_gap(_w(spark, base_dir).fct_postings)


# Time reports -------------------------------------------------------------


def postings_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per calendar day, empty days included."""
    w = _w(spark, base_dir)
    return reports.postings_per_day(w.fct_postings, w.dim_date)


def rolling_7day_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day moving total and mean of daily postings."""
    return reports.rolling_7day_postings(postings_per_day(spark, base_dir))


def posting_age_at_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of adverts at load, per category."""
    return reports.posting_age_at_ingest(read_table(spark, base_dir, "raw_postings"))


def postings_outside_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings dated outside the calendar or not dated."""
    w = _w(spark, base_dir)
    return reports.postings_outside_calendar(w.fct_postings, w.dim_date)


# Employer and place reports -----------------------------------------------


def top_companies_by_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 employers with the most postings, ties kept."""
    return reports.top_companies_by_postings(_w(spark, base_dir).stg_postings)


def top_companies_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the 5 employers with the most postings, ties kept."""
    return reports.top_companies_per_category(_w(spark, base_dir).fct_postings)


def company_category_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employer, postings and distinct categories."""
    return reports.company_category_breadth(_w(spark, base_dir).fct_postings)


def company_concentration_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, top employer share and Herfindahl index."""
    return reports.company_concentration_by_category(_w(spark, base_dir).fct_postings)


def distinct_companies_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct employers per category."""
    return reports.distinct_companies_by_category(_w(spark, base_dir).fct_postings)


def approx_distinct_companies_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct employers per category."""
    return reports.approx_distinct_companies_by_category(_w(spark, base_dir).fct_postings)


def company_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employer key, its distinct raw spellings."""
    return reports.company_name_variants(read_table(spark, base_dir, "raw_postings"))


def contract_mix_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of working-time values within each category."""
    return reports.contract_mix_by_category(_w(spark, base_dir).fct_postings)


def location_granularity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per country code and number of place levels."""
    return reports.location_granularity_profile(_w(spark, base_dir).stg_postings)


def geo_grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting density and disclosure on a half-degree grid."""
    return reports.geo_grid_density(read_table(spark, base_dir, "raw_postings"))


def category_mismatch_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored postings whose own category differs from the requested one."""
    return reports.category_mismatch_postings(read_table(spark, base_dir, "raw_postings"))


def title_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most frequent title words per category, ties kept."""
    return reports.title_term_frequency(read_table(spark, base_dir, "raw_postings"))



# Clusters -----------------------------------------------------------------


def repost_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts re-posted under new ids, grouped transitively by shared links or content."""
    from vacancy_analytics.operators.clusters import repost_clusters as clusters

    return clusters(read_table(spark, base_dir, "raw_postings"))


def repost_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repost cluster, the delay of reposts after the first posting and the share changing the salary."""
    from vacancy_analytics.operators import clusters

    raw = read_table(spark, base_dir, "raw_postings")
    return clusters.repost_lag(raw, clusters.repost_clusters(raw))


def dim_company_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated versions of each employer's representative name across load days."""
    from vacancy_analytics.operators.history import company_history

    return company_history(read_table(spark, base_dir, "raw_postings"))


# Learning -----------------------------------------------------------------


def salary_estimator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posting with an estimated yearly salary midpoint, filling missing salaries."""
    from vacancy_analytics.operators.learning import salary_estimator as estimate

    return estimate(_w(spark, base_dir).stg_postings)


def title_category_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted category of every posting from its title and description."""
    from vacancy_analytics.operators.learning import title_category_classifier as classify

    return classify(read_table(spark, base_dir, "raw_postings"))
