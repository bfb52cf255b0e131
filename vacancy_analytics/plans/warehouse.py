"""The warehouse model built lazily from the raw table and its lookups."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.config import CALENDAR_END, CALENDAR_START, DEFAULT_BUILT_AT
from vacancy_analytics.operators import marts, staging
from vacancy_analytics.sources.scratch import Scratch
from vacancy_analytics.sources.tables import read_table


class Warehouse:
    """All relations of the star schema over one raw posting table.

    Every relation is a lazy DataFrame; nothing runs until a result is asked
    for, and Catalyst prunes whatever a query does not use.
    """

    def __init__(
        self,
        raw: DataFrame,
        search_categories: DataFrame,
        country_codes: DataFrame | None = None,
        built_at: dt.datetime = DEFAULT_BUILT_AT,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date = CALENDAR_END,
        strict: bool = True,
    ):
        self.spark = raw.sparkSession
        self.raw = raw
        self.search_categories = search_categories
        self.country_codes = country_codes
        self.built_at = built_at
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.strict = strict

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str, **kwargs) -> "Warehouse":
        """Warehouse over the tables stored in one data folder."""
        return cls(
            read_table(spark, base_dir, "raw_postings"),
            read_table(spark, base_dir, "search_categories"),
            read_table(spark, base_dir, "country_codes"),
            **kwargs,
        )

    @cached_property
    def stg_postings(self) -> DataFrame:
        return staging.stg_postings(self.raw, self.strict)

    @cached_property
    def stg_category_pulls(self) -> DataFrame:
        return staging.stg_category_pulls(self.raw)

    @cached_property
    def stg_category_pulls_latest(self) -> DataFrame:
        return staging.stg_category_pulls_latest(self.raw)

    @cached_property
    def dim_category(self) -> DataFrame:
        return marts.dim_category(self.stg_category_pulls, self.search_categories)

    @cached_property
    def dim_company(self) -> DataFrame:
        return marts.dim_company(self.stg_postings)

    @cached_property
    def dim_location(self) -> DataFrame:
        return marts.dim_location(self.stg_postings)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fct_postings(self) -> DataFrame:
        return marts.fct_postings(self.stg_postings, self.built_at)

    @cached_property
    def agg_disclosure_by_category(self) -> DataFrame:
        return marts.agg_disclosure_by_category(self.dim_category, self.fct_postings)

    @cached_property
    def agg_disclosure_latest_pulls(self) -> DataFrame:
        return marts.agg_disclosure_latest_pulls(
            self.stg_category_pulls_latest, self.fct_postings, self.search_categories
        )

    def for_checks(self, scratch: Scratch) -> "Warehouse":
        """The same warehouse over one stored copy of its staged postings, unreadable values as NULL.

        Checks can then count such values instead of failing on them, and none of them
        parses the raw table again.
        """
        twin = Warehouse(
            self.raw, self.search_categories, self.country_codes, self.built_at, self.calendar_start, self.calendar_end, strict=False
        )
        twin.stg_postings = scratch.store(twin.stg_postings, "stg_postings")
        twin.stg_category_pulls = scratch.store(twin.stg_category_pulls, "stg_category_pulls")
        for name in ("dim_category", "dim_company", "dim_location"):
            setattr(twin, name, scratch.store(getattr(twin, name), name))
        return twin

    def relations(self) -> dict[str, DataFrame]:
        """The published relations, by name."""
        rels = {
            "stg_postings": self.stg_postings,
            "stg_category_pulls": self.stg_category_pulls,
            "dim_category": self.dim_category,
            "dim_company": self.dim_company,
            "dim_location": self.dim_location,
            "dim_date": self.dim_date,
            "fct_postings": self.fct_postings,
            "agg_disclosure_by_category": self.agg_disclosure_by_category,
        }
        if self.country_codes is not None:
            rels["country_codes"] = self.country_codes
        return rels
