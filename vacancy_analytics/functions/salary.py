"""Salary measures of a posting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salary_mid(lo: Column, hi: Column) -> Column:
    """Midpoint of the range; NULL if a bound is missing."""
    return (lo + hi) / F.lit(2.0)


def salary_range_width(lo: Column, hi: Column) -> Column:
    """Width of the range; negative for inverted bounds, NULL if a bound is missing."""
    return hi - lo


def salary_bounds_available(lo: Column, hi: Column) -> Column:
    """Which bounds are given: 'both', 'max_only', 'min_only' or 'none'."""
    return (
        F.when(lo.isNotNull() & hi.isNotNull(), F.lit("both"))
        .when(lo.isNull() & hi.isNotNull(), F.lit("max_only"))
        .when(lo.isNotNull() & hi.isNull(), F.lit("min_only"))
        .otherwise(F.lit("none"))
    )
