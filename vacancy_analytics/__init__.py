"""Spark-native analytics for landed job-advert search data.

The package loads landed search-service responses into a deduplicated raw
posting table, cleans and keys the postings, models them as a star schema
(one fact table with category, company, location and date dimensions),
reports how salary disclosure varies across occupations and other slices,
and checks every layer with data-quality rules.  Everything is expressed as
DataFrame operations so Catalyst plans it and the work scales out.
"""

__all__ = ["config", "schemas"]
