"""Flattening of the place hierarchy stored as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancy_analytics.config import NULL_KEY_PART, UNKNOWN
from vacancy_analytics.functions.text import clean, is_document, json_document


def parse_area(location_area: Column, strict: bool = True) -> Column:
    """Place names, broadest first, parsed from JSON text.

    Blank text and JSON that is not an array give NULL.  Text that is not JSON
    at all fails the job, so damaged input is never silently dropped; if not
    ``strict`` it gives NULL.
    """
    text = clean(location_area)
    parsed = F.from_json(text, "array<string>")
    invalid = text.isNotNull() & ~is_document(json_document(text))
    if not strict:
        return F.when(~invalid, parsed)
    return F.when(invalid, F.raise_error(F.concat(F.lit("location_area is not JSON: "), text)).cast("array<string>")).otherwise(parsed)


def location_columns(area_levels: Column, country: Column) -> dict[str, Column]:
    """Columns of the location dimension for one posting, from its parsed place array.

    Returns, in order: location_key, country_code, country_name,
    area_level_2..4 (missing as '__UNKNOWN__'), granularity_level,
    lowest_level_name and location_path.  The key hashes the four levels
    before the unknown placeholder is filled in.
    """
    code = country
    levels = [clean(F.try_element_at(area_levels, F.lit(i))) for i in range(1, 5)]
    l1, l2, l3, l4 = levels
    depth = sum((lvl.isNotNull().cast("int") for lvl in levels[1:]), levels[0].isNotNull().cast("int"))
    key = F.md5(F.concat_ws("-", *[F.coalesce(lvl, F.lit(NULL_KEY_PART)) for lvl in levels]))
    filled = [F.coalesce(lvl, F.lit(UNKNOWN)) for lvl in (l2, l3, l4)]
    return {
        "location_key": key,
        "country_code": clean(code),
        "country_name": l1,
        "area_level_2": filled[0],
        "area_level_3": filled[1],
        "area_level_4": filled[2],
        "granularity_level": depth.cast("int"),
        "lowest_level_name": F.coalesce(l4, l3, l2, l1),
        "location_path": F.concat_ws(" > ", l1, *filled),
    }
