"""Declared schemas of every input and stored table.

Inputs are always read with these schemas; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The stored raw posting table: one row per loaded posting, keyed by the
# untrimmed advert id.
RAW_POSTINGS = StructType(
    [
        StructField("job_id", StringType()),
        StructField("title", StringType()),
        StructField("company", StringType()),
        StructField("location_display", StringType()),
        StructField("location_area", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("category_tag", StringType()),
        StructField("category_label", StringType()),
        StructField("salary_min", DoubleType()),
        StructField("salary_max", DoubleType()),
        StructField("salary_is_predicted", StringType()),
        StructField("contract_time", StringType()),
        StructField("contract_type", StringType()),
        StructField("created", StringType()),
        StructField("description", StringType()),
        StructField("redirect_url", StringType()),
        StructField("country", StringType()),
        StructField("page", IntegerType()),
        StructField("search_params", StringType()),
        StructField("mean", DoubleType()),
        StructField("count", IntegerType()),
        StructField("ingested_at", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_POSTINGS.fields]

# One landed search response.  The first four columns are the landing key.
SEARCH_PAGES = StructType(
    [
        StructField("run_id", LongType()),
        StructField("country", StringType()),
        StructField("category", StringType()),
        StructField("page", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("extra_params", MapType(StringType(), StringType())),
        StructField("body", StringType()),
    ]
)
LANDING_KEY = ["run_id", "country", "category", "page"]
PULL_KEY = ["run_id", "country", "category"]

# A posting inside a response body, as far as the loader reads it.  Unknown
# keys are ignored; any key may be absent.
POSTING_JSON = StructType(
    [
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("company", StructType([StructField("display_name", StringType())])),
        StructField(
            "location",
            StructType(
                [
                    StructField("display_name", StringType()),
                    StructField("area", ArrayType(StringType())),
                ]
            ),
        ),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField(
            "category",
            StructType([StructField("tag", StringType()), StructField("label", StringType())]),
        ),
        StructField("salary_min", DoubleType()),
        StructField("salary_max", DoubleType()),
        StructField("salary_is_predicted", StringType()),
        StructField("contract_time", StringType()),
        StructField("contract_type", StringType()),
        StructField("created", StringType()),
        StructField("description", StringType()),
        StructField("redirect_url", StringType()),
    ]
)

# Field that receives the text of a body that is not valid JSON.

# A response body: the reported total, the reported mean salary and a page
# of postings.
SEARCH_BODY = StructType(
    [
        StructField("count", IntegerType()),
        StructField("mean", DoubleType()),
        StructField("results", ArrayType(POSTING_JSON)),
    ]
)

COUNTRY_CODES = StructType(
    [StructField("country_code", StringType()), StructField("country_name", StringType())]
)
SEARCH_CATEGORIES = StructType(
    [StructField("tag", StringType()), StructField("position", IntegerType())]
)
SEARCH_COUNTRIES = StructType(
    [StructField("country_code", StringType()), StructField("position", IntegerType())]
)

# Result of every data-quality check.
CHECK_RESULT = StructType(
    [
        StructField("relation", StringType()),
        StructField("check_kind", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_postings": RAW_POSTINGS,
    "search_pages": SEARCH_PAGES,
    "country_codes": COUNTRY_CODES,
    "search_categories": SEARCH_CATEGORIES,
    "search_countries": SEARCH_COUNTRIES,
}
