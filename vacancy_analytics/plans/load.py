"""Loading landed pages into the stored raw posting table.

The raw table is partitioned by load and bucketed by advert id.  Every load owns one
partition and writes it with Spark's dynamic partition overwrite: the rows are written
aside and take their place when all of them are there.  A load that was stopped has
therefore added nothing, and running a load again replaces its own rows, whether its pages
have been corrected since or not.  Rows of other loads are never touched.

A load adds the postings whose ids no *other* load has stored.  Stored rows stay in their
buckets while they are compared; only the new postings move.  Loads into one table must not
run at the same time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.config import MAX_PAGES, RAW_BUCKETS, RESULTS_PER_PAGE
from vacancy_analytics.operators.ingest import PageLoad
from vacancy_analytics.schemas import RAW_COLUMNS, RAW_POSTINGS
from vacancy_analytics.sources import files


@dataclass
class LoadOutcome:
    load_id: str
    rows_added: int


def raw_table(spark: SparkSession, raw_path: str, buckets: int = RAW_BUCKETS) -> str:
    """The name under which this session knows the raw table at ``raw_path``; made if it is new.

    ``buckets`` must be the same for all loads into a table.  With at least as many buckets as
    ``spark.sql.shuffle.partitions``, joins on the advert id leave the table where it is.
    """
    uri = files.shared_uri(spark, raw_path)
    name = f"raw_postings_{hashlib.sha256(uri.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_POSTINGS.fields)
    location = uri.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, load_id string) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load_id) "
        f"CLUSTERED BY (job_id) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def store_load(rows: DataFrame, raw_path: str, load_id: str, buckets: int = RAW_BUCKETS) -> LoadOutcome:
    """Make ``rows`` the rows of one load in the raw table, in place of any it had."""
    spark = rows.sparkSession
    table = raw_table(spark, raw_path, buckets)
    before = _load_files(spark, table, load_id)
    rows = rows.select(*RAW_COLUMNS, F.lit(load_id).alias("load_id"))
    rows.repartition(buckets, "job_id").write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    if before and before == _load_files(spark, table, load_id):
        # a dynamic overwrite leaves a partition alone that gets no rows
        name = load_id.replace("\\", "\\\\").replace("'", "\\'")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in RAW_POSTINGS.fields)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = '{name}') SELECT {nothing} WHERE false")
        spark.catalog.refreshTable(table)
    return LoadOutcome(load_id, spark.table(table).where(F.col("load_id") == load_id).count())


def _load_files(spark: SparkSession, table: str, load_id: str) -> set[str]:
    """Names of a load's files in the raw table, about one per bucket."""
    rows = spark.table(table).where(F.col("load_id") == load_id)
    return {r[0] for r in rows.select("_metadata.file_name").distinct().collect()}


def new_postings(load: PageLoad, raw_path: str, load_id: str, buckets: int = RAW_BUCKETS) -> DataFrame:
    """The postings of a load whose ids no other load has stored."""
    stored = load.winners.sparkSession.table(raw_table(load.winners.sparkSession, raw_path, buckets))
    return load.new_postings(stored.where(F.col("load_id") != load_id))


def load_pages(
    spark: SparkSession,
    pages: DataFrame,
    search_countries: DataFrame,
    search_categories: DataFrame,
    raw_path: str,
    load_id: str,
    page_size: int = RESULTS_PER_PAGE,
    max_pages: int = MAX_PAGES,
    buckets: int = RAW_BUCKETS,
) -> LoadOutcome:
    """Run one load of landed pages into the raw table at ``raw_path``, or run it again."""
    load = PageLoad(pages, search_countries, search_categories, page_size, max_pages, keep=True)
    try:
        load.errors().write.mode("overwrite").parquet(_errors_path(raw_path, load_id))
        return store_load(new_postings(load, raw_path, load_id, buckets), raw_path, load_id, buckets)
    finally:
        load.decoded.unpersist()


def _errors_path(raw_path: str, load_id: str) -> str:
    return f"{raw_path.rstrip('/')}._errors/{load_id}"


def load_errors(spark: SparkSession, raw_path: str, load_id: str) -> DataFrame:
    """The failures that a load met: pages that ended a pull, and postings without an id."""
    return spark.read.parquet(_errors_path(raw_path, load_id))
