"""Build, check and publish the warehouse as named tables apart from the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.operators import quality
from vacancy_analytics.plans.warehouse import Warehouse
from vacancy_analytics.sources.scratch import Scratch
from vacancy_analytics.sources.sinks import make_current, new_version, publish_version, version_path

PUBLISH_SCHEMA = "relation string, row_count bigint, published boolean"


def publish_warehouse(w: Warehouse, target_dir: str, allow_failures: bool = False) -> DataFrame:
    """Run every quality check, then publish each relation unless a check failed.

    The checks run before anything is written to ``target_dir``, over a copy of the
    staged postings kept with the job's other intermediate tables.  The quality report
    is always published.  When every check passes (or failures are allowed), all
    relations are written as one new release, and one step makes it the current one for
    readers; otherwise the old release stays.  ``read_published(spark, target_dir, name)``
    reads a relation.  Returns one row per relation with its row count and whether it was
    published.
    """
    root = target_dir.rstrip("/")
    spark = w.spark
    scratch = Scratch(spark, "publish")
    checked = w.for_checks(scratch)
    report = quality.evaluate(quality.all_checks(), {"raw_postings": w.raw, **checked.relations()})
    report = scratch.store(quality.results_only(report), "report")
    failed = report.where(~F.col("passed")).limit(1).count() > 0
    publish_version(report, f"{root}/quality_report")
    publish = allow_failures or not failed
    # with failures, values that can't be read must stop the publish, not turn into NULL
    relations = (w if failed and publish else checked).relations()
    rows, release = [], version_path(root, new_version())
    for name, df in relations.items():
        if publish:
            df.write.parquet(f"{release}/{name}")
            df = spark.read.parquet(f"{release}/{name}")
        rows.append((name, int(df.count()), publish))
    if publish:
        make_current(spark, root, release.rsplit("/", 1)[1])
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)
