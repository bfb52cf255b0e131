"""The flagship disclosure report kept current while raw postings are appended.

Each micro-batch of new raw rows is reduced to two small partial tables,
written under the batch id (so a replayed batch replaces its own attempt):

* per category key: fact rows ``n``, non-NULL flags ``m`` and disclosed ``d``;
* the distinct recovered search statistics (mean, count, tag, label).

The report at any time is the sum of the count partials and the union of the
statistics partials, fed through the flagship arithmetic.  Sums and distinct
sets are associative, so the result after all rows arrive equals the batch
report over the whole table, however the stream was split or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancy_analytics.config import OCCUPATION
from vacancy_analytics.operators import marts, staging
from vacancy_analytics.schemas import RAW_POSTINGS
from vacancy_analytics.streaming.outputs import read_batches, write_batch

COUNTS_SCHEMA = "category_key string, n bigint, m bigint, d bigint"
PULLS_SCHEMA = (
    "reported_mean_salary double, reported_total_count int, category_tag string, category_label string"
)


def _partials(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    fct = marts.fct_postings(staging.stg_postings(batch))
    write_batch(marts.disclosure_counts(fct, ["category_key"]), f"{state_dir}/counts", batch_id)
    write_batch(staging.stg_category_pulls(batch), f"{state_dir}/pulls", batch_id)


def start_disclosure_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start folding appended raw postings into the partial tables under ``state_dir``."""
    reader = spark.readStream.schema(RAW_POSTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: _partials(df, state_dir, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def disclosure_report(spark: SparkSession, state_dir: str, search_categories: DataFrame) -> DataFrame:
    """The flagship report from everything folded in so far."""
    counts = (
        read_batches(spark, f"{state_dir}/counts", COUNTS_SCHEMA)
        .groupBy("category_key")
        .agg(F.sum("n").alias("n"), F.sum("m").alias("m"), F.sum("d").alias("d"))
    )
    pulls = read_batches(spark, f"{state_dir}/pulls", PULLS_SCHEMA).distinct()
    dim = marts.dim_category(pulls, search_categories)
    occupations = dim.where(F.col("tag_type") == OCCUPATION).select("category_key", "category_label")
    return marts.disclosure_from_counts(occupations, counts).select(
        "category_label", "postings", "disclosed", "disclosure_rate"
    )
