"""Left joins whose work stays level when one key stands on most rows.

Spark divides a hot key at run time only where both sides come straight from a shuffle.  A
lookup that is itself an aggregate, like the employer dimension, prevents that.  Here the hot keys
are counted first, their rows are dealt over several parts, and the lookup's row of such a key
is repeated once per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000
"""A key on more than one in this many rows is divided, into parts of about that size."""


def level_left_join(rows: DataFrame, lookup: DataFrame, key: str, deal_by: str, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` left-joined to ``lookup``, which has few rows per ``key``.

    The rows of a hot key are dealt by a hash of ``deal_by``, and so are rows whose key is
    NULL, which match nothing.  At most ``SHARES`` keys are hot whatever the input, and all their
    lookup parts number less than twice that.  Where ``rows`` is costly to compute twice, ``counted`` is
    a plainer table with the same keys to find the hot ones in.
    """
    counts = (rows if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = F.broadcast(counts.agg(F.sum("_rows").alias("_total")))  # one row
    hot = counts.join(total, F.col("_rows") * SHARES > F.col("_total"))
    hot = F.broadcast(hot.select(key, F.ceil(F.col("_rows") * SHARES / F.col("_total")).cast("int").alias("_parts")))
    parts = F.when(F.col(key).isNull(), F.lit(SHARES)).otherwise(F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(deal_by), parts).cast("int"))
    repeated = lookup.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [key, "_part"], "left").drop("_part")
