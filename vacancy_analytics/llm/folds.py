"""The split of documents into rows to learn from and rows held out for testing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents never learned from; False for a NULL id."""
    return F.coalesce(_remainder(doc_id) == 2, F.lit(False))


def may_learn(doc_id: Column) -> Column:
    """True for documents that a model may learn from; a NULL id is in neither part."""
    return F.coalesce(_remainder(doc_id) != 2, F.lit(False))


def sampled(doc_id: Column, share: Column | float) -> Column:
    """True for a fixed pseudo-random ``share`` of the ids, the same in every run."""
    return F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1 << 30)) < (F.lit(share) * (1 << 30)).cast("long")
