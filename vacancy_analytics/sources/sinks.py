"""Publishing tables so that readers always see one whole version.

A published table is a folder of immutable version folders plus small numbered
``_CURRENT-n`` files, of which the highest names the live version.  A publish writes a
new version with one distributed write and then adds the next number with a rename, so
at every moment a reader finds one whole version.  A version may hold several tables, which then
all change in that one step.  Older versions are left in place for readers still using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.sources import files


def publish_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it current."""
    version = new_version()
    df.write.parquet(version_path(table_dir, version))
    make_current(df.sparkSession, table_dir, version)
    return version


def new_version() -> str:
    return f"version-{uuid.uuid4().hex}"


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/{version}"


def _pointers(spark: SparkSession, table_dir: str) -> list[str]:
    return [f for f in files.list_files(spark, table_dir) if files.basename(f).startswith("_CURRENT-")]


def make_current(spark: SparkSession, table_dir: str, version: str) -> None:
    """Point readers of the table at a written version in one step."""
    root = table_dir.rstrip("/")
    newest = next(reversed(_pointers(spark, root)), "_CURRENT-0")
    pending = f"{root}/_pending-{version}"
    files.write_marker(spark, pending, version)
    target = f"{root}/_CURRENT-{int(newest.rsplit('-', 1)[1]) + 1:012d}"
    if not files.rename(spark, pending, target):
        raise RuntimeError(f"another publish of {table_dir} came first")


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    newest = next(reversed(_pointers(spark, table_dir)), None)
    return files.read_marker(spark, newest) if newest else None


def read_published(spark: SparkSession, table_dir: str, table: str = "") -> DataFrame:
    """The current version of a published table, or of one of the tables published together."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"nothing published at {table_dir}")
    return spark.read.parquet(f"{version_path(table_dir, version.strip())}/{table}")
