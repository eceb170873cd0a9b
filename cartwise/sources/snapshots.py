"""Stored tables that are replaced atomically.

Each write goes to a fresh version folder under the table folder; only after
Spark's job commit has finished is the version name appended to the table's
commit log (a folder of small JSON files, one per commit).  Readers take the
newest committed version.  A write that stops midway therefore leaves the
previous version in place, and a repeated write never appends to the old
contents.  Nothing is ever deleted: superseded versions stay readable until
an operator removes them with a retention job of their own.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, table_dir: str, version: str) -> None:
    (
        spark.createDataFrame([(version,)], "version STRING")
        .coalesce(1)
        .write.mode("append")
        .json(posixpath.join(table_dir, COMMIT_LOG))
    )


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    try:
        row = (
            spark.read.schema("version STRING")
            .json(posixpath.join(table_dir, COMMIT_LOG))
            .agg(F.max("version").alias("version"))
            .first()
        )
    except AnalysisException:
        return None
    return row["version"] if row else None


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet", **options: str) -> str:
    """Store ``df`` as the new contents of ``table_dir``; returns the version folder."""
    version = new_version()
    path = posixpath.join(table_dir, version)
    df.write.format(fmt).options(**options).save(path)
    commit_version(df.sparkSession, table_dir, version)
    return path


def snapshot_path(spark: SparkSession, table_dir: str) -> str:
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return posixpath.join(table_dir, version)


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(snapshot_path(spark, table_dir))


def store_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as a new snapshot and return the stored rows read back."""
    path = write_snapshot(df, table_dir)
    return df.sparkSession.read.parquet(path)
