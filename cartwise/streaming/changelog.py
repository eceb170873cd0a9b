"""A result table kept current by a streaming aggregation in update mode.

Each micro-batch's updated rows (full current values of the keys that
changed) go to a new folder named after the batch id, and the folder name
is appended to the table's commit log once the write has finished.
Readers keep, per key, the row of the highest batch.  A replayed batch
after a failure writes an identical second folder, so the result is the
same; an unfinished write is never committed and never read.

After every ``COMPACT_BATCHES`` batches the current rows are written to one
compacted folder.  Readers open the newest of these and the batches after it,
so a read costs as much as the table, however many batches came before.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources.snapshots import COMMIT_LOG, commit_version

BATCH_COL = "_batch"
COMPACT_BATCHES = 20


def folder_name(kind: str, batch_id: int) -> str:
    """Name of a folder with one batch (``b``) or with the current rows up to a batch (``c``)."""
    return f"{kind}{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def changelog_writer(table_dir: str, keys: list[str], compact_batches: int = COMPACT_BATCHES):
    """A ``foreachBatch`` function appending each batch's updated rows to ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = folder_name("b", batch_id)
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.parquet(posixpath.join(table_dir, folder))
        commit_version(spark, table_dir, folder)
        if len(committed_folders(spark, table_dir)) > compact_batches:
            compacted = folder_name("c", batch_id)
            rows = read_current(spark, table_dir, batch.schema, keys)
            rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.parquet(posixpath.join(table_dir, compacted))
            commit_version(spark, table_dir, compacted)

    return write


def committed_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """The newest compacted folder, if any, and the folders of later batches."""
    try:
        log = spark.read.schema("version STRING").json(posixpath.join(table_dir, COMMIT_LOG))
    except AnalysisException:
        return []
    compacted = log.where(F.col("version").startswith("c")).agg(F.max("version")).first()[0]
    batches = log.where(F.col("version").startswith("b")).distinct()
    if compacted:
        last_batch = compacted.split("-")[0].removeprefix("c")
        batches = batches.where(F.substring("version", 2, len(last_batch)) > last_batch)
    names = [row["version"] for row in batches.collect()]
    return [posixpath.join(table_dir, name) for name in ([compacted] if compacted else []) + names]


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row per key over all committed batches (empty with ``schema`` when none)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    folders = committed_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(full).parquet(*folders)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.fieldNames())
