"""Where jobs keep what they store.

Stored tables, stream checkpoints and exported files go under one root per
input folder.  The root is ``spark.cartwise.tableRoot`` when the session sets
it, else a ``cartwise`` folder inside the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage that every executor can reach.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_ROOT_CONF = "spark.cartwise.tableRoot"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; raises when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage "
            "(or spark.cartwise.tableRoot for stored tables)"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def table_root(spark: SparkSession) -> str:
    """Root folder for every table this library stores."""
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return posixpath.join(base.rstrip("/"), "cartwise")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the outputs derived from one input folder.

    The folder name carries a short digest of the full input path, so jobs
    over different inputs never overwrite or resume each other's state.
    """
    clean = data_dir.rstrip("/")
    tag = hashlib.md5(clean.encode("utf-8")).hexdigest()[:10]
    name = posixpath.basename(clean) or "data"
    return posixpath.join(table_root(spark), f"{name}-{tag}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    Used where several branches of one job reuse an expensive intermediate:
    the work runs once, the lineage is cut (a lost executor re-reads files
    instead of recomputing the joins), and each reader still gets column
    pruning and filter pushdown from the Parquet scan.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark).rstrip("/"), "cartwise-materialized", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
