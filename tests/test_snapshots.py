import os

import pytest
from pyspark.sql import functions as F

from cartwise.sources import snapshots


def test_rewrite_replaces_and_failed_write_keeps_old(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, table)
    snapshots.write_snapshot(spark.range(5), table)
    snapshots.write_snapshot(spark.range(3), table)
    assert snapshots.read_snapshot(spark, table).count() == 3

    # A write whose job fails partway: the error surfaces and readers still see the last committed rows.
    failing = spark.range(100).withColumn("x", F.when(F.col("id") == 97, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        snapshots.write_snapshot(failing, table)
    assert sorted(r["id"] for r in snapshots.read_snapshot(spark, table).collect()) == [0, 1, 2]


def test_store_table_returns_the_written_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "stored")
    df = spark.createDataFrame([(1, None), (2, "b")], "k INT, v STRING")
    stored = snapshots.store_table(df, table)
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[0]) == [(1, None), (2, "b")]
    assert stored.schema == df.schema
