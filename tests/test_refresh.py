"""Stored tables that grow by deliveries: the feature store and the changelog of a stream."""

import os
import posixpath
from pyspark.sql import types as T

from cartwise.operators.features import FeatureBuild
from cartwise.sources.tables import read_table
from cartwise.streaming.changelog import changelog_writer, committed_folders, read_current


def test_changelog_reads_the_compacted_table_and_later_batches(spark, scratch_dir):
    table = posixpath.join(scratch_dir, "table")
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("total", T.LongType())])
    write = changelog_writer(table, ["key"], compact_batches=3)
    want, opened = {}, []
    for batch in range(9):
        rows = [(0, batch), (batch, 10 * batch + 1), (None, batch)] if batch else [(0, 5)]
        write(spark.createDataFrame(rows, schema), batch)
        want |= dict(rows)
        opened.append(len(committed_folders(spark, table)))
        assert {r.key: r.total for r in read_current(spark, table, schema, ["key"]).collect()} == want
    assert opened == [1, 2, 3, 1, 2, 3, 1, 2, 3]
    # A batch that is written again after a failure changes nothing.
    write(spark.createDataFrame(rows, schema), 8)
    assert {r.key: r.total for r in read_current(spark, table, schema, ["key"]).collect()} == want
