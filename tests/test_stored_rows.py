"""Delivered CSV lines at the edges of the format, and tables that jobs must leave behind."""

import os
import posixpath

from pyspark.sql import functions as F

from cartwise.plans import training
from cartwise.schemas import FEATURES
from cartwise.session import dataset_root
from cartwise.sources.csv_lines import classify_lines
from cartwise.sources.snapshots import read_snapshot


def test_edge_lines_are_parsed_whole(spark):
    # Lines made up for this test.
    long_name = "x" * 50_000
    lines = ["product_id,product_name,aisle_id,department_id", ",name,1,2", ",,,", f'7,"{long_name}",1,2', "8,b,1,2\r", "9,b,1,2\r\r"]
    uploads = spark.createDataFrame(
        [("incoming/d/products.csv", i + 1, line) for i, line in enumerate(lines)], "file_name STRING, line_number LONG, line STRING"
    )
    found = {r["line_number"]: r for r in classify_lines(uploads).collect()}
    assert [found[n]["reason"] for n in (2, 3, 4, 5, 6)] == [None, None, None, None, "bad_value"]
    assert found[2]["values"] == [None, "name", "1", "2"]
    assert found[3]["values"] == [None] * 4
    assert found[4]["values"][1] == long_name


def test_filled_and_split_rows_are_stored(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fills = training.median_imputation(spark, data_dir)
    assert [r["feature"] for r in fills.collect()] == FEATURES
    counts = {r["eval_set"]: r["candidates"] for r in training.split_by_eval_set(spark, data_dir).collect()}
    root = dataset_root(spark, data_dir)
    for side in ("train", "test"):
        filled = read_snapshot(spark, posixpath.join(root, f"filled_{side}"))
        assert filled.count() == counts[side] == read_snapshot(spark, posixpath.join(root, f"{side}_candidates")).count()
        assert filled.where(" or ".join(f"{name} is null" for name in FEATURES)).count() == 0
        assert filled.where(F.col("eval_set") != side).count() == 0
