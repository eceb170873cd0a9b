import os

import pytest
from pyspark.sql import functions as F

from cartwise.plans import ingest
from cartwise.sources import csv_lines
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (ingest.csv_quarantine, ingest.CSV_QUARANTINE_SQL),
        (ingest.load_order_csv_files, ingest.LOAD_ORDER_CSV_FILES_SQL),
    ],
    ids=["csv_quarantine", "load_order_csv_files"],
)
def test_csv_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_line_reasons_on_built_lines(spark):
    # Made-up delivery lines covering each rejection reason and quoting rule.
    header = "product_id,product_name,aisle_id,department_id"
    lines = [
        (1, header),
        (2, '30,"milk ""whole"", 1l",2,2'),
        (3, ""),
        (4, header),
        (5, '31,"unclosed,2,2'),
        (6, "32,tea,2"),
        (7, "33,tea,2,2,9"),
        (8, "34,tea, 12 ,2"),
        (9, "35,tea,1e3,2"),
        (10, "36,tea,n/a,2"),
        (11, "37,,3,4\r"),
        (12, '38,"x"y,3,4'),
        (13, "-39,café,,"),
    ]
    uploads = spark.createDataFrame(
        [("incoming/2026-01-05/products.csv", n, text) for n, text in lines], "file_name STRING, line_number BIGINT, line STRING"
    )
    classified = csv_lines.classify_lines(uploads)
    reasons = {r["line_number"]: r["reason"] for r in classified.collect()}
    assert reasons == {
        2: None,
        3: "empty",
        4: "header",
        5: "malformed",
        6: "malformed",
        7: "malformed",
        8: "bad_value",
        9: "bad_value",
        10: "bad_value",
        11: None,
        12: "malformed",
        13: None,
    }
    rows = {r["product_id"]: r for r in csv_lines.typed_rows(classified, "products").collect()}
    assert rows[30]["product_name"] == 'milk "whole", 1l'
    assert rows[37]["product_name"] is None and rows[37]["department_id"] == 4
    assert rows[-39]["aisle_id"] is None and rows[-39]["product_name"] == "café"
    summary = csv_lines.load_summary(uploads, classified).collect()
    assert [(r["table_name"], r["files"], r["bad_lines"], r["loaded"], r["row_count"]) for r in summary] == [
        ("products", 1, 8, False, None)
    ]


def test_materialized_grains_read_back_unchanged(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in ingest.materialize_feature_grains(spark, data_dir).collect()}
    fb = ingest.build(spark, data_dir)
    assert counts == {
        "user_features": fb.uf.count(),
        "product_features": fb.pf.count(),
        "user_product_features": fb.upf.count(),
    }
    again = {r["table_name"]: r["row_count"] for r in ingest.materialize_feature_grains(spark, data_dir).collect()}
    assert again == counts
    assert fb.uf.where(F.col("uf_num_orders") <= 0).count() == 0


def test_failed_load_leaves_the_stored_table_unchanged(spark, scratch_dir):
    # Made-up deliveries: a clean products file, then one holding a bad value.
    from cartwise.session import dataset_root
    from cartwise.sources.snapshots import read_snapshot

    header = "product_id,product_name,aisle_id,department_id"
    schema = "file_name STRING, line_number BIGINT, line STRING"
    folder = os.path.join(scratch_dir, "delivery")
    first = [("incoming/2026-01-05/products.csv", n, t) for n, t in enumerate([header, "1,tea,2,3", "2,jam,4,5"], 1)]
    spark.createDataFrame(first, schema).write.parquet(os.path.join(folder, "csv_uploads.parquet"))
    summary = {r["table_name"]: r for r in ingest.load_order_csv_files(spark, folder).collect()}
    assert summary["products"]["loaded"] and summary["products"]["row_count"] == 2
    stored_dir = os.path.join(dataset_root(spark, folder), "loaded", "products")
    assert read_snapshot(spark, stored_dir).count() == 2

    second = first + [("incoming/2026-01-06/products.csv", n, t) for n, t in enumerate([header, "3,oil,x,1"], 1)]
    spark.createDataFrame(second, schema).write.mode("overwrite").parquet(os.path.join(folder, "csv_uploads.parquet"))
    summary = {r["table_name"]: r for r in ingest.load_order_csv_files(spark, folder).collect()}
    assert (summary["products"]["files"], summary["products"]["bad_lines"], summary["products"]["loaded"]) == (2, 1, False)
    assert summary["products"]["row_count"] is None
    assert sorted(r["product_id"] for r in read_snapshot(spark, stored_dir).collect()) == [1, 2]


def test_features_from_delivered_lines(spark, tmp_path):
    # Made-up deliveries: product 20 moves to another aisle, order 2 is corrected, and bad lines change nothing.
    files = {
        "d1/orders.csv": ["1,7,prior,1,0,9,", "2,7,test,3,0,9,1", "2,7,test,2,0,9,4.0", "2,7,test,2,0,9,4.0", "x,7,prior,5,0,9,1", ",7,prior,9,0,9,1"],
        "d1/order_products__prior.csv": ["1,10,1,0", "1,20,2,0", "9,20,2,0", "1,30"],
        "d1/order_products__train.csv": [],
        "d1/products.csv": ["10,milk,1,1", "20,tea,2,1"],
        "d2/products.csv": ["20,tea,3,1", ",none,4,1"],
    }
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(["header", *lines], 1)]
    uploads = spark.createDataFrame(rows, "file_name STRING, line_number BIGINT, line STRING")
    uploads.write.parquet(str(tmp_path / "csv_uploads.parquet"))
    for _ in range(2):
        table = ingest.csv_to_feature_table(spark, str(tmp_path))
        assert len(table.columns) == 29
        got = {r.product_id: (r.user_id, r.order_id, r.eval_set, r.upf_orders_since_last_order, r.aisle_id) for r in table.collect()}
        assert got == {10: (7, 2, "test", 1, 1), 20: (7, 2, "test", 1, 3)}


def test_features_from_the_delivered_files(spark, data_root):
    table = ingest.csv_to_feature_table(spark, os.path.join(data_root, "sf0.01"))
    assert table.count() == table.select("order_id", "product_id").distinct().count() > 0
