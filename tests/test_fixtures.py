"""Hand-derived cases: small tables built by the tests, with expected values worked out by hand."""

import csv
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartwise.operators import  prep
from cartwise.plans import features
from cartwise.schemas import FEATURES

ORDERS = [
    # order_id, user_id, eval_set, order_number, dow, hour, gap
    (101, 1, "prior", 1, 0, 9, None),
    (102, 1, "prior", 2, 0, 9, 7.0),
    (103, 1, "prior", 3, 3, 9, 3.0),
    (104, 1, "train", 4, 1, 9, 5.0),
    (201, 2, "prior", 1, 2, 8, None),
    (202, 2, "prior", 2, 2, 18, 0.0),
    (203, 2, "test", 3, 2, 8, 14.0),
    (301, 3, "prior", 1, 1, 12, None),
    (0, 3, "train", 2, 5, 12, 4.0),
]
PRIOR = [(101, 10, 1, 0), (101, 20, 2, 0), (102, 10, 1, 1), (103, 30, 1, 0), (103, 10, 2, 1),
         (201, 10, 1, 0), (201, 40, 2, 0), (202, 40, 1, 1), (301, 20, 1, 0)]
TRAIN = [(104, 10, 1, 1), (104, 40, 2, 0), (0, 20, 1, 1)]
PRODUCTS = [(10, "apple", 1, 1), (20, "pear", 1, 1), (30, 'milk "whole", 1l', 2, 2), (40, "cheese", 3, 2)]

F3 = Fraction
# Expected feature table, one entry per (user, product) candidate.
EXPECTED = {
    (1, 10): dict(order_id=104, reordered=1, upf_perc_all_orders=1, upf_perc_reorder=1, upf_orders_per_day=F3(3, 10),
                  upf_reorders_per_day=F3(1, 5), upf_first_order_number=1, upf_first_order_day=0, upf_last_order_number=3,
                  upf_last_order_day=10, upf_avg_cart_order=F3(4, 3), upf_days_since_last_order=5,
                  upf_orders_since_last_order=1, uf_num_orders=3, uf_num_products_per_order=F3(5, 3),
                  uf_perc_reorder=F3(2, 3), uf_days_bw_first_last_order=10, uf_avg_days_bw_orders=F3(10, 3),
                  uf_num_products=3, uf_num_aisles=2, uf_num_departments=2, pf_perc_users=F3(2, 3),
                  pf_perc_all_orders=F3(2, 3), pf_perc_reorder=F3(2, 3), aisle_id=1, department_id=1),
    (1, 20): dict(order_id=104, reordered=0, upf_perc_all_orders=F3(1, 3), upf_perc_reorder=0, upf_orders_per_day=F3(1, 10),
                  upf_reorders_per_day=0, upf_first_order_number=1, upf_first_order_day=0, upf_last_order_number=1,
                  upf_last_order_day=0, upf_avg_cart_order=2, upf_days_since_last_order=15,
                  upf_orders_since_last_order=3, pf_perc_users=F3(2, 3), pf_perc_all_orders=F3(1, 3), pf_perc_reorder=0),
    (1, 30): dict(order_id=104, reordered=0, upf_perc_all_orders=F3(1, 3), upf_perc_reorder=None,
                  upf_orders_per_day=F3(1, 10), upf_reorders_per_day=None, upf_first_order_number=3,
                  upf_first_order_day=10, upf_last_order_day=10, upf_avg_cart_order=1, upf_days_since_last_order=5,
                  pf_perc_users=F3(1, 3), pf_perc_all_orders=F3(1, 6), pf_perc_reorder=0, aisle_id=2, department_id=2),
    (2, 10): dict(order_id=203, reordered=None, upf_perc_all_orders=F3(1, 2), upf_perc_reorder=0, upf_orders_per_day=None,
                  upf_reorders_per_day=None, upf_days_since_last_order=14, upf_orders_since_last_order=2,
                  uf_num_orders=2, uf_num_products_per_order=F3(3, 2), uf_perc_reorder=1,
                  uf_days_bw_first_last_order=0, uf_avg_days_bw_orders=0, uf_num_products=2, uf_num_aisles=2,
                  uf_num_departments=2),
    (2, 40): dict(order_id=203, reordered=None, upf_perc_all_orders=1, upf_perc_reorder=1, upf_last_order_number=2,
                  upf_avg_cart_order=F3(3, 2), upf_days_since_last_order=14, upf_orders_since_last_order=1,
                  pf_perc_users=F3(1, 3), pf_perc_all_orders=F3(1, 3), pf_perc_reorder=F3(1, 3), aisle_id=3,
                  department_id=2),
    (3, 20): dict(order_id=0, reordered=1, upf_perc_all_orders=1, upf_perc_reorder=None, upf_orders_per_day=None,
                  upf_reorders_per_day=None, upf_days_since_last_order=None, upf_orders_since_last_order=1,
                  uf_num_orders=1, uf_num_products_per_order=1, uf_perc_reorder=None,
                  uf_days_bw_first_last_order=None, uf_avg_days_bw_orders=None, uf_num_products=1, uf_num_aisles=1,
                  uf_num_departments=1),
}


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture-a"))
    orders = spark.createDataFrame(
        ORDERS,
        "order_id BIGINT, user_id BIGINT, eval_set STRING, order_number BIGINT, order_dow BIGINT, "
        "order_hour_of_day BIGINT, days_since_prior_order DOUBLE",
    ).withColumn("received_at", F.timestamp_seconds(F.col("order_id") * 3600 + 1_780_000_000))
    lines = "order_id BIGINT, product_id BIGINT, add_to_cart_order BIGINT, reordered BIGINT"
    orders.write.parquet(os.path.join(folder, "user_orders.parquet"))
    spark.createDataFrame(PRIOR, lines).write.parquet(os.path.join(folder, "order_products_prior.parquet"))
    spark.createDataFrame(TRAIN, lines).write.parquet(os.path.join(folder, "order_products_train.parquet"))
    spark.createDataFrame(
        PRODUCTS, "product_id BIGINT, product_name STRING, aisle_id BIGINT, department_id BIGINT"
    ).write.parquet(os.path.join(folder, "products.parquet"))
    return folder


def _close(got, want):
    if want is None:
        return got is None
    return got is not None and abs(float(got) - float(want)) < 1e-9


def test_feature_table_matches_hand_derived_values(spark, fixture_dir):
    rows = {(r["user_id"], r["product_id"]): r.asDict() for r in features.feature_table_build(spark, fixture_dir).collect()}
    assert set(rows) == set(EXPECTED)
    for key, expected in EXPECTED.items():
        for column, value in expected.items():
            assert _close(rows[key][column], value), (key, column, rows[key][column], value)


def test_totals_rate_and_medians(spark, fixture_dir):
    totals = features.order_totals(spark, fixture_dir).first()
    assert (totals["num_users_tot"], totals["num_orders_tot"], totals["num_reorder_tot"]) == (3, 6, 3)
    assert _close(features.train_reorder_rate(spark, fixture_dir).first()["reorder_rate"], F3(2, 3))
    train = features.feature_rows(spark, fixture_dir, "train")
    fills = prep.fill_values(prep.lower_medians(train, FEATURES))
    assert fills["upf_perc_reorder"] == 0
    assert _close(fills["upf_orders_per_day"], F3(1, 10))
    assert fills["upf_reorders_per_day"] == 0
    assert fills["upf_days_since_last_order"] == 5


SCORES = [(0.90, 1), (0.62, 0), (0.598, 1), (0.30, 1), (0.30, 0), (0.10, 0)]


def test_history_shape_and_late_arrivals(spark):
    # Made-up histories: user 1 is well formed; user 2 skips number 2 and has two targets, one not last;
    # user 3 has no target and its second order arrived 90 seconds before its first.
    from cartwise.operators import quality

    rows = [
        (11, 1, "prior", 1, "2026-02-01 10:00:00"), (12, 1, "train", 2, "2026-02-05 10:00:00"),
        (21, 2, "prior", 1, "2026-02-01 10:00:00"), (23, 2, "test", 3, "2026-02-03 10:00:00"),
        (24, 2, "train", 4, "2026-02-04 10:00:00"),
        (31, 3, "prior", 1, "2026-02-01 10:01:30"), (32, 3, "prior", 2, "2026-02-01 10:00:00"),
    ]
    orders = spark.createDataFrame(rows, "order_id BIGINT, user_id BIGINT, eval_set STRING, order_number BIGINT, received_at STRING")
    orders = orders.withColumn("received_at", F.to_timestamp("received_at"))
    flags = {r["user_id"]: r for r in quality.order_sequence_issues(orders).collect()}
    assert set(flags) == {2, 3}
    assert (flags[2]["numbering_broken"], flags[2]["target_not_last"], flags[2]["many_targets"]) == (True, True, True)
    assert (flags[3]["no_target"], flags[3]["numbering_broken"]) == (True, False)
    late = quality.late_orders(orders).collect()
    assert [(r["order_id"], r["lag_seconds"]) for r in late] == [(32, 90)]


def test_csv_files_lead_to_the_same_feature_table(spark, fixture_dir, scratch_dir):
    from cartwise.plans.ingest import features_from_csv_files
    from cartwise.schemas import CSV_TABLE_SCHEMAS

    files = {"orders": ORDERS, "order_products__prior": PRIOR, "order_products__train": TRAIN, "products": PRODUCTS}
    for table, rows in files.items():
        with open(os.path.join(scratch_dir, f"{table}.csv"), "w", newline="") as out:
            csv.writer(out).writerows([CSV_TABLE_SCHEMAS[table].fieldNames(), *rows])
    got = features_from_csv_files(spark, scratch_dir)
    want = features.feature_table_build(spark, fixture_dir)
    assert got.count() == len(EXPECTED)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
