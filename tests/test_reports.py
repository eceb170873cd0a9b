import os

import pytest

from cartwise.plans import reports
from tests.helpers import assert_matches_sql

CASES = [
    (reports.product_reorder_leaderboard, reports.PRODUCT_REORDER_LEADERBOARD_SQL),
    (reports.aisle_reorder_rates, reports.AISLE_REORDER_RATES_SQL),
    (reports.department_reorder_rates, reports.DEPARTMENT_REORDER_RATES_SQL),
    (reports.cart_position_reorder_rate, reports.CART_POSITION_REORDER_RATE_SQL),
    (reports.order_gap_distribution, reports.ORDER_GAP_DISTRIBUTION_SQL),
    (reports.orders_by_weekday_hour, reports.ORDERS_BY_WEEKDAY_HOUR_SQL),
    (reports.basket_size_by_user, reports.BASKET_SIZE_BY_USER_SQL),
    (reports.reorder_rate_by_days_since_prior, reports.REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL),
    (reports.department_basket_share, reports.DEPARTMENT_BASKET_SHARE_SQL),
    (reports.reorder_share_by_order_number, reports.REORDER_SHARE_BY_ORDER_NUMBER_SQL),
    (reports.user_reorder_propensity, reports.USER_REORDER_PROPENSITY_SQL),
    (reports.user_sample, reports.USER_SAMPLE_SQL),
    (reports.duplicate_line_report, reports.DUPLICATE_LINE_REPORT_SQL),
    (reports.dedup_order_lines, reports.DEDUP_ORDER_LINES_SQL),
    (reports.orphan_line_report, reports.ORPHAN_LINE_REPORT_SQL),
    (reports.uncatalogued_product_report, reports.UNCATALOGUED_PRODUCT_REPORT_SQL),
    (reports.order_sequence_check, reports.ORDER_SEQUENCE_CHECK_SQL),
    (reports.eval_set_check, reports.EVAL_SET_CHECK_SQL),
    (reports.reordered_flag_check, reports.REORDERED_FLAG_CHECK_SQL),
    (reports.product_name_cleanup, reports.PRODUCT_NAME_CLEANUP_SQL),
    (reports.duplicate_product_names, reports.DUPLICATE_PRODUCT_NAMES_SQL),
    (reports.late_order_report, reports.LATE_ORDER_REPORT_SQL),
    (reports.referential_integrity_summary, reports.REFERENTIAL_INTEGRITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_user_sample_keeps_whole_histories_whatever_the_partitioning(spark, data_root):
    from pyspark.sql import functions as F

    from cartwise.operators import reports as report_ops

    data_dir = os.path.join(data_root, "sf0.01")
    orders = spark.read.parquet(os.path.join(data_dir, "user_orders.parquet"))
    sample = report_ops.user_sample(orders)
    again = report_ops.user_sample(orders.repartition(11, "order_id"))
    assert sorted(r[0] for r in sample.select("order_id").collect()) == sorted(r[0] for r in again.select("order_id").collect())
    users = sample.select("user_id").distinct()
    whole = orders.join(users, "user_id", "left_semi")
    assert whole.count() == sample.count() > 0
    share = users.count() / orders.select("user_id").distinct().count()
    assert 0.002 < share < 0.03
    assert sample.columns == orders.columns and sample.where(F.col("order_id").isNull()).count() == 0


def test_name_keys_ignore_case_and_any_white_space(spark):
    from cartwise.operators.quality import product_name_cleanup

    names = ["\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c3", "\u00a0Oat\u3000\u00a0 Milk ", "oat milk", "\u0130zmir", "izmir", " \u00a0", None]
    rows = spark.createDataFrame(list(enumerate(names)), "product_id BIGINT, product_name STRING")
    got = {r["product_id"]: r for r in product_name_cleanup(rows).collect()}
    assert got[0]["name_key"] == got[1]["name_key"] and got[4]["name_key"] == got[5]["name_key"] == "izmir"
    assert got[2]["clean_name"] == "Oat Milk" and got[2]["name_key"] == got[3]["name_key"]
    assert got[6]["clean_name"] is None and got[7]["name_key"] is None
