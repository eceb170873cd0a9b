"""Large line tables are spread over tasks by their number of rows, with the same results."""

import pytest

from cartwise.functions import dealing
from cartwise.operators import features, reports
from tests.helpers import assert_same_rows, spark_rows

TASKS = 20


@pytest.fixture(scope="module")
def tables(spark):
    """2,000 order lines: 40 users with 10 orders of 5 products each, the last order a target."""
    orders = spark.range(400).selectExpr(
        "id AS order_id", "id div 10 AS user_id", "if(id % 10 = 9, 'train', 'prior') AS eval_set", "id % 10 + 1 AS order_number",
        "if(id % 10 = 0, null, double(id % 7)) AS days_since_prior_order",
    )
    lines = spark.range(2000).selectExpr(
        "id div 5 AS order_id", "id * 7 % 23 AS product_id", "id % 5 + 1 AS add_to_cart_order", "id % 2 AS reordered"
    )
    return orders, lines


def grain(orders, lines):
    return features.line_grain(orders, lines)


def history(orders, lines):
    return reports.history_lines(orders, lines)


@pytest.mark.parametrize("job", [grain, history])
def test_tasks_follow_the_number_of_lines(spark, tables, monkeypatch, job):
    whole = job(*tables)
    assert whole.rdd.getNumPartitions() < TASKS
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2000 // TASKS)
    dealt = job(*tables)
    assert dealt.rdd.getNumPartitions() == TASKS
    assert_same_rows(spark_rows(dealt), spark_rows(whole), whole.columns)


def test_each_target_order_tells_what_it_holds(spark, tables):
    orders, lines = tables
    products = lines.select("product_id").distinct().selectExpr("product_id", "1L AS aisle_id", "1L AS department_id")
    purchases = features.user_purchases(
        features.line_grain(orders, lines.where("order_id % 10 < 9")), products, features.user_order_stats(orders), orders,
        lines.where("order_id % 10 = 9"),
    )
    told = purchases.selectExpr("inline(targets)", "product_id").where("bought").select("order_id", "product_id")
    known = purchases.selectExpr("user_id * 10 + 9 AS order_id", "product_id")
    assert_same_rows(spark_rows(told), spark_rows(lines.select("order_id", "product_id").distinct().join(known, ["order_id", "product_id"])))
