import os

import pytest

from cartwise.plans import features as jobs
from tests.helpers import assert_matches_sql

CASES = [
    (jobs.train_reorder_rate, jobs.TRAIN_REORDER_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.user_order_stats(spark, data_dir))
    assert "PushedFilters: [IsNotNull(eval_set), EqualTo(eval_set,prior)]" in plan
    assert "order_hour_of_day" not in plan and "received_at" not in plan
    fb = jobs.build(spark, data_dir)
    products_scan = [line for line in _plan(fb.product_stats).splitlines() if "product_name" in line]
    assert products_scan == []


def test_candidates_are_not_shuffled(spark, data_root):
    fb = jobs.build(spark, os.path.join(data_root, "sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(fb.table)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
