from pyspark.sql import functions as F

from cartwise.operators.drift import feature_drift
from cartwise.operators.prep import lower_medians, near_medians


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_medians_count_only_values_around_them(spark):
    rows = spark.range(20_001).select((F.col("id") % 2).alias("part"), F.col("id").cast("double").alias("a"), F.lit(None).cast("int").alias("b"))
    assert near_medians(rows, ["a", "b"], ["part"]).select("a").distinct().count() < 1000
    assert [tuple(r) for r in lower_medians(rows, ["a", "b"]).collect()] == [("a", 10_000.0), ("b", 0.0)]
    per_part = {(r["part"], r["feature"]): r["fill"] for r in lower_medians(rows, ["a", "b"], group="part").collect()}
    assert per_part == {(0, "a"): 10_000.0, (0, "b"): 0.0, (1, "a"): 9_999.0, (1, "b"): 0.0}


def test_drift_reads_candidates_once(spark):
    table = spark.range(100).select(F.when(F.col("id") < 50, "train").otherwise("test").alias("eval_set"), F.col("id").alias("a"))
    drift = feature_drift(table, ["a"])
    assert "Generate" not in _plan(drift)
    assert drift.first()["distance"] == 1.0
