import os
from pyspark.sql import functions as F

from cartwise.operators import model, prep
from cartwise.schemas import FEATURES


def test_lower_median_picks_the_lower_middle_value(spark):
    # Made-up values: 1, 2, 3, 10 give 2; a wholly NULL column gives 0.
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "a DOUBLE, b DOUBLE")
    fills = prep.fill_values(prep.lower_medians(df, ["a", "b"]))
    assert fills == {"a": 2.0, "b": 0.0}


def test_grouped_medians_equal_separate_medians(spark):
    rows = [(g, float(v)) for g in range(3) for v in range(g * 7, g * 7 + 5 + g)] + [(1, None), (2, 4.0), (2, 4.0)]
    df = spark.createDataFrame(rows, "g INT, x DOUBLE")
    grouped = {(r["g"], r["feature"]): r["fill"] for r in prep.lower_medians(df, ["x"], group="g").collect()}
    for g in range(3):
        alone = prep.fill_values(prep.lower_medians(df.where(F.col("g") == g), ["x"]))
        assert grouped[(g, "x")] == alone["x"]


def test_blocked_running_sum_matches_a_plain_window(spark):
    # Made-up rows: one key with many rows spanning several blocks, one small key, repeated order values.
    from pyspark.sql import Window

    from cartwise.functions.running import blocked_running_sum

    rows = [(1, n, n % 7, float(n % 5)) for n in range(1, 3000)] + [(2, 1, 0, 4.0), (2, 1, 1, 2.0), (2, 3, 0, 1.5)]
    df = spark.createDataFrame(rows, "k INT, n INT, tie INT, v DOUBLE")
    got = blocked_running_sum(df, ["k"], ["n", "tie"], "v", "s", block_size=100)
    w = Window.partitionBy("k").orderBy("n", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("s", F.sum("v").over(w))
    assert sorted(map(tuple, got.select("k", "n", "tie", "s").collect())) == sorted(
        map(tuple, want.select("k", "n", "tie", "s").collect())
    )


def test_folds_keep_users_whole_and_split_evenly(spark, data_root):
    from cartwise.plans import training

    data_dir = os.path.join(data_root, "sf0.01")
    folds = training.fold_assignment(spark, data_dir)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 0.25 * sum(sizes)
    split = training.user_holdout_split(spark, data_dir)
    fit_share = split.where(F.col("side") == "fit").count() / split.count()
    assert 0.7 < fit_share < 0.9
    # The same user always lands on the same side, however the rows are partitioned.
    shuffled = split.repartition(7).select("user_id", prep.holdout_side().alias("again"))
    assert shuffled.join(split, "user_id").where(F.col("again") != F.col("side")).count() == 0
    rows = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "user_id BIGINT, product_id BIGINT")
    by_row = rows.select(prep.fold_of(fold_by=("user_id", "product_id")).alias("f")).collect()
    assert all(0 <= r["f"] < 3 for r in by_row)


def test_model_search_is_stored_per_row_fingerprint(spark, data_root):
    import time

    from cartwise.plans import training

    data_dir = os.path.join(data_root, "sf0.001")
    fit, _ = training.fit_and_validation_rows(spark, data_dir, stored=True)
    first = sorted(map(tuple, training.model_search(spark, data_dir, fit).collect()))
    start = time.perf_counter()
    again = sorted(map(tuple, training.model_search(spark, data_dir, fit).collect()))
    assert again == first and time.perf_counter() - start < 30
    changed = fit.withColumn("upf_perc_all_orders", F.when(F.col("order_id") == F.lit(fit.first()["order_id"]), F.lit(0.123)).otherwise(F.col("upf_perc_all_orders")))
    assert training.rows_fingerprint(changed) != training.rows_fingerprint(fit)
    assert training.rows_fingerprint(fit.repartition(5)) == training.rows_fingerprint(fit)


def test_blocked_previous_matches_lag(spark):
    # Made-up rows: one key spanning many blocks with gaps in the numbering, and a one-row key.
    from pyspark.sql import Window

    from cartwise.functions.running import blocked_previous

    rows = [(1, n, float(n * 3 % 11)) for n in range(1, 700, 3)] + [(2, 5, 1.0)]
    df = spark.createDataFrame(rows, "k INT, n INT, v DOUBLE")
    got = blocked_previous(df, ["k"], "n", "v", "p", block_size=50)
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("n")))
    assert sorted(map(tuple, got.select("k", "n", "p").collect()), key=lambda r: (r[0], r[1])) == sorted(
        map(tuple, want.select("k", "n", "p").collect()), key=lambda r: (r[0], r[1])
    )


def test_best_setting_takes_the_earliest_of_equals(spark):
    schema = "grid_index INT, avg_auc DOUBLE"
    metrics = spark.createDataFrame([(3, 0.8), (1, 0.8), (0, 0.7), (2, None)], schema)
    assert model.best_setting(metrics).first()["grid_index"] == 1
    assert model.best_setting(metrics, larger_is_better=False).first()["grid_index"] == 0


def test_fingerprint_tells_where_nulls_are(spark):
    from cartwise.plans.training import rows_fingerprint

    schema = "a INT, b INT"
    assert rows_fingerprint(spark.createDataFrame([(None, 5)], schema)) != rows_fingerprint(spark.createDataFrame([(5, None)], schema))


def test_training_rows_of_a_user_stay_together(spark):
    rows = spark.range(4000).selectExpr("id % 200 AS user_id", "id AS product_id").repartition(7)
    places = model.spread(rows).select("user_id", F.spark_partition_id().alias("part"))
    assert places.distinct().count() == 200 and places.select("part").distinct().count() > 10
    assert model.spread(rows.drop("user_id")).count() == 4000


def test_rows_are_dealt_once_for_all_folds(spark, monkeypatch):
    # Made-up candidates whose label follows the first feature.
    features = [F.rand(i).alias(c) for i, c in enumerate(FEATURES)]
    rows = spark.range(2000).select((F.col("id") % 300).alias("user_id"), *features).withColumn("reordered", (F.col(FEATURES[0]) > 0.5).cast("int"))
    dealt, spread = [], model.spread
    monkeypatch.setattr(model, "spread", lambda df: dealt.append(df) or spread(df))
    together = model.cross_validate(rows, grid=model.GRID[:2], folds=2).collect()
    assert len(dealt) == 1 and all(r["avg_auc"] > 0.95 for r in together)
    monkeypatch.setattr(model, "ROWS_AT_ONCE", 1)
    assert model.cross_validate(rows, grid=model.GRID[:2], folds=2).collect() == together
