"""Jobs that prepare training rows, fit and search the reorder model, and deliver baskets.

Fit and validation users come from a seeded hash of the user id (80/20);
cross-validation folds use a second seed.  The stored feature table is the
input of every model job, so model fitting starts from a short, cut lineage.
"""

from __future__ import annotations

import hashlib
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import baskets, evaluation, model, prep
from cartwise.operators import features as feat
from cartwise.operators.drift import feature_drift
from cartwise.plans.features import build, feature_rows, stored_feature_table
from cartwise.plans.scoring import BASKET_SCHEMA, basket_export_dir
from cartwise.schemas import FEATURE_TABLE_COLUMNS, FEATURES
from cartwise.session import dataset_root
from cartwise.sources.csv_export import read_csv, write_csv
from cartwise.sources.snapshots import commit_version, latest_version, new_version, read_snapshot, snapshot_path, store_table


def split_by_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the train and the test candidates as two tables; returns their candidates, orders, users and positives."""
    root = dataset_root(spark, data_dir)
    parts = prep.split_by_eval_set(build(spark, data_dir).labelled)
    train, test = (store_table(part, posixpath.join(root, name)) for part, name in zip(parts, ("train_candidates", "test_candidates")))
    return train.unionByName(test).groupBy("eval_set").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.col("reordered").cast("long")).alias("positives"),
    )


def user_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user on the fit side or the validation side (seeded hash, about 80/20)."""
    labelled = build(spark, data_dir).labelled
    users = labelled.where(F.col("eval_set") == "train").select("user_id").distinct()
    return users.select("user_id", prep.holdout_side().alias("side"))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of each fit-side user."""
    split = user_holdout_split(spark, data_dir)
    return split.where(F.col("side") == "fit").select("user_id", prep.fold_of().alias("fold"))


def train_rows(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    return feature_rows(spark, data_dir, "train", stored=stored)


def fit_and_validation_rows(spark: SparkSession, data_dir: str, stored: bool = False) -> tuple[DataFrame, DataFrame]:
    return prep.split_by_user(train_rows(spark, data_dir, stored=stored))


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every feature-table column over the train rows."""
    return prep.null_counts(train_rows(spark, data_dir), FEATURE_TABLE_COLUMNS)


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL features of all train and test rows and store both as tables; returns the fill value per feature.

    A fill value is the exact lower median over fit rows, 0 when wholly NULL.
    """
    table = feature_rows(spark, data_dir, stored=True)
    train, test = prep.split_by_eval_set(table)
    fit, _ = prep.split_by_user(train)
    fills = [(r["feature"], r["fill"]) for r in prep.lower_medians(fit, FEATURES).collect()]
    root = dataset_root(spark, data_dir)
    for rows, name in ((train, "filled_train"), (test, "filled_test")):
        store_table(prep.fill_nulls(rows, dict(fills)), posixpath.join(root, name))
    return spark.createDataFrame(fills, "feature STRING, fill DOUBLE")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value per feature as an approximate median of fit rows (rank error within 1/10000)."""
    fit, _ = fit_and_validation_rows(spark, data_dir)
    return prep.approx_medians(fit, FEATURES)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train row's 24 filled features as one ordered array of doubles."""
    rows = train_rows(spark, data_dir)
    fit, _ = prep.split_by_user(rows)
    fills = prep.fill_values(prep.lower_medians(fit, FEATURES))
    return prep.fill_nulls(rows, fills).select(
        "order_id", "product_id", F.col("reordered").alias("label"), prep.feature_array(FEATURES).alias("features")
    )


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count, min, max and mean of every feature per eval set."""
    return prep.profile_features(feature_rows(spark, data_dir), FEATURES)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far the test candidates lie from the train candidates that a model learns from."""
    return feature_drift(feature_rows(spark, data_dir), FEATURES)


def candidates_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target order: candidates, positives and, for train orders, lines of never-bought products."""
    fb = build(spark, data_dir)
    labelled = fb.labelled
    per_order = labelled.groupBy("order_id", "eval_set").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum(F.col("reordered").cast("long")).alias("positives")
    )
    bought = fb.tables.train_lines.select("order_id", "product_id").distinct()
    new_lines = (
        bought.join(labelled.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    return (
        per_order.join(new_lines, "order_id", "left")
        .withColumn(
            "new_lines",
            F.when(F.col("eval_set") == "train", F.coalesce(F.col("_new"), F.lit(0))).cast("long"),
        )
        .select("order_id", "eval_set", "candidates", "positives", "new_lines")
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-label rate of train candidates on each side of the user split."""
    labelled = build(spark, data_dir).labelled.where(F.col("eval_set") == "train")
    return (
        labelled.withColumn("side", prep.holdout_side())
        .groupBy("side")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("candidates"),
            F.sum(F.col("reordered").cast("long")).alias("positives"),
        )
        .withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("candidates").cast("double")))
    )


# ---------------------------------------------------------------------------
# Model jobs.


def reorder_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default tree model on fit users; probabilities for validation candidates."""
    fit, validation = fit_and_validation_rows(spark, data_dir, stored=True)
    fitted = model.train_model(fit)
    return model.score(fitted, model.with_label(validation)).select("order_id", "product_id", "label", "probability")


def rows_fingerprint(df: DataFrame) -> str:
    """Order-independent fingerprint of a table's rows: the row count and the sum of 64-bit row hashes.

    Hashes skip NULLs, so each row's hash covers which columns are NULL as well.
    """
    absent = [F.col(c).isNull() for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*df.columns, *absent).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def model_search(spark: SparkSession, data_dir: str, fit: DataFrame) -> DataFrame:
    """Cross-validated grid metrics for ``fit``, stored per content fingerprint and reused while it holds.

    The search is the costliest step of every model job.  Its result is
    kept under the dataset root, keyed by the fit rows' fingerprint, the
    folds and all model settings, so jobs over unchanged rows share one search
    and any change to the rows or settings starts a new one.
    """
    settings = (model.GRID, model.MAX_ITER, model.MODEL_SEED, model.model_partitions(spark), FEATURES, prep.NUM_FOLDS, prep.FOLD_SEED)
    key_text = f"{rows_fingerprint(fit)}|{settings}"
    key = hashlib.md5(key_text.encode("utf-8")).hexdigest()
    table_dir = posixpath.join(dataset_root(spark, data_dir), "model_search", key)
    if latest_version(spark, table_dir) is not None:
        return read_snapshot(spark, table_dir)
    return store_table(model.cross_validate(fit), table_dir)


def grid_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold AUC of each of the eight tree settings on fit users."""
    fit, _ = fit_and_validation_rows(spark, data_dir, stored=True)
    return model_search(spark, data_dir, fit)


def best_grid_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated setting with the highest mean AUC."""
    return model.best_setting(grid_cross_validation(spark, data_dir))


def _chosen(metrics: DataFrame):
    row = model.best_setting(metrics).first()
    if row is None or row["avg_auc"] is None:
        raise ValueError("cross-validation produced no AUC: a fold lacks positive or negative labels")
    return row


def refit_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The best setting of the search, fitted on all train rows of a newly stored feature table."""
    train = train_rows(spark, data_dir, stored=True)
    fit, _ = prep.split_by_user(train)
    return model.train_model(train, model.setting_of(_chosen(model_search(spark, data_dir, fit))))


def stored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_feature_table(spark, data_dir).where(F.col("eval_set") == "test")


def refit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best setting on all train rows and score every test candidate."""
    fitted = refit_model(spark, data_dir)
    return model.score(fitted, stored_test_rows(spark, data_dir)).select("order_id", "product_id", "user_id", "probability")


def store_model(spark: SparkSession, fitted: PipelineModel, model_dir: str) -> str:
    """Save a fitted model with its fill values as a new version; readers see it once it is complete."""
    version = new_version()
    fitted.save(posixpath.join(model_dir, version))
    commit_version(spark, model_dir, version)
    return version


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """The newest complete model stored under ``model_dir``."""
    return PipelineModel.load(snapshot_path(spark, model_dir))


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the final model, load it afresh and score the test candidates with both.

    ``score_with_stored_model`` is what a later run calls on its own.
    """
    model_dir = posixpath.join(dataset_root(spark, data_dir), "reorder_model")
    fitted = refit_model(spark, data_dir)
    store_model(spark, fitted, model_dir)
    before = model.score(fitted, stored_test_rows(spark, data_dir)).select(
        *stored_test_rows(spark, data_dir).columns, F.col("probability").alias("fitted_probability")
    )
    return score_with_stored_model(spark, before, model_dir).select("order_id", "product_id", "fitted_probability", "probability")


def score_with_stored_model(spark: SparkSession, candidates: DataFrame, model_dir: str) -> DataFrame:
    """Add ``probability`` to candidates by the newest stored model, without fitting."""
    return model.score(load_model(spark, model_dir), candidates)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain share of each feature in the model refitted on all train rows with the best setting."""
    return model.feature_importances(spark, refit_model(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed reorder rates on hold-out users in ten probability bands."""
    return evaluation.probability_calibration(reorder_model_fit(spark, data_dir))


def best_threshold_for(fitted, validation: DataFrame, rate: DataFrame):
    """Score validation rows with ``fitted`` and return the F1-best threshold row (raises when none)."""
    scored = model.score(fitted, model.with_label(validation))
    histogram = evaluation.score_histogram(scored, "probability", "label")
    best = evaluation.best_threshold(evaluation.threshold_curve(histogram, rate)).first()
    if best is None:
        raise ValueError("no threshold has a defined F1 on the validation users")
    return best


def model_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed reorder rate and lift per decile of the model's probability on hold-out users."""
    return evaluation.lift_by_decile(reorder_model_fit(spark, data_dir))


def tune_threshold(spark: SparkSession, data_dir: str, train: DataFrame, rate: DataFrame, refit_all: bool = False):
    """Search on fit users, score validation users, choose the F1-best threshold.

    Returns ``(metrics, best grid row, best threshold row, final model)``;
    with ``refit_all`` the final model on all train rows is fitted alongside
    the fit-user model (both need only the chosen setting), else it is None.
    """
    fit, validation = prep.split_by_user(train)
    metrics = model_search(spark, data_dir, fit)
    chosen = _chosen(metrics)
    setting = model.setting_of(chosen)
    with ThreadPoolExecutor(max_workers=2) as pool:
        on_fit = pool.submit(model.train_model, fit, setting)
        on_all = pool.submit(model.train_model, train, setting) if refit_all else None
        best = best_threshold_for(on_fit.result(), validation, rate)
        final = on_all.result() if on_all is not None else None
    return metrics, chosen, best, final


def holdout_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold with the best pooled F1 on validation users, with its precision, recall and the CV AUC."""
    train = train_rows(spark, data_dir, stored=True)
    rate = feat.reorder_rate(build(spark, data_dir).tables.train_lines)
    _, chosen, best, _ = tune_threshold(spark, data_dir, train, rate)
    return spark.createDataFrame(
        [
            (
                float(best["threshold"]),
                best["precision"],
                best["recall"],
                best["f1"],
                chosen["avg_auc"],
                int(chosen["grid_index"]),
                int(chosen["min_instances_per_node"]),
                int(chosen["max_depth"]),
                float(chosen["step_size"]),
            )
        ],
        "threshold DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, cv_auc DOUBLE, "
        "grid_index INT, min_instances_per_node INT, max_depth INT, step_size DOUBLE",
    )


def reorder_basket_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: features, search, threshold, refit, baskets for every test order, written as CSV."""
    table = feature_rows(spark, data_dir, stored=True)
    train = table.where(F.col("eval_set") == "train")
    test = table.where(F.col("eval_set") == "test")
    rate = feat.reorder_rate(build(spark, data_dir).tables.train_lines)
    _, _, best, final = tune_threshold(spark, data_dir, train, rate, refit_all=True)
    scored = model.score(final, test).select("order_id", "product_id", "probability")
    result = baskets.complete_baskets(scored, baskets.predicted_baskets(scored, float(best["threshold"])))
    out = basket_export_dir(spark, data_dir, "predicted_baskets")
    write_csv(result, out, single_file=True)
    return read_csv(spark, out, BASKET_SCHEMA)
