"""Reorder model: median fill, feature assembly and gradient-boosted trees.

``reorder_pipeline`` is a regular ``pyspark.ml`` pipeline whose first stage
learns exact lower medians on the rows it is fitted on, so every fold and
every refit learns its own fill values and validation rows never leak into
them.  ``cross_validate`` runs the user-grouped search: fill values and
assembled vectors are computed once per fold, then the settings of the
grid are fitted concurrently on the cached fold.  Training rows are dealt once,
each user's together, for all folds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.evaluation import area_under_roc
from cartwise.operators.prep import NUM_FOLDS, fill_nulls, fill_values, fold_of, lower_medians, medians_of_counts, near_medians, value_counts
from cartwise.schemas import FEATURES

MAX_ITER = 10
MODEL_SEED = 0

MODEL_PARTITIONS_CONF = "spark.cartwise.modelPartitions"

#: Each fit keeps its binned rows (about 200 bytes each) until it ends; together, concurrent fits keep up to this many.
ROWS_AT_ONCE = 50_000_000


@dataclass(frozen=True)
class TreeSetting:
    min_instances_per_node: int = 1
    max_depth: int = 5
    step_size: float = 0.1


# Search grid in order, the first parameter varying slowest.
GRID = [
    TreeSetting(m, d, s)
    for m in (10, 25)
    for d in (5, 7)
    for s in (0.1, 0.2)
]


class LowerMedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the exact lower median of each input column (0 for a wholly NULL column)."""

    def __init__(self, inputCols: list[str] | None = None) -> None:
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> "FillModel":
        fills = fill_values(lower_medians(dataset, self.getInputCols()))
        return FillModel(fills)


class FillModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULLs with learnt per-column values; saved and loaded like any other stage."""

    fills = Param(Params._dummy(), "fills", "fill value per column", TypeConverters.identity)

    def __init__(self, fills: dict[str, float] | None = None) -> None:
        super().__init__()
        self._set(fills=dict(fills or {}))

    def getFills(self) -> dict[str, float]:
        return dict(self.getOrDefault(self.fills))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_nulls(dataset, self.getFills())


def tree_classifier(setting: TreeSetting = TreeSetting()) -> GBTClassifier:
    """Binary gradient-boosted trees: logistic loss, 10 rounds, seed 0, 32 bins, no subsampling."""
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=MAX_ITER,
        seed=MODEL_SEED,
        maxDepth=setting.max_depth,
        stepSize=setting.step_size,
        minInstancesPerNode=setting.min_instances_per_node,
    )


def assembler(cols: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features")


def reorder_pipeline(setting: TreeSetting = TreeSetting(), cols: list[str] = FEATURES) -> Pipeline:
    return Pipeline(stages=[LowerMedianImputer(inputCols=cols), assembler(cols), tree_classifier(setting)])


def model_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(MODEL_PARTITIONS_CONF, "16"))


def spread(df: DataFrame) -> DataFrame:
    """Deal training rows over a fixed number of partitions, the rows of a user side by side.

    Tree models vary with the partitioning, so it must not follow the size of
    the input or of the cluster.  The session sets the number for large tables
    in ``spark.cartwise.modelPartitions``.  A user's rows share a third of their
    values, so neighbours take a fraction of the space that mixed rows take.
    """
    return df.repartition(model_partitions(df.sparkSession), *[c for c in df.columns if c == "user_id"])


def with_label(df: DataFrame) -> DataFrame:
    """Integer ``label`` copied from ``reordered``."""
    return df.withColumn("label", F.col("reordered").cast("int"))


def train_model(df: DataFrame, setting: TreeSetting = TreeSetting()) -> PipelineModel:
    """Fit fill, assembly and trees on labelled rows."""
    rows = spread(with_label(df)).select("label", *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return reorder_pipeline(setting).fit(rows)
    finally:
        rows.unpersist()


def positive_probability(df: DataFrame, column: str = "probability") -> DataFrame:
    """Replace the probability vector with the probability of label 1 as a double."""
    return df.withColumn(column, vector_to_array(F.col(column)).getItem(1))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with ``probability``, the model's probability of a reorder."""
    return positive_probability(model.transform(df))


def tree_stage(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def feature_importances(spark: SparkSession, model: PipelineModel, cols: list[str] = FEATURES) -> DataFrame:
    """Share of total split gain per feature (sums to 1; unused features get 0)."""
    weights = tree_stage(model).featureImportances.toArray()
    return spark.createDataFrame(
        [(c, float(weights[i])) for i, c in enumerate(cols)], "feature STRING, importance DOUBLE"
    )


def fold_fills(rows: DataFrame, folds: int) -> dict[int, dict[str, float]]:
    """Per fold, the fill values learnt on the rows of all other folds."""
    # Each row belongs to the fitting part of every fold but its own: values
    # are counted once per fold, and a part adds up the counts of its folds.
    others = F.filter(F.array(*[F.lit(k) for k in range(folds)]), lambda k: k != F.col("fold"))
    counts = (
        value_counts(near_medians(rows, FEATURES, ["fold"]), FEATURES, ["fold"])
        .withColumn("fitting_part", F.explode(others))
        .groupBy("fitting_part", "feature", "value")
        .agg(F.sum("n").alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    fills: dict[int, dict[str, float]] = {k: dict.fromkeys(FEATURES, 0.0) for k in range(folds)}
    for r in medians_of_counts(counts, ["fitting_part"]).collect():
        fills[r["fitting_part"]][r["feature"]] = r["fill"]
    counts.unpersist()
    return fills


def fold_scores(rows: DataFrame, grid: list[TreeSetting], folds: int, parallelism: int) -> dict[int, list[float]]:
    """Area under ROC on each fold for each setting, fitted on the other folds of the dealt ``rows``."""
    scores: dict[int, list[float]] = {i: [] for i in range(len(grid))}
    vectors = assembler()
    at_once = max(1, min(parallelism, ROWS_AT_ONCE // max(1, rows.count())))
    for k, fills in fold_fills(rows, folds).items():
        filled = fill_nulls(rows, fills)
        train = vectors.transform(filled.where(F.col("fold") != k)).select("label", "features")
        test = vectors.transform(filled.where(F.col("fold") == k)).select("label", "features")
        train.persist(StorageLevel.MEMORY_AND_DISK)
        try:

            def evaluate(index: int) -> tuple[int, float]:
                fitted = tree_classifier(grid[index]).fit(train)
                scored = positive_probability(fitted.transform(test))
                auc = area_under_roc(scored, "probability", "label").first()["auc"]
                if auc is None:
                    raise ValueError(f"fold {k} has no rows of one class, so its area under ROC is undefined")
                return index, auc

            # Each thread fits one setting and scores it, so scoring overlaps other fits.
            with ThreadPoolExecutor(max_workers=at_once) as pool:
                for index, auc in pool.map(evaluate, range(len(grid))):
                    scores[index].append(auc)
        finally:
            train.unpersist()
    return scores


def cross_validate(
    fit_rows: DataFrame,
    grid: list[TreeSetting] = GRID,
    folds: int = NUM_FOLDS,
    parallelism: int = 8,
    fold_by: tuple[str, ...] = ("user_id",),
) -> DataFrame:
    """Mean area under ROC over user-grouped folds for each setting of ``grid``.

    ``fold_by`` names the columns whose hash picks the fold; the default
    keeps each user's rows in one fold.  Returns ``(grid_index,
    min_instances_per_node, max_depth, step_size, avg_auc)``.
    """
    spark = fit_rows.sparkSession
    in_folds = with_label(fit_rows).withColumn("fold", fold_of(folds=folds, fold_by=fold_by))
    rows = spread(in_folds).select("fold", "label", *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = fold_scores(rows, grid, folds, parallelism)
    finally:
        rows.unpersist()
    table = []
    for i, s in enumerate(grid):
        table.append((i, s.min_instances_per_node, s.max_depth, s.step_size, sum(scores[i]) / len(scores[i])))
    return spark.createDataFrame(
        table, "grid_index INT, min_instances_per_node INT, max_depth INT, step_size DOUBLE, avg_auc DOUBLE"
    )


def best_setting(metrics: DataFrame, larger_is_better: bool = True) -> DataFrame:
    """The best grid row; the earliest grid index wins a tie."""
    order = F.desc_nulls_last("avg_auc") if larger_is_better else F.asc_nulls_last("avg_auc")
    return metrics.orderBy(order, F.asc("grid_index")).limit(1)


def setting_of(row) -> TreeSetting:
    return TreeSetting(int(row["min_instances_per_node"]), int(row["max_depth"]), float(row["step_size"]))
