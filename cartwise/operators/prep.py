"""Training-set preparation: splits by user, folds, NULL profiles, median fill, assembly.

Splits and folds hash the user id with a seed, so a user's rows always land
on one side and the assignment never depends on partitioning or row order.
Fill values are exact lower medians computed with distributed running
totals; no column is ever gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import hash_fraction_below, seeded_hash32
from cartwise.functions.running import running_totals
from cartwise.schemas import FEATURES
from cartwise.session import materialize

HOLDOUT_SEED = 1
HOLDOUT_FRACTION = 0.8
FOLD_SEED = 2
NUM_FOLDS = 3


def split_by_eval_set(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train rows (known label) and test rows (to predict)."""
    return df.where(F.col("eval_set") == "train"), df.where(F.col("eval_set") == "test")


def holdout_side(user: str = "user_id", seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_FRACTION) -> F.Column:
    """``'fit'`` for users whose seeded hash falls below ``fraction``, else ``'validation'``."""
    return F.when(hash_fraction_below(user, seed, fraction), F.lit("fit")).otherwise(F.lit("validation"))


def split_by_user(
    df: DataFrame, key: str = "user_id", fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Fit rows and validation rows; each user lies wholly on one side."""
    inside = hash_fraction_below(key, seed, fraction)
    return df.where(inside), df.where(~inside)


def fold_of(user: str = "user_id", seed: int = FOLD_SEED, folds: int = NUM_FOLDS,
            fold_by: tuple[str, ...] | None = None) -> F.Column:
    """Cross-validation fold of a user, independent of the hold-out split (different seed).

    ``fold_by`` names other key columns to hash instead, for example
    ``("user_id", "product_id")`` for folds by row.
    """
    keys = fold_by or (user,)
    key = F.col(keys[0]) if len(keys) == 1 else F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return F.pmod(seeded_hash32(key, seed), F.lit(folds)).cast("int")


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for every column, counted in one pass."""
    cols = cols or df.columns
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counted.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)")


def value_counts(df: DataFrame, cols: list[str] = FEATURES, keys: list[str] | None = None) -> DataFrame:
    """``(feature, value, n)``: how often each non-NULL value of ``cols`` occurs, per value of ``keys``."""
    keys = keys or []
    packed = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    values = df.select(*keys, F.inline(packed)).where(F.col("value").isNotNull())
    return values.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def medians_of_counts(counts: DataFrame, keys: list[str] | None = None, buckets: int = 64) -> DataFrame:
    """``(feature, fill)``: the lower median of each feature that has values, per value of ``keys``."""
    by = [*(keys or []), "feature"]
    ranked = running_totals(counts, by, "value", ["n"], buckets=buckets)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("m"))
    return (
        ranked.join(totals, by)
        .where(F.col("cum_n") * 2 >= F.col("m"))
        .groupBy(*by)
        .agg(F.min("value").alias("fill"))
    )


#: Share of a column's values on each side of its median that ``near_medians`` keeps; ten times the error of its bounds.
MEDIAN_MARGIN, MEDIAN_ACCURACY = 0.01, 1000


def near_medians(df: DataFrame, cols: list[str] = FEATURES, keys: list[str] | None = None) -> DataFrame:
    """``keys`` and ``cols`` of ``df``, values far below or above the medians replaced by minus or plus infinity.

    The medians stay what they are, for each value of ``keys`` and for any
    union of them, while only the few values around them need counting.
    """
    keys = keys or []
    around = [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN]
    per_group = df.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(c).cast("double"), around, MEDIAN_ACCURACY).alias(c) for c in cols]
    )
    bounds = per_group.agg(*[F.array(F.min(F.col(c)[0]), F.max(F.col(c)[1])).alias(f"_{c}") for c in cols])

    def near(c: str) -> F.Column:
        value, bound = F.col(c).cast("double"), F.col(f"_{c}")
        far = F.when(value < bound[0], F.lit(float("-inf"))).when(value > bound[1], F.lit(float("inf")))
        return far.otherwise(value).alias(c)

    return df.crossJoin(F.broadcast(bounds)).select(*keys, *[near(c) for c in cols])


def lower_medians(df: DataFrame, cols: list[str] = FEATURES, buckets: int = 64, group: str | None = None) -> DataFrame:
    """``(feature, fill)``: the lower median of each column's non-NULL values, 0 when there are none.

    The lower median is the smallest value v with at least half of the
    values at or below v (so 1, 2, 3, 10 give 2).  Values near the median are
    reduced to distinct ``(feature, value)`` counts, then exact running counts
    find the first value whose cumulative count reaches half.  With ``group`` the
    medians are computed per value of that column in the same pass, and the
    result carries it as a leading column.
    """
    keys = [group] if group else []
    counts = materialize(value_counts(near_medians(df, cols, keys), cols, keys), "value-counts")
    medians = medians_of_counts(counts, keys, buckets)
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature STRING, position INT")
    if group:
        names = df.select(group).distinct().crossJoin(F.broadcast(names))
    return (
        names.join(medians, keys + ["feature"], "left")
        .select(*keys, "feature", F.coalesce(F.col("fill"), F.lit(0.0)).alias("fill"), "position")
        .orderBy(*keys, "position")
        .drop("position")
    )


def approx_medians(df: DataFrame, cols: list[str] = FEATURES, accuracy: int = 10000) -> DataFrame:
    """``(feature, fill)``: an approximate median per column (rank error about 1 / accuracy), 0 when empty."""
    spark = df.sparkSession
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols])
    found = wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("fill")) for c in cols])))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature STRING, position INT")
    return (
        names.join(found, "feature", "left")
        .select("feature", F.coalesce(F.col("fill"), F.lit(0.0)).alias("fill"), "position")
        .orderBy("position")
        .drop("position")
    )


def fill_values(fills: DataFrame) -> dict[str, float]:
    """The fill table as a dictionary (one small row per feature)."""
    return {r["feature"]: float(r["fill"]) for r in fills.collect()}


def fill_nulls(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace NULLs of each feature with its fill value, keeping column types."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items() if c in df.columns}
    )


def feature_array(cols: list[str] = FEATURES) -> F.Column:
    """The features as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def profile_features(df: DataFrame, cols: list[str] = FEATURES, group: str = "eval_set") -> DataFrame:
    """Per group and feature: non-NULL count, min, max and mean as doubles."""
    packed = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return (
        df.select(group, F.inline(packed))
        .groupBy(group, "feature")
        .agg(
            F.count("value").alias("present"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )
