"""How far the features of two sets of candidates lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import ratio
from cartwise.functions.running import running_totals
from cartwise.session import materialize


def feature_drift(table: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, NULL shares of the ``train`` and ``test`` rows and the largest gap between their distributions.

    ``distance`` is the largest difference, over all values, between the shares of
    non-NULL values up to there: 0 for equal distributions, 1 for disjoint ranges.
    It is NULL where either set has no value.
    """
    sides = ("train", "test")
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in features])
    counts = materialize(
        table.select("eval_set", F.explode(values).alias("x"))
        .groupBy("x.feature", "x.value")
        .agg(*[F.count_if(F.col("eval_set") == side).alias(side) for side in sides]),
        "value-counts",
    )
    total = lambda side, where: F.sum(F.when(where, F.col(side)).otherwise(0))
    known = F.col("value").isNotNull()
    sizes = counts.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in sides], *[total(side, known).alias(f"{side}_known") for side in sides]
    )
    upto = running_totals(counts.where(known), ["feature"], "value", list(sides)).join(sizes, "feature")
    gap = F.abs(ratio("cum_train", "train_known") - ratio("cum_test", "test_known"))
    gaps = upto.groupBy("feature").agg(F.max(gap).alias("distance"))
    names = table.sparkSession.createDataFrame([(name,) for name in features], "feature STRING")
    null_share = lambda side: ratio(F.col(f"{side}_rows") - F.col(f"{side}_known"), f"{side}_rows").alias(f"{side}_null_share")
    return names.join(sizes, "feature", "left").join(gaps, "feature", "left").select("feature", *map(null_share, sides), "distance")
