"""Baskets sized so that each order's own expected F1 is highest.

Candidates are bought independently, each with its own chance.  The exact mean
of F1 over all outcomes follows from two distributions, of the purchases inside
a basket and of those left out, both built up one candidate at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEST_SIZE = T.StructType([T.StructField("basket_size", T.IntegerType()), T.StructField("expected_f1", T.DoubleType())])
#: Sizes whose expected F1 lies this close to the highest count as equal.
TOLERANCE = 1e-9


def with_candidate(hits: np.ndarray, chance: float) -> np.ndarray:
    """Distribution of the number of purchases after one more candidate."""
    longer = np.append(hits, 0.0) * (1 - chance)
    longer[1:] += hits * chance
    return longer


def expected_f1(chances: np.ndarray) -> np.ndarray:
    """Expected F1 of the first ``k`` candidates for ``k`` from 1 to their number.

    ``rest[c]`` is the mean of ``1 / (c + purchases left out)``.  It is built from
    the largest basket to the smallest, while the purchases inside are needed in
    the same order.  These are kept for every few sizes only and built again in
    between, so memory grows with ``n ** 1.5``.
    """
    n = len(chances)
    step = max(1, math.isqrt(n))
    kept, hits = {0: np.ones(1)}, np.ones(1)
    for k, chance in enumerate(chances, 1):
        hits = with_candidate(hits, chance)
        if k % step == 0:
            kept[k] = hits
    with np.errstate(divide="ignore"):
        rest = 1.0 / np.arange(2 * n + 2)
    result = np.zeros(n)
    for start in range((n - 1) // step * step, -1, -step):
        block = [kept[start]]
        for k in range(start, min(start + step, n)):
            block.append(with_candidate(block[-1], chances[k]))
        for k in range(start + len(block) - 1, start, -1):
            inside = block[k - start]
            result[k - 1] = 2 * (np.arange(k + 1) * inside) @ rest[k : 2 * k + 1]
            rest[1:-1] = (1 - chances[k - 1]) * rest[1:-1] + chances[k - 1] * rest[2:]
    return result


@F.pandas_udf(BEST_SIZE)
def best_size(chances: pd.Series) -> pd.DataFrame:
    rows = []
    for each in chances:
        values = expected_f1(np.asarray(each))
        size = int(np.argmax(values >= values.max() - TOLERANCE))
        rows.append((size + 1, values[size]))
    return pd.DataFrame(rows, columns=["basket_size", "expected_f1"])


def expected_f1_baskets(candidates: DataFrame, chance: str) -> DataFrame:
    """Per order, the likeliest candidates up to the size with the highest expected F1.

    Candidates go by ``chance`` (at most 1), then product id.  Returns ``order_id``,
    ``products`` (ids in ascending order, separated by spaces), ``basket_size`` and
    ``expected_f1``.
    """
    bounded = F.least(F.col(chance), F.lit(1.0))
    ranked = candidates.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct((-bounded).alias("falling"), "product_id"))).alias("ranked"))
    sized = ranked.withColumn("best", best_size(F.transform("ranked", lambda x: -x["falling"])))
    basket = F.sort_array(F.slice("ranked.product_id", F.lit(1), F.col("best.basket_size")))
    return sized.select("order_id", F.array_join(basket.cast("array<string>"), " ").alias("products"), "best.basket_size", "best.expected_f1")
