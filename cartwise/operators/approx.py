"""Approximate statistics with stated error bounds and bounded memory per task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.itemsets import CHUNK_ITEMS, chunked_pairs
from cartwise.session import materialize

GAP_QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_buyers(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product (about 1% relative standard error)."""
    return lines.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).alias("approx_users")
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float] = GAP_QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """``(p, value)`` rows: members of the column's non-NULL values with rank error about 1 / accuracy."""
    found = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy).alias("_q")
    )
    return found.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                F.col("_q").alias("value"),
            )
        )
    )


PAIR_SUMMARY_SCHEMA = "product_a BIGINT, product_b BIGINT, count BIGINT, pairs BIGINT, pruned BOOLEAN"
#: Pairs that a task counts at once.
PAIRS_AT_ONCE = 1 << 20


def _summarise(capacity: int):
    """Misra-Gries counts of a partition's pairs, and a last row with their number and whether counts were cut."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["product_a", "product_b"]
        counts = pd.DataFrame({"product_a": [], "product_b": [], "count": []}, dtype="int64")
        pairs, pruned, waiting = 0, False, []

        def merged() -> pd.DataFrame:
            nonlocal pruned
            new = pd.concat([batch.assign(count=1) for batch in waiting] + [counts])
            new = new.groupby(keys, as_index=False)["count"].sum()
            if len(new) > capacity:
                new["count"] -= new["count"].nlargest(capacity + 1).iloc[-1]
                new = new[new["count"] > 0]
                pruned = True
            return new

        for batch in batches:
            waiting.append(batch)
            pairs += len(batch)
            if sum(map(len, waiting)) >= PAIRS_AT_ONCE:
                counts, waiting = merged(), []
        if waiting:
            counts = merged()
        yield counts.assign(pairs=None, pruned=None)
        yield pd.DataFrame({"product_a": [None], "product_b": [None], "count": [None], "pairs": [pairs], "pruned": [pruned]})

    return run


def approx_top_pairs(
    items: DataFrame, top: int = 100, capacity: int | None = None, chunk_items: int = CHUNK_ITEMS, tasks: int | None = None
) -> DataFrame:
    """Most co-bought pairs from one pass with at most ``capacity`` counters per task.

    Each partition keeps a Misra-Gries summary of the pairs it sees: counts
    are lower bounds, short of the truth by at most ``pairs / (capacity + 1)``
    per partition.  Summaries are merged with a grouped sum, and the
    guaranteed bound is returned as ``max_error`` on every row.  Without
    ``capacity`` it is a thousand times the mean number of pairs per basket,
    which keeps the error within a thousandth of the number of baskets.
    """
    if capacity is None:
        sizes = items.groupBy("order_id").agg(F.count("*").cast("double").alias("n"))
        mean_pairs = sizes.agg(F.avg(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0
        capacity = 1000 * math.ceil(mean_pairs) + 1
    summaries = chunked_pairs(items, chunk_items, tasks).select("product_a", "product_b").mapInPandas(_summarise(capacity), PAIR_SUMMARY_SCHEMA)
    summaries = materialize(summaries, "pair-summaries")
    totals = summaries.where(F.col("product_a").isNull()).agg(
        F.sum(F.when(F.col("pruned"), F.col("pairs") / (capacity + 1)).otherwise(0.0)).alias("max_error"),
    )
    merged = (
        summaries.where(F.col("product_a").isNotNull())
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("est_orders"))
    )
    best = merged.orderBy(F.desc("est_orders"), "product_a", "product_b").limit(top)
    return best.crossJoin(F.broadcast(totals)).select(
        "product_a", "product_b", "est_orders", F.ceil("max_error").cast("long").alias("max_error")
    )
