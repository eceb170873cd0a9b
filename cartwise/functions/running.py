"""Exact running totals over a sorted column without a single-task sort.

A running total over a whole table (or over a few large groups) normally
needs a window with one partition per group, so one task would sort every
row.  Here the sort key is first cut into ``buckets`` ranges per group at
approximate quantiles.  Totals per bucket are tiny and get their own prefix
sums; inside a bucket a window adds the exact running part.  The result is
exact; only the balance of the buckets is approximate.

Callers pre-aggregate so each ``(group, order value)`` occurs once, which
also keeps a heavily repeated value from landing in one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    buckets: int = 64,
    accuracy: int = 10000,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group with ``order_col`` at or below this row's."""
    fractions = [i / buckets for i in range(1, buckets)]
    if fractions:
        bounds = df.groupBy(*group_cols).agg(
            F.percentile_approx(F.col(order_col), fractions, accuracy).alias("_bounds")
        )
    else:
        bounds = df.groupBy(*group_cols).agg(F.array().cast("array<double>").alias("_bounds"))
    bucketed = (
        (df.join(bounds, group_cols) if group_cols else df.crossJoin(F.broadcast(bounds)))
        .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order_col))))
        .drop("_bounds")
    )
    keys = group_cols + ["_bucket"]
    totals = bucketed.groupBy(*keys).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    inside = Window.partitionBy(*keys).orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(offsets, keys)
        .select(
            *df.columns,
            *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in value_cols],
        )
    )


def blocked_running_sum(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    block_size: int = 1024,
) -> DataFrame:
    """Add ``out_col``: the running sum of ``value_col`` per key in ``order_cols`` order (rows frame).

    The first order column must be a whole number.  Rows are cut into blocks
    of ``block_size`` consecutive values of it; a window adds up each block,
    and the sums of earlier blocks come from per-block totals.  A key with
    very many rows is thus spread over many tasks, while an ordinary key is
    one block.
    """
    block = F.floor(F.col(order_cols[0]) / block_size).cast("long")
    blocked = df.withColumn("_block", block)
    keys = key_cols + ["_block"]
    inside = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = blocked.groupBy(*keys).agg(F.sum(value_col).alias("_block_total"))
    before = Window.partitionBy(*key_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset"))
    return (
        blocked.withColumn("_inside", F.sum(value_col).over(inside))
        .join(offsets, keys)
        .withColumn(out_col, F.col("_offset") + F.col("_inside"))
        .drop("_block", "_inside", "_offset")
    )


def blocked_previous(
    df: DataFrame,
    key_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 1024,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the key's previous row in ``order_col`` order (NULL for the first).

    ``order_col`` must be a whole number, unique within a key.  Rows are cut
    into blocks of ``block_size`` consecutive values; inside a block a
    window looks one row back, and a block's first row takes the last value
    of the key's previous non-empty block from a small per-block table.  A
    key with very many rows is thus spread over many tasks.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / block_size).cast("long"))
    keys = key_cols + ["_block"]
    inside = Window.partitionBy(*keys).orderBy(order_col)
    ends = blocked.groupBy(*keys).agg(F.max_by(value_col, order_col).alias("_last"))
    earlier = Window.partitionBy(*key_cols).orderBy("_block")
    carried = ends.select(*keys, F.lag("_last").over(earlier).alias("_carried"))
    return (
        blocked.withColumn("_inside", F.lag(value_col).over(inside))
        .withColumn("_first", F.row_number().over(inside) == 1)
        .join(carried, keys)
        .withColumn(out_col, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_inside")))
        .drop("_block", "_inside", "_first", "_carried")
    )
