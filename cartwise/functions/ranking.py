"""Top-k per group that stays balanced when one group is huge.

A window over the group key alone would send a hot group to one task.  The
first pass ranks inside ``(group, salt)`` slices, spreading a hot group over
``salt_buckets`` tasks; only the k best rows of each slice survive, so the
second pass ranks at most ``k * salt_buckets`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order_cols`` (ties broken by the order given).

    ``salt_col`` names a column that spreads a group's rows (for example a
    product id); when omitted all of the row's columns are hashed.
    """
    salt_source = F.col(salt_col) if salt_col else F.hash(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_source), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
