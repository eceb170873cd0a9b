"""Deal large tables over tasks by their number of rows.

Spark sizes the tasks after a shuffle by compressed bytes.  Order lines that lie
side by side take only a few bytes there, so one task would get many millions
of them, and its sorts and hash tables would spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Order lines take about 100 bytes each while a task sorts them.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks the rows of ``df`` need; None when one task per core has few enough of them.

    The rows are counted, so ``df`` should be a stored table.
    """
    spark = df.sparkSession
    tasks = -(-df.count() // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    # Joins would deal the rows once more if they lay in fewer tasks than this.
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over ``tasks``; with None, tables are left for Spark to deal."""
    return df.repartition(tasks, *keys) if tasks else df


def join_orders(lines: DataFrame, orders: DataFrame, tasks: int | None, how: str = "inner") -> DataFrame:
    """Order lines joined to ``orders`` on ``order_id`` over the given number of tasks."""
    return deal(lines, tasks, "order_id").join(deal(orders, tasks, "order_id"), "order_id", how)
