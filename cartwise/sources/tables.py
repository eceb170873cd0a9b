"""Input tables of an order-history folder.

A folder holds one Parquet dataset per table (``<name>.parquet``).  Readers
select only the columns a job needs so the scan prunes the rest, and filters
written after them are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources.snapshots import read_snapshot


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class OrderTables:
    """The four tables the reorder features read, with their needed columns."""

    orders: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "OrderTables":
        return cls(
            orders=read_table(
                spark,
                data_dir,
                "user_orders",
                ["order_id", "user_id", "eval_set", "order_number", "days_since_prior_order"],
            ),
            prior_lines=read_table(
                spark, data_dir, "order_products_prior", ["order_id", "product_id", "add_to_cart_order", "reordered"]
            ),
            train_lines=read_table(
                spark, data_dir, "order_products_train", ["order_id", "product_id", "add_to_cart_order", "reordered"]
            ),
            products=read_table(spark, data_dir, "products", ["product_id", "aisle_id", "department_id"]),
        )

    @classmethod
    def loaded(cls, spark: SparkSession, folder: str) -> "OrderTables":
        """The latest versions of the tables stored under ``folder`` from delivered CSV files."""
        names = ("orders", "order_products__prior", "order_products__train", "products")
        return cls(*[read_snapshot(spark, posixpath.join(folder, name)) for name in names])


def prior_orders(orders: DataFrame) -> DataFrame:
    """History orders: ``eval_set`` exactly ``prior`` (case and spaces matter)."""
    return orders.where(F.col("eval_set") == "prior")


def target_orders(orders: DataFrame) -> DataFrame:
    """Orders to predict: ``eval_set`` exactly ``train`` or ``test``."""
    return orders.where(F.col("eval_set").isin("train", "test"))
