"""Feature jobs: the grains, the candidate table and its stored form.

Each job reads the input folder, runs the operators of
:mod:`cartwise.operators.features` and returns a DataFrame.  The SQL
constants state the same results in plain SQL over the input tables (as
views named like the tables) and serve as independent checks.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import features as feat
from cartwise.session import dataset_root
from cartwise.sources.snapshots import read_snapshot, store_table
from cartwise.sources.tables import OrderTables

FEATURE_TABLE = "feature_table"


def build(spark: SparkSession, data_dir: str, materialize_grain: bool = False) -> feat.FeatureBuild:
    """The feature frames of an input folder; jobs that use several branches of the grain have it stored."""
    return feat.FeatureBuild(OrderTables.load(spark, data_dir), materialize_grain)


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over history orders: order count and total day gap."""
    return build(spark, data_dir).user_stats


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history order placed on its user's day line."""
    return build(spark, data_dir).timeline


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product over history lines: counts, first/last order and day, cart position."""
    return build(spark, data_dir).pair_stats


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-product ratios and carried first/last values."""
    return build(spark, data_dir).upf


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour features."""
    return build(spark, data_dir).uf


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued product: buyers, lines, reorders."""
    return build(spark, data_dir).product_stats


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row totals over history orders."""
    return build(spark, data_dir).totals


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product ratios."""
    return build(spark, data_dir).pf


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-product, user and product features joined per user and product."""
    return build(spark, data_dir).combined


def target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined features paired with each target order, with recency to it."""
    return build(spark, data_dir).candidates


def labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with their reorder label (NULL for test targets)."""
    return build(spark, data_dir).labelled.select("order_id", "product_id", "eval_set", "reordered")


def train_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of train lines that are reorders."""
    return feat.reorder_rate(build(spark, data_dir).tables.train_lines)


def feature_table_dir(spark: SparkSession, data_dir: str) -> str:
    return posixpath.join(dataset_root(spark, data_dir), FEATURE_TABLE)


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, store it as a new snapshot and return the stored rows."""
    return store_table(build(spark, data_dir).table, feature_table_dir(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 29-column candidate feature table; returns it as stored."""
    return store_feature_table(spark, data_dir)


def stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored feature table of this input folder."""
    return read_snapshot(spark, feature_table_dir(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str, eval_set: str | None = None, stored: bool = False) -> DataFrame:
    """The feature table, optionally one eval set only.

    With ``stored`` the table is written as a new snapshot first and read
    back, which cuts the lineage before iterative work such as model fitting;
    otherwise it stays one lazy plan that Catalyst optimises with the
    caller's own filters and projections.
    """
    table = store_feature_table(spark, data_dir) if stored else build(spark, data_dir).table
    return table.where(F.col("eval_set") == eval_set) if eval_set else table


#: Reference SQL of the train reorder rate.
TRAIN_REORDER_RATE_SQL = "SELECT avg(reordered) AS reorder_rate FROM order_products_train"
