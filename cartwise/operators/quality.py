"""Data-quality checks: repeated and orphan lines, broken histories, flags, names and links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import clean_text

VALID_EVAL_SETS = ("prior", "train", "test")


def tag_source(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), *df.columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_lines(lines: DataFrame, source: str) -> DataFrame:
    """``(order_id, product_id)`` keys occurring in more than one row, with the number of copies."""
    return (
        lines.groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(source).alias("source"), "order_id", "product_id", "copies")
    )


def orphan_lines(lines: DataFrame, orders: DataFrame, source: str, expected_eval_set: str) -> DataFrame:
    """Per order id: lines whose order is unknown or has another eval set than ``expected_eval_set``."""
    known = orders.select("order_id", "eval_set")
    issue = (
        F.when(F.col("eval_set").isNull(), F.lit("unknown_order"))
        .when(F.col("eval_set") != expected_eval_set, F.lit("wrong_eval_set"))
    )
    return (
        lines.select("order_id")
        .join(known, "order_id", "left")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .groupBy("order_id", "issue")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(source).alias("source"), "order_id", "issue", "lines")
    )


def uncatalogued_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids bought but missing from the catalogue: lines and distinct orders."""
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"))
        .join(products.select("product_id"), "product_id", "left_anti")
    )


def order_sequence_issues(orders: DataFrame) -> DataFrame:
    """Users whose numbering has gaps or repeats, whose target is not last, or with zero or several targets."""
    is_target = F.col("eval_set").isin("train", "test")
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").alias("max_order_number"),
        F.min("order_number").alias("_min"),
        F.count_distinct("order_number").alias("_distinct"),
        F.count_if(is_target).alias("targets"),
        F.min(F.when(is_target, F.col("order_number"))).alias("_first_target"),
    )
    flagged = per_user.select(
        "user_id",
        "orders",
        "max_order_number",
        "targets",
        (
            ~((F.col("_min") == 1) & (F.col("max_order_number") == F.col("orders")) & (F.col("_distinct") == F.col("orders")))
        ).alias("numbering_broken"),
        F.coalesce(F.col("_first_target") < F.col("max_order_number"), F.lit(False)).alias("target_not_last"),
        (F.col("targets") == 0).alias("no_target"),
        (F.col("targets") > 1).alias("many_targets"),
    )
    return flagged.where(
        F.col("numbering_broken") | F.col("target_not_last") | F.col("no_target") | F.col("many_targets")
    )


def eval_set_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("eval_set").agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "valid", F.coalesce(F.col("eval_set").isin(*VALID_EVAL_SETS), F.lit(False))
    )


def reordered_flag_agreement(hist: DataFrame) -> DataFrame:
    """Lines per (expected, actual) reorder flag, expected from the user's own earlier history lines.

    Lines are first reduced to counts per (user, product, order number,
    flag); the first order number per (user, product) comes from a grouped
    minimum joined back, so no group is ever sorted as a whole.
    """
    reduced = hist.groupBy("user_id", "product_id", "order_number", "reordered").agg(F.count(F.lit(1)).alias("n"))
    first = hist.groupBy("user_id", "product_id").agg(F.min("order_number").alias("_first"))
    return (
        reduced.join(first, ["user_id", "product_id"])
        .withColumn("expected", (F.col("order_number") > F.col("_first")).cast("int"))
        .groupBy("expected", F.col("reordered").alias("actual"))
        .agg(F.sum("n").alias("lines"))
    )


def case_key(text: F.Column) -> F.Column:
    """Each character in lower case by itself, so that names differing only in case share a key.

    Lower-casing a whole text depends on context: a Greek capital sigma turns
    into another letter at the end of a word, and a dotted capital I into two
    characters.
    """
    letters = F.split(F.replace(text, F.lit("\u0130"), F.lit("i")), "")
    return F.array_join(F.transform(letters, F.lower), "")


def product_name_cleanup(products: DataFrame) -> DataFrame:
    clean = clean_text("product_name")
    return products.select("product_id", clean.alias("clean_name"), case_key(clean).alias("name_key"))


def duplicate_product_names(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.min("product_id").alias("first_product_id"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
        .where(F.col("products") >= 2)
    )


def late_orders(orders: DataFrame) -> DataFrame:
    """Orders whose record arrived before the record of the user's previous order number.

    The previous order is found with an equi-join on ``(user_id,
    order_number - 1)``, which stays balanced however many orders a user has.
    """
    current = orders.select("order_id", "user_id", "order_number", "received_at")
    previous = orders.select(
        "user_id",
        (F.col("order_number") + 1).alias("order_number"),
        F.col("received_at").alias("_previous_at"),
    )
    lag = (F.unix_micros("_previous_at") - F.unix_micros("received_at")) / 1_000_000
    return (
        current.join(previous, ["user_id", "order_number"])
        .where(F.col("received_at") < F.col("_previous_at"))
        .select("order_id", "user_id", "order_number", "received_at", F.floor(lag).cast("long").alias("lag_seconds"))
    )


def link_check(name: str, source: DataFrame, key: str, target: DataFrame, target_key: str) -> DataFrame:
    """Rows with a non-NULL ``key`` and those whose value is absent from ``target``."""
    present = source.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    keys = target.select(F.col(target_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    flagged = present.join(keys.withColumn("_hit", F.lit(True)), "_k", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_hit").isNull()).alias("missing")
    ).select(F.lit(name).alias("link"), "checked", "missing")
