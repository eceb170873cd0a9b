"""Descriptive reports over order history: reorder rates, distributions, intervals, staples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import hash_fraction_below, ratio
from cartwise.functions.dealing import join_orders, tasks_for
from cartwise.functions.running import blocked_previous, running_totals
from cartwise.sources.tables import prior_orders


def history_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """History lines: rows of ``lines`` whose order is a history order, with user and order number."""
    placed = prior_orders(orders).select("order_id", "user_id", "order_number")
    return join_orders(lines, placed, tasks_for(lines))


def reorder_ratio() -> F.Column:
    """Sum of ``reordered`` over the count of non-NULL flags (NULL when none)."""
    return ratio(F.sum("reordered"), F.count("reordered"))


def product_reorder_leaderboard(hist: DataFrame, products: DataFrame, top: int = 20, min_lines: int = 50) -> DataFrame:
    """Top catalogued products by reorder ratio among products with at least ``min_lines`` lines."""
    per_product = (
        hist.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), reorder_ratio().alias("reorder_ratio"))
        .where((F.col("lines") >= min_lines) & F.col("reorder_ratio").isNotNull())
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    best = per_product.orderBy(F.desc("reorder_ratio"), F.desc("lines"), F.asc("product_id")).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("reorder_ratio"), F.desc("lines"), F.asc("product_id"))),
    )
    return ranked.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "rank", "product_id", "product_name", "lines", "reorder_ratio"
    )


def catalogue_reorder_rates(hist: DataFrame, products: DataFrame, level: str, names: DataFrame, name_col: str,
                            count_products: bool = False) -> DataFrame:
    """Per aisle or department of the catalogue: lines, distinct buyers, optional distinct products, ratio."""
    joined = hist.join(products.select("product_id", level), "product_id")
    aggs = [F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id").alias("users")]
    if count_products:
        aggs.append(F.count_distinct("product_id").alias("products"))
    aggs.append(reorder_ratio().alias("reorder_ratio"))
    per_level = joined.groupBy(level).agg(*aggs)
    out_cols = [level, name_col, "lines", "users"] + (["products"] if count_products else []) + ["reorder_ratio"]
    return per_level.join(names.select(level, name_col), level, "left").select(*out_cols)


def cart_position_reorder_rate(hist: DataFrame) -> DataFrame:
    return (
        hist.where(F.col("add_to_cart_order").isNotNull())
        .groupBy("add_to_cart_order")
        .agg(F.count(F.lit(1)).alias("lines"), reorder_ratio().alias("reorder_ratio"))
    )


def order_gap_distribution(orders: DataFrame) -> DataFrame:
    """Orders per gap value (NULL included) and their share of all orders."""
    counts = orders.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("orders"))
    total = orders.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "days_since_prior_order", "orders", ratio("orders", "_total").alias("share")
    )


def orders_by_weekday_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users")
    )


def reorder_rate_by_gap(hist_with_gap: DataFrame) -> DataFrame:
    """Per days-since-prior-order value of the history order (NULL its own group): orders, lines, reorder ratio."""
    return hist_with_gap.groupBy("days_since_prior_order").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        reorder_ratio().alias("reorder_ratio"),
    )


def department_basket_share(hist: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: history baskets holding at least one of its products, and their share of all baskets."""
    baskets_total = hist.agg(F.count_distinct("order_id").alias("_all"))
    per_department = (
        hist.join(products.select("product_id", "department_id"), "product_id")
        .groupBy("department_id")
        .agg(F.count_distinct("order_id").alias("baskets"))
    )
    return (
        per_department.crossJoin(F.broadcast(baskets_total))
        .join(departments.select("department_id", "department"), "department_id", "left")
        .select("department_id", "department", "baskets", ratio("baskets", "_all").alias("basket_share"))
    )


def basket_size_by_user(hist: DataFrame) -> DataFrame:
    """Per user: number of history baskets and their smallest, largest and mean distinct-product size."""
    sizes = hist.groupBy("user_id", "order_id").agg(F.count_distinct("product_id").alias("size"))
    return sizes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.avg("size").alias("mean_size"),
    )


def reorder_share_by_order_number(hist: DataFrame) -> DataFrame:
    return hist.groupBy("order_number").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        reorder_ratio().alias("reorder_ratio"),
    )


def purchase_intervals(hist_on_timeline: DataFrame) -> DataFrame:
    """Per user and product bought in at least two orders: mean order and day gap between purchases.

    The mean of consecutive differences telescopes to (last - first) /
    (purchases - 1), with first and last taken in order-number order, so
    no window or per-group sort is needed.
    """
    purchases = hist_on_timeline.select(
        "user_id", "product_id", "order_id", "order_number", "days_since_first_order"
    ).distinct()
    per_pair = purchases.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min_by("order_number", F.struct("order_number", "order_id")).alias("_first_on"),
        F.max_by("order_number", F.struct("order_number", "order_id")).alias("_last_on"),
        F.min_by("days_since_first_order", F.struct("order_number", "order_id")).alias("_first_day"),
        F.max_by("days_since_first_order", F.struct("order_number", "order_id")).alias("_last_day"),
    )
    steps = F.col("purchases") - 1
    return per_pair.where(F.col("purchases") >= 2).select(
        "user_id",
        "product_id",
        "purchases",
        ratio(F.col("_last_on") - F.col("_first_on"), steps).alias("mean_order_gap"),
        ratio(F.col("_last_day") - F.col("_first_day"), steps).alias("mean_day_gap"),
    )


def repurchase_cycle(hist_on_timeline: DataFrame, products: DataFrame, buckets: int = 16) -> DataFrame:
    """Per catalogued product: repeat purchases and the exact median and mean days since the same user's last one.

    A purchase is a distinct (user, product, history order); its gap is the
    day-line distance to the user's previous purchase of the product.  The
    previous purchase comes from a blocked look-back and the median from
    exact running counts over distinct (product, gap) values, so neither a
    heavy buyer nor a popular product lands in one task.
    """
    purchases = (
        hist_on_timeline.join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("user_id", "product_id", "order_number")
        .agg(F.min("days_since_first_order").alias("day"))
    )
    gaps = (
        blocked_previous(purchases, ["user_id", "product_id"], "order_number", "day", "previous_day")
        .where(F.col("previous_day").isNotNull())
        .select("product_id", (F.col("day") - F.col("previous_day")).alias("gap"))
    )
    counts = gaps.groupBy("product_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["product_id"], "gap", ["n"], buckets=buckets)
    per_product = counts.groupBy("product_id").agg(
        F.sum("n").alias("repurchases"), (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("mean_gap_days")
    )
    medians = (
        ranked.join(per_product, "product_id")
        .where(F.col("cum_n") * 2 >= F.col("repurchases"))
        .groupBy("product_id")
        .agg(F.min("gap").alias("median_gap_days"))
    )
    return per_product.join(medians, "product_id").select("product_id", "repurchases", "median_gap_days", "mean_gap_days")


def reorder_propensity(target_lines: DataFrame, hist: DataFrame) -> DataFrame:
    """Per user with a known target basket: its reorder share next to the user's history reorder share.

    ``target_lines`` are train lines carrying the target order's ``user_id``;
    ``hist`` are history lines with ``user_id``.  Shares are sums of the
    reorder flag over non-NULL flags.
    """
    target = target_lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("target_lines"), reorder_ratio().alias("target_reorder_share")
    )
    history = hist.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("history_lines"), reorder_ratio().alias("history_reorder_share")
    )
    return target.join(history, "user_id", "left").select(
        "user_id", "target_lines", "target_reorder_share", "history_lines", "history_reorder_share"
    )


def staple_products(upf: DataFrame, user_stats: DataFrame, products: DataFrame,
                    min_orders: int = 4, min_share: float = 0.5) -> DataFrame:
    """Products in at least ``min_share`` of a user's history orders, for users with ``min_orders`` or more."""
    return (
        upf.join(user_stats.where(F.col("num_orders") >= min_orders).select("user_id"), "user_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .where(F.col("upf_perc_all_orders") >= min_share)
        .select(
            "user_id",
            "product_id",
            F.col("upf_perc_all_orders").alias("share"),
            F.col("upf_last_order_number").alias("last_order_number"),
        )
    )


def user_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Every order of a stable sample of users chosen by a seeded hash of the user id."""
    return orders.where(hash_fraction_below("user_id", seed, fraction))
