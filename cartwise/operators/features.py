"""Reorder features: user, product and user-product grains, candidates and labels.

The grains follow one plan.  Order lines are joined once to their order
(carrying the user, the order number and, for history orders, the day on
the user's time line), dealt once by user and aggregated to a ``(user_id,
product_id)`` grain.  The user-product, user and product features all derive
from that grain, so the large line table is shuffled for one join and one
aggregation, and distinct counts become plain counts over the grain.

Candidates are the widest rows, so they are never shuffled: what depends on
the user is added while the grain still lies dealt by user, and the product
totals are broadcast to the stored rows (see ``user_purchases``).

Ratios use safe division: NULL when the divisor is 0 or any part is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import ratio
from cartwise.functions.dealing import join_orders, tasks_for
from cartwise.functions.running import blocked_running_sum
from cartwise.schemas import FEATURE_TABLE_SCHEMA
from cartwise.session import materialize
from cartwise.sources.tables import OrderTables, prior_orders, target_orders


def user_order_stats(orders: DataFrame) -> DataFrame:
    """Per user over history orders: order count and the sum of known day gaps (NULL if none)."""
    return (
        prior_orders(orders)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.sum("days_since_prior_order").alias("days_bw_first_last_order"),
        )
    )


def orders_on_timeline(orders: DataFrame) -> DataFrame:
    """All orders; history orders get ``days_since_first_order``, the running sum of their gaps.

    Unknown gaps count as 0.  Target orders take part in the running sum
    only as zeros, so one pass over a user's orders serves every eval set.
    The sum runs over blocks of order numbers, so even a user with an
    enormous history is spread over several tasks.
    """
    is_prior = F.col("eval_set") == "prior"
    gap = F.when(is_prior, F.coalesce(F.col("days_since_prior_order"), F.lit(0.0))).otherwise(F.lit(0.0))
    summed = blocked_running_sum(
        orders.withColumn("_gap", gap), ["user_id"], ["order_number", "order_id"], "_gap", "_day"
    )
    return summed.withColumn("days_since_first_order", F.when(is_prior, F.col("_day"))).drop("_gap", "_day")


def order_timeline(orders: DataFrame) -> DataFrame:
    """One row per history order with its day on the user's time line."""
    return (
        orders_on_timeline(prior_orders(orders))
        .select("order_id", "user_id", "order_number", "days_since_first_order")
    )


def line_grain(orders: DataFrame, lines: DataFrame, stored_lines: DataFrame | None = None) -> DataFrame:
    """Order lines aggregated per ``(user_id, product_id)``, dealt by user.

    Lines join their order of any eval set.  ``all_*`` columns cover every
    such line; ``prior_*`` columns and the first/last values cover lines of
    history orders only.  Repeated line rows each count.  ``stored_lines`` is the
    table that ``lines`` were chosen from, if they are not a stored table themselves.
    """
    tasks = tasks_for(lines if stored_lines is None else stored_lines)
    placed = orders_on_timeline(orders).select("order_id", "user_id", "order_number", "days_since_first_order")
    joined = join_orders(lines, placed, tasks).select(
        # What the lines of an order share comes first: neighbouring rows then compress better.
        "user_id",
        "order_number",
        F.col("days_since_first_order").alias("day"),
        "product_id",
        "add_to_cart_order",
        "reordered",
    )
    joined = joined.repartition(tasks, "user_id") if tasks else joined.repartition("user_id")
    # Only history orders have a day.
    is_prior = F.col("day").isNotNull()

    def prior(c: str):
        return F.when(is_prior, F.col(c))

    return joined.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.sum("reordered").alias("all_reorders"),
        F.count_if(F.col("order_number") > 1).alias("all_lines_after_first"),
        F.count_if(is_prior).alias("num_orders"),
        F.sum(prior("reordered")).alias("num_reorders"),
        F.min(prior("order_number")).alias("first_order_number"),
        F.min("day").alias("first_order_day"),
        F.max(prior("order_number")).alias("last_order_number"),
        F.max("day").alias("last_order_day"),
        F.avg(prior("add_to_cart_order")).alias("avg_cart_order"),
    )


USER_PRODUCT_STATS_COLUMNS = [
    "user_id",
    "product_id",
    "num_orders",
    "num_reorders",
    "first_order_number",
    "first_order_day",
    "last_order_number",
    "last_order_day",
    "avg_cart_order",
]


def user_product_stats(grain: DataFrame) -> DataFrame:
    """Per user and product over history lines: counts, first/last order number and day, mean cart position."""
    return grain.where(F.col("num_orders") > 0).select(*USER_PRODUCT_STATS_COLUMNS)


def pair_feature_columns() -> list[Column]:
    """User-product features of a row with its pair stats, ``user_num_orders`` and ``days_bw_first_last_order``."""
    n, r = F.col("num_orders"), F.col("num_reorders")
    big_n, big_d = F.col("user_num_orders"), F.col("days_bw_first_last_order")
    return [
        ratio(n, big_n).alias("upf_perc_all_orders"),
        ratio(r, big_n - F.col("first_order_number")).alias("upf_perc_reorder"),
        ratio(n, big_d).alias("upf_orders_per_day"),
        ratio(r, big_d - F.col("first_order_day")).alias("upf_reorders_per_day"),
        F.col("first_order_number").alias("upf_first_order_number"),
        F.col("first_order_day").alias("upf_first_order_day"),
        F.col("last_order_number").alias("upf_last_order_number"),
        F.col("last_order_day").alias("upf_last_order_day"),
        F.col("avg_cart_order").alias("upf_avg_cart_order"),
    ]


def user_product_features(pair_stats: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Share of the user's orders holding the product, reorder rate, purchases and reorders per day."""
    users = user_stats.withColumnRenamed("num_orders", "user_num_orders")
    return pair_stats.join(users, "user_id").select(
        "user_id", "product_id", *pair_feature_columns(), "days_bw_first_last_order"
    )


#: Catalogues of up to this many products are sent to every executor whole (about 100 bytes a product).
BROADCAST_PRODUCTS = 4_000_000


def per_product(products: DataFrame, df: DataFrame) -> DataFrame:
    """``df``, which has about one row per product, marked for a broadcast unless the catalogue is too large for it."""
    return F.broadcast(df) if products.count() <= BROADCAST_PRODUCTS else df


def catalogued(grain: DataFrame, products: DataFrame) -> DataFrame:
    """Grain rows whose product is in the catalogue, with its aisle and department."""
    return grain.join(per_product(products, products.select("product_id", "aisle_id", "department_id")), "product_id")


def user_feature_columns() -> list[Column]:
    """User features of a row with the user's totals, ``user_num_orders`` and ``days_bw_first_last_order``."""
    n, d = F.col("user_num_orders"), F.col("days_bw_first_last_order")
    return [
        n.alias("uf_num_orders"),
        d.alias("uf_days_bw_first_last_order"),
        ratio(d, n).alias("uf_avg_days_bw_orders"),
        ratio("lines", n).alias("uf_num_products_per_order"),
        ratio("reorders", "lines_after_first").alias("uf_perc_reorder"),
        "uf_num_products",
        "uf_num_aisles",
        "uf_num_departments",
    ]


def user_features(grain: DataFrame, products: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Per user: order count, basket size, reorder share, day gaps, distinct products, aisles, departments."""
    per_user = (
        catalogued(grain, products)
        .groupBy("user_id")
        .agg(
            F.sum("all_lines").alias("lines"),
            F.sum("all_reorders").alias("reorders"),
            F.sum("all_lines_after_first").alias("lines_after_first"),
            F.count(F.lit(1)).alias("uf_num_products"),
            F.size(F.collect_set("aisle_id")).cast("long").alias("uf_num_aisles"),
            F.size(F.collect_set("department_id")).cast("long").alias("uf_num_departments"),
        )
    )
    users = user_stats.withColumnRenamed("num_orders", "user_num_orders")
    return per_user.join(users, "user_id").select("user_id", *user_feature_columns())


def user_purchases(
    grain: DataFrame, products: DataFrame, user_stats: DataFrame, orders: DataFrame, target_lines: DataFrame
) -> DataFrame:
    """Catalogued grain rows with all that candidates need to know of their user: totals and target orders.

    Each target order tells whether ``target_lines`` hold the row's product in it (``bought``).

    Each row has one catalogue entry of its product, given ``entries`` times;
    ``first_entry`` marks one row per user and product.  Ratios are left to
    ``combined_features``, as the whole numbers behind them store smaller.
    """
    counted = products.groupBy("product_id", "aisle_id", "department_id").agg(F.count(F.lit(1)).alias("entries"))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy("aisle_id", "department_id"))
    entries = counted.withColumn("first_entry", place == 1)
    users = user_stats.withColumnRenamed("num_orders", "user_num_orders")
    baskets = target_lines.groupBy("order_id").agg(F.collect_set("product_id").alias("basket"))
    target = F.struct(
        "order_id", "eval_set", F.col("order_number").alias("number"), F.col("days_since_prior_order").alias("gap"), "basket"
    )
    targets = target_orders(orders).join(baskets, "order_id", "left").groupBy("user_id").agg(F.collect_list(target).alias("targets"))
    bought = lambda t: F.coalesce(F.array_contains(t["basket"], F.col("product_id")), F.lit(False))
    own = Window.partitionBy("user_id")

    def total(c: str) -> Column:
        return F.sum(F.col(c) * F.col("entries")).over(own)

    return (
        grain.join(per_product(products, entries), "product_id")
        .withColumns(
            {
                "lines": total("all_lines"),
                "reorders": total("all_reorders"),
                "lines_after_first": total("all_lines_after_first"),
                "uf_num_products": F.sum("entries").over(own),
                "uf_num_aisles": F.size(F.collect_set("aisle_id").over(own)).cast("long"),
                "uf_num_departments": F.size(F.collect_set("department_id").over(own)).cast("long"),
            }
        )
        .join(users, "user_id", "left")
        .join(targets, "user_id", "left")
        .withColumn("targets", F.transform("targets", lambda t: t.withField("bought", bought(t)).dropFields("basket")))
    )


def product_stats(grain: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogued product: distinct buyers, lines and reorders, with aisle and department.

    The grain is added up per product before it meets the catalogue, so a
    popular product is one row in the join.  A catalogue entry given twice
    counts its lines twice, as a join of the lines would.
    """
    per_product = grain.groupBy("product_id").agg(
        F.count("user_id").alias("num_users"), F.sum("all_lines").alias("lines"), F.sum("all_reorders").alias("reorders")
    )
    entries = products.groupBy("product_id", "aisle_id", "department_id").agg(F.count(F.lit(1)).alias("entries"))
    return per_product.join(entries, "product_id").select(
        "product_id",
        "aisle_id",
        "department_id",
        "num_users",
        (F.col("lines") * F.col("entries")).alias("num_orders"),
        (F.col("reorders") * F.col("entries")).alias("num_reorder"),
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """One row over history orders: distinct users, orders, and orders after a user's first."""
    return prior_orders(orders).agg(
        F.count_distinct("user_id").alias("num_users_tot"),
        F.count(F.lit(1)).alias("num_orders_tot"),
        F.count_if(F.col("order_number") > 1).alias("num_reorder_tot"),
    )


def product_features(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Share of users who bought the product, lines per history order, reorders per later order."""
    return stats.crossJoin(F.broadcast(totals)).select(
        "product_id",
        "aisle_id",
        "department_id",
        ratio("num_users", "num_users_tot").alias("pf_perc_users"),
        ratio("num_orders", "num_orders_tot").alias("pf_perc_all_orders"),
        ratio("num_reorder", "num_reorder_tot").alias("pf_perc_reorder"),
    )


COMBINED_UPF = [
    "upf_perc_all_orders",
    "upf_perc_reorder",
    "upf_orders_per_day",
    "upf_reorders_per_day",
    "upf_first_order_number",
    "upf_first_order_day",
    "upf_last_order_number",
    "upf_last_order_day",
    "upf_avg_cart_order",
]
COMBINED_UF = [
    "uf_num_orders",
    "uf_num_products_per_order",
    "uf_perc_reorder",
    "uf_days_bw_first_last_order",
    "uf_avg_days_bw_orders",
    "uf_num_products",
    "uf_num_aisles",
    "uf_num_departments",
]
COMBINED_COLUMNS = (
    ["user_id", "product_id", "aisle_id", "department_id"]
    + COMBINED_UPF
    + COMBINED_UF
    + ["pf_perc_users", "pf_perc_all_orders", "pf_perc_reorder"]
)


def combined_features(purchases: DataFrame, products: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per user and previously bought catalogued product, with user-product, user and product features.

    ``purchases`` comes from ``user_purchases``; its ``targets`` are kept.
    """
    bought = (
        purchases.where("first_entry")
        .groupBy("product_id")
        .agg(F.count("user_id").alias("num_users"), F.sum("all_lines").alias("product_lines"), F.sum("all_reorders").alias("product_reorders"))
    )
    return (
        purchases.where(F.col("num_orders") > 0)
        .join(per_product(products, bought), "product_id")
        .crossJoin(F.broadcast(totals))
        .select(
            "user_id",
            "product_id",
            "aisle_id",
            "department_id",
            *pair_feature_columns(),
            *user_feature_columns(),
            ratio("num_users", "num_users_tot").alias("pf_perc_users"),
            ratio(F.col("product_lines") * F.col("entries"), "num_orders_tot").alias("pf_perc_all_orders"),
            ratio(F.col("product_reorders") * F.col("entries"), "num_reorder_tot").alias("pf_perc_reorder"),
            "targets",
        )
    )


def target_candidates(combined: DataFrame) -> DataFrame:
    """Pair combined features with each of the user's target orders and add recency to that order."""
    return combined.withColumn("target", F.explode("targets")).select(
        F.col("target.order_id").alias("order_id"),
        "product_id",
        "user_id",
        F.col("target.eval_set").alias("eval_set"),
        (F.col("uf_days_bw_first_last_order") - F.col("upf_last_order_day") + F.col("target.gap")).alias(
            "upf_days_since_last_order"
        ),
        (F.col("target.number") - F.col("upf_last_order_number")).alias("upf_orders_since_last_order"),
        *[c for c in COMBINED_COLUMNS if c not in ("user_id", "product_id")],
        F.col("target.bought").alias("bought"),
    )


def label_candidates(candidates: DataFrame) -> DataFrame:
    """Replace ``bought`` by ``reordered``: 1 when the train target holds the product, 0 when not, NULL for test targets."""
    label = F.when(F.col("eval_set") != "test", F.col("bought").cast("int"))
    return candidates.withColumn("reordered", label).drop("bought")


def feature_table(labelled: DataFrame) -> DataFrame:
    """The 29-column table in declared order; counts and days as INT (truncated), ratios as DOUBLE."""
    return labelled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_TABLE_SCHEMA.fields])


def reorder_rate(train_lines: DataFrame) -> DataFrame:
    """Mean ``reordered`` over all train lines, repeats counted, NULLs ignored."""
    return train_lines.agg(F.avg(F.col("reordered").cast("double")).alias("reorder_rate"))


@dataclass
class FeatureBuild:
    """All feature frames of one set of input tables, each built once and shared lazily.

    With ``materialize_grain`` the user-product grain is written once and read
    back by all branches that use it; a job with one such branch does without.
    Candidates need the totals of all users and products, so the purchases
    behind them are always stored.  ``known_grain`` and ``known_user_stats``
    supply grains kept from an earlier run (see the incremental refresh).
    """

    tables: OrderTables
    materialize_grain: bool = True
    known_grain: DataFrame | None = None
    known_user_stats: DataFrame | None = None

    @cached_property
    def user_stats(self) -> DataFrame:
        if self.known_user_stats is not None:
            return self.known_user_stats
        return user_order_stats(self.tables.orders)

    @cached_property
    def timeline(self) -> DataFrame:
        return order_timeline(self.tables.orders)

    @cached_property
    def grain(self) -> DataFrame:
        if self.known_grain is not None:
            return self.known_grain
        grain = line_grain(self.tables.orders, self.tables.prior_lines)
        return materialize(grain, "user-product-grain") if self.materialize_grain else grain

    @cached_property
    def pair_stats(self) -> DataFrame:
        return user_product_stats(self.grain)

    @cached_property
    def upf(self) -> DataFrame:
        return user_product_features(self.pair_stats, self.user_stats)

    @cached_property
    def uf(self) -> DataFrame:
        return user_features(self.grain, self.tables.products, self.user_stats)

    @cached_property
    def product_stats(self) -> DataFrame:
        return product_stats(self.grain, self.tables.products)

    @cached_property
    def totals(self) -> DataFrame:
        return order_totals(self.tables.orders)

    @cached_property
    def pf(self) -> DataFrame:
        return product_features(self.product_stats, self.totals)

    @cached_property
    def purchases(self) -> DataFrame:
        tables = self.tables
        grain = self.known_grain if self.known_grain is not None else line_grain(tables.orders, tables.prior_lines)
        purchases = user_purchases(grain, tables.products, self.user_stats, tables.orders, tables.train_lines)
        return materialize(purchases, "user-purchases")

    @cached_property
    def with_targets(self) -> DataFrame:
        return combined_features(self.purchases, self.tables.products, self.totals)

    @cached_property
    def combined(self) -> DataFrame:
        return self.with_targets.select(*COMBINED_COLUMNS)

    @cached_property
    def unlabelled(self) -> DataFrame:
        return target_candidates(self.with_targets)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.unlabelled.drop("bought")

    @cached_property
    def labelled(self) -> DataFrame:
        return label_candidates(self.unlabelled)

    @cached_property
    def table(self) -> DataFrame:
        return feature_table(self.labelled)
