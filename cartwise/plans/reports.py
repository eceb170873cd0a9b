"""Report and data-quality jobs over a folder of order-history tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.dealing import deal, join_orders, tasks_for
from cartwise.operators import features as feat
from cartwise.operators import quality, reports
from cartwise.plans.features import build
from cartwise.session import dataset_root
from cartwise.sources.snapshots import write_snapshot
from cartwise.sources.tables import read_table

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_orders")


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table, LINE_COLUMNS)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products", ["product_id", "product_name", "aisle_id", "department_id"])


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.history_lines(_orders(spark, data_dir), _lines(spark, data_dir, "order_products_prior"))


def _history_on_timeline(spark: SparkSession, data_dir: str) -> tuple[feat.FeatureBuild, DataFrame]:
    """The feature frames, and history lines with their day on the user's time line, large tables dealt by user."""
    fb = build(spark, data_dir)
    tasks = tasks_for(fb.tables.prior_lines)
    return fb, deal(join_orders(fb.tables.prior_lines, fb.timeline, tasks), tasks, "user_id")


def product_reorder_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 catalogued products by reorder ratio, among products with at least 50 history lines."""
    return reports.product_reorder_leaderboard(_history(spark, data_dir), _products(spark, data_dir))


def aisle_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aisle: history lines, distinct buyers and reorder ratio."""
    return reports.catalogue_reorder_rates(
        _history(spark, data_dir), _products(spark, data_dir), "aisle_id", read_table(spark, data_dir, "aisles"), "aisle"
    )


def department_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: history lines, distinct buyers and products, and reorder ratio."""
    return reports.catalogue_reorder_rates(
        _history(spark, data_dir),
        _products(spark, data_dir),
        "department_id",
        read_table(spark, data_dir, "departments"),
        "department",
        count_products=True,
    )


def cart_position_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder share by position in the cart."""
    return reports.cart_position_reorder_rate(_history(spark, data_dir))


def order_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per days-since-prior-order value, unknown gaps included."""
    return reports.order_gap_distribution(_orders(spark, data_dir))


def orders_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and distinct users by weekday and hour."""
    return reports.orders_by_weekday_hour(_orders(spark, data_dir))


def reorder_rate_by_days_since_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the reorder share of a history order's lines varies with the days since the user's previous order."""
    orders = _orders(spark, data_dir)
    placed = orders.where(F.col("eval_set") == "prior").select("order_id", "days_since_prior_order")
    return reports.reorder_rate_by_gap(_lines(spark, data_dir, "order_products_prior").join(placed, "order_id"))


def department_basket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of history baskets that hold at least one product of each department."""
    return reports.department_basket_share(
        _history(spark, data_dir), _products(spark, data_dir), read_table(spark, data_dir, "departments")
    )


def basket_size_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count and size range of history baskets."""
    return reports.basket_size_by_user(_history(spark, data_dir))


def reorder_share_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder share by the user's order number."""
    return reports.reorder_share_by_order_number(_history(spark, data_dir))


def user_product_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order and day gap between repeat purchases of each user and product."""
    fb, on_line = _history_on_timeline(spark, data_dir)
    return reports.purchase_intervals(on_line)


def product_repurchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how many days users typically wait before buying it again (exact median and mean)."""
    fb, on_line = _history_on_timeline(spark, data_dir)
    return reports.repurchase_cycle(on_line, fb.tables.products)


def user_reorder_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train user: how much of the target basket was reordered, against the user's history reorder share."""
    orders = _orders(spark, data_dir)
    targets = orders.where(F.col("eval_set") == "train").select("order_id", "user_id")
    target_lines = _lines(spark, data_dir, "order_products_train").join(targets, "order_id")
    return reports.reorder_propensity(target_lines, _history(spark, data_dir))


def staple_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in at least half of a user's history orders, for users with four or more."""
    fb = build(spark, data_dir)
    return reports.staple_products(fb.upf, fb.user_stats, fb.tables.products)


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of a stable one-percent sample of users."""
    return reports.user_sample(_orders(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once, with their number of copies."""
    return quality.union_all(
        [
            quality.duplicate_lines(_lines(spark, data_dir, "order_products_prior"), "prior"),
            quality.duplicate_lines(_lines(spark, data_dir, "order_products_train"), "train"),
        ]
    )


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store de-duplicated copies of both line tables and return their rows tagged by source."""
    root = dataset_root(spark, data_dir)
    stored = []
    for source, table in (("prior", "order_products_prior"), ("train", "order_products_train")):
        clean = _lines(spark, data_dir, table).distinct()
        path = write_snapshot(clean, posixpath.join(root, f"{table}_dedup"))
        stored.append(quality.tag_source(spark.read.parquet(path), source))
    return quality.union_all(stored)


def orphan_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order is unknown or belongs to the wrong eval set."""
    orders = _orders(spark, data_dir)
    return quality.union_all(
        [
            quality.orphan_lines(_lines(spark, data_dir, "order_products_prior"), orders, "prior", "prior"),
            quality.orphan_lines(_lines(spark, data_dir, "order_products_train"), orders, "train", "train"),
        ]
    )


def uncatalogued_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought product ids missing from the catalogue."""
    lines = _lines(spark, data_dir, "order_products_prior").unionByName(_lines(spark, data_dir, "order_products_train"))
    return quality.uncatalogued_products(lines, _products(spark, data_dir))


def order_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose order history breaks the expected shape."""
    return quality.order_sequence_issues(_orders(spark, data_dir))


def eval_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per eval-set value as written, marking invalid values."""
    return quality.eval_set_counts(_orders(spark, data_dir))


def reordered_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of each history line's reorder flag with the user's earlier purchases."""
    return quality.reordered_flag_agreement(_history(spark, data_dir))


def product_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, single-spaced product names and a lower-case match key."""
    return quality.product_name_cleanup(_products(spark, data_dir))


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries sharing a normalised name."""
    return quality.duplicate_product_names(quality.product_name_cleanup(_products(spark, data_dir)))


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose record arrived before that of the user's previous order."""
    return quality.late_orders(_orders(spark, data_dir))


def referential_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and rows with a missing referenced key, for every link between the tables."""
    orders = _orders(spark, data_dir)
    prior = _lines(spark, data_dir, "order_products_prior")
    train = _lines(spark, data_dir, "order_products_train")
    products = _products(spark, data_dir)
    return quality.union_all(
        [
            quality.link_check("prior.order_id", prior, "order_id", orders, "order_id"),
            quality.link_check("train.order_id", train, "order_id", orders, "order_id"),
            quality.link_check("prior.product_id", prior, "product_id", products, "product_id"),
            quality.link_check("train.product_id", train, "product_id", products, "product_id"),
            quality.link_check("products.aisle_id", products, "aisle_id", read_table(spark, data_dir, "aisles"), "aisle_id"),
            quality.link_check(
                "products.department_id", products, "department_id", read_table(spark, data_dir, "departments"), "department_id"
            ),
        ]
    )


# ---------------------------------------------------------------------------
# Reference SQL.

HISTORY_CTE = """history AS (
  SELECT op.*, o.user_id, o.order_number
  FROM order_products_prior op JOIN user_orders o USING (order_id)
  WHERE o.eval_set = 'prior'
)"""


def _over_history(select: str) -> str:
    return f"WITH {HISTORY_CTE}\n{select}"


RATIO = "sum(reordered) / nullif(count(reordered), 0)"

PRODUCT_REORDER_LEADERBOARD_SQL = _over_history(
    f"""SELECT CAST(row_number() OVER (ORDER BY reorder_ratio DESC, lines DESC, product_id) AS INTEGER) AS rank,
  product_id, product_name, lines, reorder_ratio
FROM (
  SELECT h.product_id, count(*) AS lines, {RATIO} AS reorder_ratio
  FROM history h WHERE h.product_id IN (SELECT product_id FROM products)
  GROUP BY h.product_id
) s JOIN products p USING (product_id)
WHERE lines >= 50 AND reorder_ratio IS NOT NULL
ORDER BY reorder_ratio DESC, lines DESC, product_id LIMIT 20"""
)
AISLE_REORDER_RATES_SQL = _over_history(
    f"""SELECT s.aisle_id, a.aisle, s.lines, s.users, s.reorder_ratio FROM (
  SELECT p.aisle_id, count(*) AS lines, count(DISTINCT h.user_id) AS users, {RATIO} AS reorder_ratio
  FROM history h JOIN products p USING (product_id) GROUP BY p.aisle_id
) s LEFT JOIN aisles a ON a.aisle_id = s.aisle_id"""
)
DEPARTMENT_REORDER_RATES_SQL = _over_history(
    f"""SELECT s.department_id, d.department, s.lines, s.users, s.products, s.reorder_ratio FROM (
  SELECT p.department_id, count(*) AS lines, count(DISTINCT h.user_id) AS users,
    count(DISTINCT h.product_id) AS products, {RATIO} AS reorder_ratio
  FROM history h JOIN products p USING (product_id) GROUP BY p.department_id
) s LEFT JOIN departments d ON d.department_id = s.department_id"""
)
CART_POSITION_REORDER_RATE_SQL = _over_history(
    f"SELECT add_to_cart_order, count(*) AS lines, {RATIO} AS reorder_ratio FROM history "
    "WHERE add_to_cart_order IS NOT NULL GROUP BY add_to_cart_order"
)
ORDER_GAP_DISTRIBUTION_SQL = (
    "SELECT days_since_prior_order, count(*) AS orders, count(*) / (SELECT count(*) FROM user_orders) AS share "
    "FROM user_orders GROUP BY days_since_prior_order"
)
ORDERS_BY_WEEKDAY_HOUR_SQL = (
    "SELECT order_dow, order_hour_of_day, count(*) AS orders, count(DISTINCT user_id) AS users "
    "FROM user_orders GROUP BY order_dow, order_hour_of_day"
)
REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL = _over_history(
    f"""SELECT o.days_since_prior_order, count(DISTINCT h.order_id) AS orders, count(*) AS lines,
  sum(h.reordered) / nullif(count(h.reordered), 0) AS reorder_ratio
FROM history h JOIN user_orders o USING (order_id) GROUP BY o.days_since_prior_order"""
)
DEPARTMENT_BASKET_SHARE_SQL = _over_history(
    """SELECT s.department_id, d.department, s.baskets, s.baskets / (SELECT count(DISTINCT order_id) FROM history) AS basket_share
FROM (
  SELECT p.department_id, count(DISTINCT h.order_id) AS baskets
  FROM history h JOIN products p USING (product_id) GROUP BY p.department_id
) s LEFT JOIN departments d ON d.department_id = s.department_id"""
)
BASKET_SIZE_BY_USER_SQL = _over_history(
    """SELECT user_id, count(*) AS baskets, min(size) AS min_size, max(size) AS max_size, avg(size) AS mean_size
FROM (SELECT user_id, order_id, count(DISTINCT product_id) AS size FROM history GROUP BY user_id, order_id)
GROUP BY user_id"""
)
REORDER_SHARE_BY_ORDER_NUMBER_SQL = _over_history(
    f"SELECT order_number, count(DISTINCT order_id) AS orders, count(*) AS lines, {RATIO} AS reorder_ratio "
    "FROM history GROUP BY order_number"
)
USER_REORDER_PROPENSITY_SQL = _over_history(
    f"""SELECT t.user_id, t.target_lines, t.target_reorder_share, h.history_lines, h.history_reorder_share
FROM (
  SELECT o.user_id, count(*) AS target_lines, {RATIO} AS target_reorder_share
  FROM order_products_train l JOIN user_orders o ON o.order_id = l.order_id AND o.eval_set = 'train'
  GROUP BY o.user_id
) t LEFT JOIN (
  SELECT user_id, count(*) AS history_lines, {RATIO} AS history_reorder_share FROM history GROUP BY user_id
) h USING (user_id)"""
)
USER_SAMPLE_SQL = (
    "SELECT * FROM user_orders WHERE "
    "CAST(('0x' || substr(md5('7:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.01 * 4294967296"
)
DUPLICATE_LINE_REPORT_SQL = """SELECT 'prior' AS source, order_id, product_id, count(*) AS copies
FROM order_products_prior GROUP BY order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'train' AS source, order_id, product_id, count(*) AS copies
FROM order_products_train GROUP BY order_id, product_id HAVING count(*) > 1"""
DEDUP_ORDER_LINES_SQL = """SELECT DISTINCT 'prior' AS source, * FROM order_products_prior
UNION ALL
SELECT DISTINCT 'train' AS source, * FROM order_products_train"""
ORPHAN_LINE_REPORT_SQL = """SELECT source, order_id, issue, count(*) AS lines FROM (
  SELECT 'prior' AS source, l.order_id,
    CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN o.eval_set <> 'prior' THEN 'wrong_eval_set' END AS issue
  FROM order_products_prior l LEFT JOIN user_orders o USING (order_id)
  UNION ALL
  SELECT 'train' AS source, l.order_id,
    CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN o.eval_set <> 'train' THEN 'wrong_eval_set' END AS issue
  FROM order_products_train l LEFT JOIN user_orders o USING (order_id)
) WHERE issue IS NOT NULL GROUP BY source, order_id, issue"""
UNCATALOGUED_PRODUCT_REPORT_SQL = """SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders FROM (
  SELECT order_id, product_id FROM order_products_prior
  UNION ALL SELECT order_id, product_id FROM order_products_train
) WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id"""
ORDER_SEQUENCE_CHECK_SQL = """SELECT * FROM (
  SELECT user_id, count(*) AS orders, max(order_number) AS max_order_number,
    count(*) FILTER (WHERE eval_set IN ('train', 'test')) AS targets,
    NOT (min(order_number) = 1 AND max(order_number) = count(*) AND count(DISTINCT order_number) = count(*)) AS numbering_broken,
    coalesce(min(order_number) FILTER (WHERE eval_set IN ('train', 'test')) < max(order_number), false) AS target_not_last,
    count(*) FILTER (WHERE eval_set IN ('train', 'test')) = 0 AS no_target,
    count(*) FILTER (WHERE eval_set IN ('train', 'test')) > 1 AS many_targets
  FROM user_orders GROUP BY user_id
) WHERE numbering_broken OR target_not_last OR no_target OR many_targets"""
EVAL_SET_CHECK_SQL = (
    "SELECT eval_set, count(*) AS orders, coalesce(eval_set IN ('prior', 'train', 'test'), false) AS valid "
    "FROM user_orders GROUP BY eval_set"
)
REORDERED_FLAG_CHECK_SQL = _over_history(
    """SELECT CAST(order_number > min(order_number) OVER (PARTITION BY user_id, product_id) AS INTEGER) AS expected,
  reordered AS actual FROM history""".join(["SELECT expected, actual, count(*) AS lines FROM (", ") GROUP BY expected, actual"])
)
PRODUCT_NAME_CLEANUP_SQL = """SELECT product_id, clean_name, lower(clean_name) AS name_key FROM (
  SELECT product_id, nullif(trim(regexp_replace(product_name, '\\s+', ' ', 'g')), '') AS clean_name FROM products
)"""
DUPLICATE_PRODUCT_NAMES_SQL = f"""SELECT name_key, count(*) AS products, min(product_id) AS first_product_id,
  list_sort(list(product_id)) AS product_ids
FROM ({PRODUCT_NAME_CLEANUP_SQL}) WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(*) >= 2"""
LATE_ORDER_REPORT_SQL = """SELECT c.order_id, c.user_id, c.order_number, c.received_at,
  CAST(floor((epoch_us(p.received_at) - epoch_us(c.received_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM user_orders c JOIN user_orders p ON p.user_id = c.user_id AND p.order_number = c.order_number - 1
WHERE c.received_at < p.received_at"""
REFERENTIAL_INTEGRITY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS link, count({key}) AS checked, "
    f"count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {tkey} FROM {target} WHERE {tkey} IS NOT NULL)) AS missing "
    f"FROM {source}"
    for name, source, key, target, tkey in [
        ("prior.order_id", "order_products_prior", "order_id", "user_orders", "order_id"),
        ("train.order_id", "order_products_train", "order_id", "user_orders", "order_id"),
        ("prior.product_id", "order_products_prior", "product_id", "products", "product_id"),
        ("train.product_id", "order_products_train", "product_id", "products", "product_id"),
        ("products.aisle_id", "products", "aisle_id", "aisles", "aisle_id"),
        ("products.department_id", "products", "department_id", "departments", "department_id"),
    ]
)
