"""Declared schemas of the input tables and of the candidate feature table."""

from __future__ import annotations

from pyspark.sql import types as T




def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type) for name, data_type in fields])


_LONG, _DOUBLE, _STRING = T.LongType(), T.DoubleType(), T.StringType()
ORDERS_SCHEMA = _struct(
    ("order_id", _LONG),
    ("user_id", _LONG),
    ("eval_set", _STRING),
    ("order_number", _LONG),
    ("order_dow", _LONG),
    ("order_hour_of_day", _LONG),
    ("days_since_prior_order", _DOUBLE),
)
ORDER_LINES_SCHEMA = _struct(
    ("order_id", _LONG), ("product_id", _LONG), ("add_to_cart_order", _LONG), ("reordered", _LONG)
)
PRODUCTS_SCHEMA = _struct(
    ("product_id", _LONG), ("product_name", _STRING), ("aisle_id", _LONG), ("department_id", _LONG)
)
AISLES_SCHEMA = _struct(("aisle_id", _LONG), ("aisle", _STRING))
DEPARTMENTS_SCHEMA = _struct(("department_id", _LONG), ("department", _STRING))

# Delivered CSV files name their table by base name; these are the declared
# column layouts, read by position.
CSV_TABLE_SCHEMAS: dict[str, T.StructType] = {
    "orders": ORDERS_SCHEMA,
    "order_products__prior": ORDER_LINES_SCHEMA,
    "order_products__train": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "aisles": AISLES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}

# The 24 model features in vector order: user-product, user, product, then
# the two catalogue ids used as plain numbers.
UPF_FEATURES = [
    "upf_perc_all_orders",
    "upf_perc_reorder",
    "upf_orders_per_day",
    "upf_reorders_per_day",
    "upf_first_order_number",
    "upf_first_order_day",
    "upf_last_order_number",
    "upf_last_order_day",
    "upf_avg_cart_order",
    "upf_days_since_last_order",
    "upf_orders_since_last_order",
]
UF_FEATURES = [
    "uf_num_orders",
    "uf_num_products_per_order",
    "uf_perc_reorder",
    "uf_days_bw_first_last_order",
    "uf_avg_days_bw_orders",
    "uf_num_products",
    "uf_num_aisles",
    "uf_num_departments",
]
PF_FEATURES = ["pf_perc_users", "pf_perc_all_orders", "pf_perc_reorder"]
CATALOGUE_FEATURES = ["aisle_id", "department_id"]
FEATURES = UPF_FEATURES + UF_FEATURES + PF_FEATURES + CATALOGUE_FEATURES

# Columns stored as 32-bit integers in the feature table: counts, order
# numbers and day values (days truncated toward zero).
INT_FEATURES = {
    "upf_first_order_number",
    "upf_first_order_day",
    "upf_last_order_number",
    "upf_last_order_day",
    "upf_days_since_last_order",
    "upf_orders_since_last_order",
    "uf_num_orders",
    "uf_days_bw_first_last_order",
    "uf_num_products",
    "uf_num_aisles",
    "uf_num_departments",
    "aisle_id",
    "department_id",
}

FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("reordered", T.IntegerType()),
    ]
    + [
        T.StructField(name, T.IntegerType() if name in INT_FEATURES else T.DoubleType())
        for name in FEATURES
    ]
)
FEATURE_TABLE_COLUMNS = [f.name for f in FEATURE_TABLE_SCHEMA.fields]
