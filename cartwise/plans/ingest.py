"""Ingestion jobs: delivered CSV lines into typed tables, and stored feature grains."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.features import FeatureBuild
from cartwise.plans.features import build, feature_table_dir
from cartwise.session import dataset_root, materialize
from cartwise.sources import csv_lines, exchange
from cartwise.sources.snapshots import read_snapshot, store_table, write_snapshot
from cartwise.sources.tables import OrderTables, read_table
from cartwise.schemas import CSV_TABLE_SCHEMAS


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_uploads", ["file_name", "line_number", "line"])


def _classified(uploads: DataFrame) -> DataFrame:
    """Lines parsed once and stored, so that every table reads them back instead of parsing again."""
    return materialize(csv_lines.classify_lines(uploads), "classified-lines")


def load_order_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered table whose lines are all valid, replacing its earlier contents.

    A table with any bad line is not written, so its stored contents stay as
    they were.  Returns one summary row per table name seen.
    """
    uploads = _uploads(spark, data_dir)
    classified = _classified(uploads)
    summary = csv_lines.load_summary(uploads, classified).collect()
    root = posixpath.join(dataset_root(spark, data_dir), "loaded")
    for table in [r["table_name"] for r in summary if r["loaded"] and r["table_name"] in CSV_TABLE_SCHEMAS]:
        write_snapshot(csv_lines.typed_rows(classified, table), posixpath.join(root, table))
    return spark.createDataFrame(summary, "table_name STRING, files BIGINT, bad_lines BIGINT, loaded BOOLEAN, row_count BIGINT")


def load_valid_lines(classified: DataFrame, root: str) -> DataFrame:
    """Write valid lines to the six typed tables under ``root`` and the others to ``rejected_lines``; returns those."""
    for table in CSV_TABLE_SCHEMAS:
        write_snapshot(csv_lines.typed_rows(classified, table), posixpath.join(root, table))
    rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")
    return store_table(rejected, posixpath.join(root, "rejected_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into the six typed tables and store every rejected line with its reason."""
    classified = _classified(_uploads(spark, data_dir))
    return load_valid_lines(classified, posixpath.join(dataset_root(spark, data_dir), "quarantined_load"))


def csv_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered lines, set the bad ones aside, and build and store the feature table from what was loaded.

    An order or product delivered several times counts as its last delivery
    says.  Orders without id, user or number and products without id are left out.
    """
    root = posixpath.join(dataset_root(spark, data_dir), "delivered")
    classified = _classified(_uploads(spark, data_dir))
    load_valid_lines(classified, root)
    tables = OrderTables(
        orders=csv_lines.last_rows(classified, "orders", "order_id", ["order_id", "user_id", "order_number"]),
        prior_lines=read_snapshot(spark, posixpath.join(root, "order_products__prior")),
        train_lines=read_snapshot(spark, posixpath.join(root, "order_products__train")),
        products=csv_lines.last_rows(classified, "products", "product_id", ["product_id"]),
    )
    return store_table(FeatureBuild(tables).table, posixpath.join(root, "feature_table"))


def features_from_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the candidate feature table from the tables loaded out of this folder's CSV deliveries."""
    tables = OrderTables.loaded(spark, posixpath.join(dataset_root(spark, data_dir), "loaded"))
    return store_table(FeatureBuild(tables).table, feature_table_dir(spark, data_dir))


def features_from_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the CSV files of a folder (``orders.csv`` and so on) into tables and build the feature table from them.

    A malformed line fails the load before any feature is built.
    """
    root = posixpath.join(dataset_root(spark, csv_dir), "loaded")
    for table in ("orders", "order_products__prior", "order_products__train", "products"):
        write_snapshot(exchange.load_csv(spark, posixpath.join(csv_dir, f"{table}.csv"), table), posixpath.join(root, table))
    return features_from_loaded_tables(spark, csv_dir)


def materialize_feature_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user, product and user-product feature grains and report their row counts."""
    fb = build(spark, data_dir, materialize_grain=True)
    root = posixpath.join(dataset_root(spark, data_dir), "grains")
    rows = []
    for name, df in (("user_features", fb.uf), ("product_features", fb.pf), ("user_product_features", fb.upf)):
        path = write_snapshot(df, posixpath.join(root, name))
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


# ---------------------------------------------------------------------------
# Reference SQL.


def _sql_value_ok(table: str) -> str:
    checks = []
    for i, field in enumerate(CSV_TABLE_SCHEMAS[table].fields, start=1):
        name = field.dataType.simpleString()
        if name == "string":
            continue
        v = f"vals[{i}]"
        if name == "bigint":
            checks.append(f"({v} IS NULL OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))")
        else:
            checks.append(
                f"({v} IS NULL OR (regexp_full_match({v}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"AND TRY_CAST({v} AS DOUBLE) IS NOT NULL))"
            )
    return " AND ".join(checks) or "true"


_EXPECTED_FIELDS = " ".join(
    f"WHEN '{t}' THEN {len(s.fields)}" for t, s in CSV_TABLE_SCHEMAS.items()
)
_VALUES_OK = " ".join(f"WHEN '{t}' THEN {_sql_value_ok(t)}" for t in CSV_TABLE_SCHEMAS)

CLASSIFIED_LINES_CTES = f"""lines AS (
  SELECT file_name, line_number, line, regexp_replace(line, '\\r$', '') AS txt,
    regexp_extract(file_name, '([^/]+)\\.csv$', 1) AS tbl
  FROM csv_uploads
),
headers AS (SELECT file_name, txt AS header FROM lines WHERE line_number = 1),
parsed AS (
  SELECT l.*, h.header, regexp_extract_all(l.txt, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE l.line_number > 1
),
valued AS (
  SELECT *,
    list_transform(fields, lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"')
                                     ELSE nullif(f, '') END) AS vals,
    list_bool_and(list_transform(fields, lambda f: regexp_full_match(f, '"(?:[^"]|"")*"') OR NOT contains(f, '"'))) AS quotes_ok,
    list_sum(list_transform(fields, lambda f: length(f))) + len(fields) - 1 = length(txt) AS rebuilt_ok,
    coalesce(len(fields) = CASE tbl {_EXPECTED_FIELDS} END, false) AS count_ok
  FROM parsed
),
classified AS (
  SELECT file_name, line_number, line, tbl, vals,
    CASE WHEN length(txt) = 0 THEN 'empty'
         WHEN txt = header THEN 'header'
         WHEN NOT (quotes_ok AND rebuilt_ok AND count_ok) THEN 'malformed'
         WHEN NOT (CASE tbl {_VALUES_OK} ELSE true END) THEN 'bad_value'
    END AS reason
  FROM valued
)"""

CSV_QUARANTINE_SQL = f"""WITH {CLASSIFIED_LINES_CTES}
SELECT file_name, line_number, line, reason FROM classified WHERE reason IS NOT NULL"""

LOAD_ORDER_CSV_FILES_SQL = f"""WITH {CLASSIFIED_LINES_CTES},
files AS (
  SELECT regexp_extract(file_name, '([^/]+)\\.csv$', 1) AS tbl, count(DISTINCT file_name) AS files
  FROM csv_uploads GROUP BY 1
),
per_table AS (
  SELECT tbl, count(*) FILTER (WHERE reason IN ('header', 'malformed', 'bad_value')) AS bad_lines,
    count(*) FILTER (WHERE reason IS NULL) AS valid
  FROM classified GROUP BY tbl
)
SELECT f.tbl AS table_name, f.files, coalesce(p.bad_lines, 0) AS bad_lines,
  coalesce(p.bad_lines, 0) = 0 AS loaded,
  CASE WHEN coalesce(p.bad_lines, 0) = 0 THEN coalesce(p.valid, 0) END AS row_count
FROM files f LEFT JOIN per_table p USING (tbl)"""

