"""Parsing delivered CSV files held as lines, with every rejected line kept and explained.

Deliveries arrive as ``(file_name, line_number, line)`` rows; a file's base
name names its table.  Parsing is done with column expressions only, so it
runs inside whole-stage code generation on every executor:

* one trailing carriage return is dropped;
* fields are cut with one regular expression (quoted fields use ``"`` as
  quote and escape), and the pieces must rebuild the whole line, which
  catches unclosed quotes and stray text after a closing quote;
* numeric fields must be empty (NULL) or a number of their type: integers
  are an optional ``-`` and ASCII digits; decimals may add a fraction.

Reasons, first match wins: ``empty``, ``header`` (equal to the file's line
1), ``malformed`` (bad quoting or field count), ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.schemas import CSV_TABLE_SCHEMAS

#: A field with the comma before it; possessive, so that long quoted fields need no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
QUOTED_PATTERN = r'\A"[^"]*+(?:""[^"]*+)*+"\z'
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def table_fields(table: str) -> list[T.StructField]:
    return list(CSV_TABLE_SCHEMAS[table].fields)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(F.nullif(field, F.lit("")))


def _number_ok(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        pattern = INTEGER_PATTERN
    else:
        pattern = DECIMAL_PATTERN
    return value.isNull() | (value.rlike(pattern) & value.try_cast(data_type).isNotNull())


def _values_ok(table: str) -> Column:
    checks = [
        _number_ok(F.element_at("values", i + 1), f.dataType)
        for i, f in enumerate(table_fields(table))
        if not isinstance(f.dataType, T.StringType)
    ]
    ok = F.lit(True)
    for c in checks:
        ok = ok & c
    return ok


def classify_lines(uploads: DataFrame) -> DataFrame:
    """Every line after line 1 of its file with ``table``, parsed ``values`` and ``reason`` (NULL when valid)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    # Matched by name and text, so the lines of one huge file spread over all tasks.
    headers = uploads.where(F.col("line_number") == 1).select("file_name", text.alias("_text"), F.lit(True).alias("_repeats_header"))
    parsed = (
        uploads.where(F.col("line_number") > 1)
        .withColumn("table", F.regexp_extract("file_name", r"([^/]+)\.csv$", 1))
        .withColumn("_text", text)
        .join(headers.distinct(), ["file_name", "_text"], "left")
        .withColumn("_fields", F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), F.lit(1)))
    )
    rebuilt = F.aggregate("_fields", F.lit(0), lambda acc, x: acc + F.length(x)) + F.size("_fields") - 1
    quotes_ok = F.forall("_fields", lambda f: f.rlike(QUOTED_PATTERN) | ~f.contains('"'))
    expected = F.create_map(
        *[x for name in CSV_TABLE_SCHEMAS for x in (F.lit(name), F.lit(len(table_fields(name))))]
    )
    count_ok = F.coalesce(F.size("_fields") == F.element_at(expected, F.col("table")), F.lit(False))
    well_formed = quotes_ok & (rebuilt == F.length("_text")) & count_ok
    values_ok = F.lit(True)
    for name in CSV_TABLE_SCHEMAS:
        values_ok = F.when(F.col("table") == name, _values_ok(name)).otherwise(values_ok)
    reason = (
        F.when(F.length("_text") == 0, F.lit("empty"))
        .when(F.col("_repeats_header"), F.lit("header"))
        .when(~well_formed, F.lit("malformed"))
        .when(~values_ok, F.lit("bad_value"))
    )
    return (
        parsed.withColumn("values", F.transform("_fields", _unquote))
        .withColumn("reason", reason)
        .select("file_name", "line_number", "line", "table", "values", "reason")
    )


def typed_rows(classified: DataFrame, table: str) -> DataFrame:
    """The valid lines of one table as rows of its declared schema."""
    fields = table_fields(table)
    return classified.where((F.col("table") == table) & F.col("reason").isNull()).select(
        *[F.element_at("values", i + 1).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]
    )


def last_rows(classified: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    """Of the valid rows of a table with all ``required`` columns, the last delivered per ``key``, by file name and line."""
    delivered = F.struct("file_name", "line_number")
    columns = [F.element_at("values", i + 1).cast(f.dataType).alias(f.name) for i, f in enumerate(table_fields(table))]
    valid = classified.where((F.col("table") == table) & F.col("reason").isNull()).select(delivered.alias("_delivered"), F.struct(*columns).alias("_row"))
    for name in required:
        valid = valid.where(F.col(f"_row.{name}").isNotNull())
    return valid.groupBy(f"_row.{key}").agg(F.max_by("_row", "_delivered").alias("_row")).select("_row.*")


def file_tables(uploads: DataFrame) -> DataFrame:
    """``(table, file_name)`` for every delivered file, header-only files included."""
    return uploads.select(F.regexp_extract("file_name", r"([^/]+)\.csv$", 1).alias("table"), "file_name").distinct()


def load_summary(uploads: DataFrame, classified: DataFrame) -> DataFrame:
    """Per table: files, bad lines (empty lines are skipped, not bad), loaded flag and loaded row count."""
    bad = F.col("reason").isin("header", "malformed", "bad_value")
    per_table = classified.groupBy("table").agg(
        F.count_if(bad).alias("bad_lines"), F.count_if(F.col("reason").isNull()).alias("valid")
    )
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0))
    return (
        file_tables(uploads)
        .groupBy("table")
        .agg(F.count(F.lit(1)).alias("files"))
        .join(per_table, "table", "left")
        .select(
            F.col("table").alias("table_name"),
            "files",
            bad_lines.alias("bad_lines"),
            (bad_lines == 0).alias("loaded"),
            F.when(bad_lines == 0, F.coalesce(F.col("valid"), F.lit(0))).alias("row_count"),
        )
    )
