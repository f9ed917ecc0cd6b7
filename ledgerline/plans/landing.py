"""Jobs over the pipe-delimited export lines: parsing, validation and reports.

Input is a table of export lines ``(folder, file_name, value)`` holding every
line of every part file of every export folder (see
:func:`ledgerline.sources.text.read_export_root` for reading it from files).
Folders name the table a line belongs to; fields follow the folder's declared
schema in :data:`ledgerline.tables.EXPORT_SCHEMAS`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import BLANK_TEXT, INTEGER_TEXT, MONEY_TEXT, number_sql
from ledgerline.functions.text import legacy_field, split_fields
from ledgerline.operators.views import register_views
from ledgerline.sources.delimited import parse_delimited, text_schema
from ledgerline.sources.text import folder_lines
from ledgerline.tables import CATEGORIES, EXPORT_SCHEMAS, ORDER_ITEMS, ORDERS

NUMERIC = (T.LongType, T.IntegerType, T.DecimalType)


def is_blank(value: Column) -> Column:
    """Empty or white space only."""
    return value.rlike(BLANK_TEXT)


def parse_folder(landing: DataFrame, folder: str, strict: bool = False, drop_blank: bool = False) -> DataFrame:
    """Typed rows of one export folder under its declared schema, one per line."""
    lines = folder_lines(landing, folder)
    if drop_blank:
        lines = lines.where(~is_blank(F.col("value")))
    return parse_delimited(lines, EXPORT_SCHEMAS[folder], strict=strict)


def order_lines_parse(landing: DataFrame, strict: bool = False) -> DataFrame:
    """Typed orders from every line of the orders folder; ids NULL (or an error) when malformed."""
    return parse_delimited(folder_lines(landing, "orders"), ORDERS, strict=strict)


def order_item_lines_parse(landing: DataFrame, strict: bool = False) -> DataFrame:
    """Typed order items from every line of the order_items folder; bad numbers NULL (or an error)."""
    return parse_delimited(folder_lines(landing, "order_items"), ORDER_ITEMS, strict=strict)


def category_lines_parse(landing: DataFrame, strict: bool = False) -> DataFrame:
    """Typed categories from every line of the categories folder; a ``|`` in a name cuts it short."""
    return parse_delimited(folder_lines(landing, "categories"), CATEGORIES, strict=strict)


# White space of any script, in DuckDB's pattern language.
_NOT_BLANK = r"NOT regexp_matches(value, '^[\t\n\v\f\r\x{85}\p{Z}]*$')"


def _duck_field(i: int, dtype: T.DataType) -> str:
    """DuckDB expression for field ``i`` (0-based) under the same conversion rule."""
    raw = f"string_split(value, '|')[{i + 1}]"
    if isinstance(dtype, T.DecimalType):
        return f"TRY_CAST(NULLIF(regexp_extract({raw}, '{MONEY_TEXT}', 1), '') AS DECIMAL(18,2))"
    if isinstance(dtype, T.IntegerType):
        return f"TRY_CAST(NULLIF(regexp_extract({raw}, '{INTEGER_TEXT}', 1), '') AS INTEGER)"
    if isinstance(dtype, T.LongType):
        return f"TRY_CAST(NULLIF(regexp_extract({raw}, '{INTEGER_TEXT}', 1), '') AS BIGINT)"
    return raw


def _duck_parse_sql(folder: str, schema: T.StructType) -> str:
    """DuckDB statement parsing one folder's lines by position, for reference queries."""
    cols = ", ".join(f"{_duck_field(i, f.dataType)} AS {f.name}" for i, f in enumerate(schema.fields))
    return f"SELECT {cols} FROM landing_lines WHERE folder = '{folder}'"


ORDER_LINES_PARSE_SQL = _duck_parse_sql("orders", ORDERS)
ORDER_ITEM_LINES_PARSE_SQL = _duck_parse_sql("order_items", ORDER_ITEMS)
CATEGORY_LINES_PARSE_SQL = _duck_parse_sql("categories", CATEGORIES)


def legacy_field_extract(landing: DataFrame) -> DataFrame:
    """Order item fields by the old nested-substring rule, all as text."""
    lines = folder_lines(landing, "order_items")
    names = ORDER_ITEMS.names
    cols = [legacy_field(F.col("value"), k).alias(names[k - 1]) for k in range(1, 6)]
    cols.append(legacy_field(F.col("value"), None).alias(names[5]))
    return lines.select(*cols)


LEGACY_FIELD_EXTRACT_SQL = """
SELECT
  split_part(value, '|', 1) AS order_item_id,
  CASE WHEN len(string_split(value, '|')) >= 2 THEN string_split(value, '|')[2] ELSE string_split(value, '|')[-1] END AS order_item_order_id,
  CASE WHEN len(string_split(value, '|')) >= 3 THEN string_split(value, '|')[3] ELSE string_split(value, '|')[-1] END AS order_item_product_id,
  CASE WHEN len(string_split(value, '|')) >= 4 THEN string_split(value, '|')[4] ELSE string_split(value, '|')[-1] END AS order_item_quantity,
  CASE WHEN len(string_split(value, '|')) >= 5 THEN string_split(value, '|')[5] ELSE string_split(value, '|')[-1] END AS order_item_subtotal,
  string_split(value, '|')[-1] AS order_item_product_price
FROM landing_lines WHERE folder = 'order_items'
"""


def _status_sql() -> str:
    """SQL expression text for a line's status over ``folder``, ``value`` and ``_fields``.

    Number checks are grouped by field position rather than by folder, so each
    position's conversion appears once for all folders sharing its type; this
    keeps the generated code small enough to be compiled. The whole rule is one
    expression string, parsed by Spark in a single call.
    """
    counts = ", ".join(f"'{name}', {len(schema.fields)}" for name, schema in EXPORT_SCHEMAS.items())
    expected = f"map({counts})[folder]"
    checks = [f"size(_fields) != {expected}", "get(_fields, 0) = ''"]
    width = max(len(schema.fields) for schema in EXPORT_SCHEMAS.values())
    for i in range(width):
        by_type: dict[str, tuple[T.DataType, list[str]]] = {}
        for name, schema in EXPORT_SCHEMAS.items():
            if i < len(schema.fields) and isinstance(schema.fields[i].dataType, NUMERIC):
                dtype = schema.fields[i].dataType
                by_type.setdefault(dtype.simpleString(), (dtype, []))[1].append(name)
        raw = f"get(_fields, {i})"
        for dtype, folders in by_type.values():
            names = ", ".join(f"'{f}'" for f in folders)
            checks.append(f"(folder IN ({names}) AND {raw} != '' AND ({number_sql(raw, dtype)}) IS NULL)")
    bad = " OR ".join(checks)
    return (
        f"CASE WHEN value RLIKE r'{BLANK_TEXT}' THEN 'blank' "
        f"WHEN {expected} IS NULL OR {bad} THEN 'bad' ELSE 'good' END"
    )


def classify_lines(landing: DataFrame) -> DataFrame:
    """Adds ``status``: ``blank``, ``good`` or ``bad`` under the line's folder schema.

    A non-blank line is bad when its field count differs from its folder's,
    its first field is empty, or a non-empty number field does not convert.
    Lines of a folder with no declared schema are ``bad``: they cannot be checked.
    """
    # Split each line once, in its own projection, and test the fields after.
    split = landing.withColumn("_fields", split_fields(F.col("value")))
    return split.withColumn("status", F.expr(_status_sql())).drop("_fields")


def landing_validation_summary(landing: DataFrame) -> DataFrame:
    """Lines read, blank, good and bad per folder present."""
    classified = classify_lines(landing)
    return classified.groupBy("folder").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("status") == "good", 1)).alias("good_lines"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
    )


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """The bad lines, with their folder and file, repeats each kept."""
    return classify_lines(landing).where(F.col("status") == "bad").select("folder", "file_name", "value")


def _duck_bad(folder: str) -> str:
    """DuckDB condition for a bad line of ``folder``, for reference queries."""
    schema = EXPORT_SCHEMAS[folder]
    parts = [f"len(string_split(value, '|')) <> {len(schema.fields)}", "string_split(value, '|')[1] = ''"]
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, NUMERIC):
            raw = f"string_split(value, '|')[{i + 1}]"
            parts.append(f"({raw} <> '' AND {_duck_field(i, f.dataType)} IS NULL)")
    return f"(folder = '{folder}' AND ({' OR '.join(parts)}))"


_DUCK_STATUS = (
    f"CASE WHEN NOT ({_NOT_BLANK}) THEN 'blank' WHEN "
    + " OR ".join(_duck_bad(f) for f in EXPORT_SCHEMAS)
    + " OR folder NOT IN ("
    + ", ".join(f"'{f}'" for f in EXPORT_SCHEMAS)
    + ") THEN 'bad' ELSE 'good' END"
)

LANDING_VALIDATION_SUMMARY_SQL = f"""
SELECT folder, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank_lines,
       CAST(COUNT(*) FILTER (WHERE status = 'good') AS BIGINT) AS good_lines,
       CAST(COUNT(*) FILTER (WHERE status = 'bad') AS BIGINT) AS bad_lines
FROM (SELECT folder, {_DUCK_STATUS} AS status FROM landing_lines)
GROUP BY folder
"""

LANDING_QUARANTINE_SQL = f"""
SELECT folder, file_name, value FROM landing_lines WHERE ({_DUCK_STATUS}) = 'bad'
"""


def department_revenue_from_text(spark: SparkSession, landing: DataFrame) -> DataFrame:
    """Department revenue computed straight from the four export folders, in SQL.

    Each folder's non-blank lines are parsed under its declared schema and
    registered as a view named after the folder. Dimension lines repeated in
    the export describe one product or category, so each id keeps one parent, the
    smallest that its lines name; item lines all count once, repeats included.
    Items are summed per product before they meet the catalogue.
    """
    register_views(
        {
            folder: parse_folder(landing, folder, drop_blank=True)
            for folder in ("departments", "categories", "products", "order_items")
        }
    )
    return spark.sql(REVENUE_FROM_VIEWS_SQL)


# Spark SQL over the views registered by department_revenue_from_text.
REVENUE_FROM_VIEWS_SQL = """
WITH per_product AS (
  SELECT order_item_product_id AS product_id, SUM(order_item_subtotal) AS revenue
  FROM order_items GROUP BY order_item_product_id
),
product_links AS (
  SELECT product_id, MIN(product_category_id) AS product_category_id FROM products WHERE product_id IS NOT NULL GROUP BY 1
),
category_links AS (
  SELECT category_id, MIN(category_department_id) AS category_department_id FROM categories WHERE category_id IS NOT NULL GROUP BY 1
),
known_departments AS (SELECT DISTINCT department_id FROM departments WHERE department_id IS NOT NULL)
SELECT d.department_id, CAST(ROUND(SUM(pp.revenue), 1) AS DECIMAL(28,1)) AS revenue
FROM per_product pp
LEFT JOIN product_links p ON pp.product_id = p.product_id
LEFT JOIN category_links c ON p.product_category_id = c.category_id
LEFT JOIN known_departments d ON c.category_department_id = d.department_id
GROUP BY d.department_id
ORDER BY d.department_id NULLS FIRST
"""

DEPARTMENT_REVENUE_FROM_TEXT_SQL = f"""
WITH items AS (
  SELECT * FROM ({_duck_parse_sql('order_items', ORDER_ITEMS)} AND {_NOT_BLANK})
), products_t AS (
  SELECT product_id, MIN(product_category_id) AS product_category_id FROM ({_duck_parse_sql('products', EXPORT_SCHEMAS['products'])} AND {_NOT_BLANK})
  WHERE product_id IS NOT NULL GROUP BY 1
), categories_t AS (
  SELECT category_id, MIN(category_department_id) AS category_department_id FROM ({_duck_parse_sql('categories', CATEGORIES)} AND {_NOT_BLANK})
  WHERE category_id IS NOT NULL GROUP BY 1
), departments_t AS (
  SELECT DISTINCT department_id FROM ({_duck_parse_sql('departments', EXPORT_SCHEMAS['departments'])} AND {_NOT_BLANK})
  WHERE department_id IS NOT NULL
)
SELECT d.department_id, CAST(ROUND(SUM(i.order_item_subtotal), 1) AS DECIMAL(28,1)) AS revenue
FROM items i
LEFT JOIN products_t p ON i.order_item_product_id = p.product_id
LEFT JOIN categories_t c ON p.product_category_id = c.category_id
LEFT JOIN departments_t d ON c.category_department_id = d.department_id
GROUP BY d.department_id
ORDER BY d.department_id NULLS FIRST
"""


# Record of an orders export line with every field kept as text.
RAW_ORDER_RECORD = text_schema(["order_id", "order_date", "customer_id", "order_status"])


def customer_order_counts_from_text(spark: SparkSession, landing: DataFrame, view: str = "raw_orders") -> DataFrame:
    """Orders per customer id text, counted from the orders export with every field as text.

    The lines take a declared record of four text fields (no trimming, empty
    stays empty) and are queried through the SQL view ``view``.
    """
    records = parse_delimited(folder_lines(landing, "orders"), RAW_ORDER_RECORD)
    register_views({view: records})
    return spark.sql(
        f"SELECT customer_id, COUNT(*) AS order_count FROM {view} GROUP BY customer_id"
    )


CUSTOMER_ORDER_COUNTS_FROM_TEXT_SQL = """
SELECT string_split(value, '|')[3] AS customer_id, CAST(COUNT(*) AS BIGINT) AS order_count
FROM landing_lines WHERE folder = 'orders' GROUP BY 1
"""


def landing_repeated_lines(landing: DataFrame) -> DataFrame:
    """Per folder: non-blank lines that occur more than once, and their extra copies.

    A line repeated k times counts once in ``repeated_lines`` and k - 1 times in
    ``extra_copies`` (the rows a de-duplicating load would drop).
    """
    per_line = (
        landing.where(~is_blank(F.col("value")))
        .groupBy("folder", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return per_line.groupBy("folder").agg(
        F.count(F.lit(1)).alias("repeated_lines"),
        F.sum(F.col("copies") - 1).cast("long").alias("extra_copies"),
    )


LANDING_REPEATED_LINES_SQL = f"""
SELECT folder, CAST(COUNT(*) AS BIGINT) AS repeated_lines, CAST(SUM(copies - 1) AS BIGINT) AS extra_copies
FROM (
  SELECT folder, value, COUNT(*) AS copies FROM landing_lines
  WHERE {_NOT_BLANK}
  GROUP BY folder, value HAVING COUNT(*) > 1
)
GROUP BY folder
"""
