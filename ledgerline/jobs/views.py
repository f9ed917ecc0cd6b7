"""Work on tables a caller names: SQL over them, their column profiles, and a per-row function over the orders."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.operators.profiles import table_profiles as profiles_of
from ledgerline.operators.udf import map_rows
from ledgerline.operators.views import register_views, run_sql
from ledgerline.tables import read_table

# View name of each retail table -> its Parquet table name. The orders table is
# registered under both its retail name and its stored name.
RETAIL_VIEWS = {
    "departments": "departments",
    "categories": "categories",
    "products": "products",
    "customers": "customers",
    "orders": "order_headers",
    "order_headers": "order_headers",
    "order_items": "order_items",
}

# Default report for sql_over_views: orders, item rows and revenue per stored status.
STATUS_REVENUE_SQL = """
SELECT o.order_status,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(COUNT(i.order_item_id) AS BIGINT) AS item_rows,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM orders o LEFT JOIN order_items i ON i.order_item_order_id = o.order_id
GROUP BY o.order_status
"""

# The same report where the orders table is named order_headers, as in DuckDB tests.
STATUS_REVENUE_DUCKDB_SQL = STATUS_REVENUE_SQL.replace("FROM orders o", "FROM order_headers o")


def register_retail_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the six retail tables as temp views under their names."""
    return register_views({view: read_table(spark, data_dir, table) for view, table in RETAIL_VIEWS.items()})


def sql_over_views(spark: SparkSession, data_dir: str, text: str = STATUS_REVENUE_SQL) -> DataFrame:
    """Run ``text`` over the retail tables registered under their names."""
    register_retail_views(spark, data_dir)
    return run_sql(spark, text)


ORDER_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)


def order_summary_row(order: dict[str, Any]) -> tuple[Any, Any, Any]:
    """Example per-row function: keep the ids and tidy the status text."""
    status = order["order_status"]
    return order["order_id"], order["order_customer_id"], None if status is None else status.strip(" ").upper()


def map_rows_user_function(
    spark: SparkSession, data_dir: str, fn=order_summary_row, schema: T.StructType = ORDER_SUMMARY_SCHEMA
) -> DataFrame:
    """Apply a per-row Python function to every order, producing rows of ``schema``."""
    return map_rows(read_table(spark, data_dir, "order_headers"), fn, schema)


ORDER_SUMMARY_DUCKDB_SQL = """
SELECT order_id, order_customer_id AS customer_id, upper(trim(order_status, ' ')) AS status FROM order_headers
"""


SHOP_TABLES = ("departments", "categories", "products", "customers", "order_headers", "order_items")


def table_profiles(spark: SparkSession, data_dir: str, names: tuple[str, ...] = SHOP_TABLES) -> DataFrame:
    """Missing and distinct values, range and most frequent value of every column of the named tables."""
    return profiles_of({name: read_table(spark, data_dir, name) for name in names})
