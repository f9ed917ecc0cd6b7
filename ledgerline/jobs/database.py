"""Jobs that read from or write to the shop's relational database over JDBC.

Address and credentials are arguments (``properties`` holds ``user``,
``password`` and ``driver``). Key-range reads split the range into parallel
slices; the slice count never changes the rows returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import exports as export_plans
from ledgerline.sinks.jdbc import bulk_load, write_jdbc
from ledgerline.sources.jdbc import read_jdbc_key_range, read_jdbc_table
from ledgerline.tables import read_table

# Default inclusive key ranges of the shop's database reads: customers, orders, order items.
CUSTOMER_KEYS = (1, 12435)
ORDER_KEYS = (1, 68883)
ORDER_ITEM_KEYS = (1, 172198)
DEFAULT_SLICES = 2


def departments_jdbc_read(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """The whole departments table with its stored column names and types."""
    return read_jdbc_table(spark, url, "departments", properties)


def customers_key_range_read(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    lo: int = CUSTOMER_KEYS[0],
    hi: int = CUSTOMER_KEYS[1],
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Customers with ``lo <= customer_id <= hi``, as id and first name."""
    return read_jdbc_key_range(
        spark, url, "customers", "customer_id", lo, hi, properties, slices, ["customer_id", "customer_fname"]
    )


def orders_key_range_read(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    lo: int = ORDER_KEYS[0],
    hi: int = ORDER_KEYS[1],
    slices: int = DEFAULT_SLICES,
    table: str = "orders",
) -> DataFrame:
    """(customer id, order id) of the orders with ``lo <= order_id <= hi``."""
    orders = read_jdbc_key_range(spark, url, table, "order_id", lo, hi, properties, slices)
    return orders.select(F.col("order_customer_id").alias("customer_id"), F.col("order_id"))


def order_items_key_range_read(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    lo: int = ORDER_ITEM_KEYS[0],
    hi: int = ORDER_ITEM_KEYS[1],
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Order items with ``lo <= order_item_id <= hi``, repeated rows kept."""
    columns = [
        "order_item_id",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_quantity",
        "order_item_subtotal",
    ]
    return read_jdbc_key_range(spark, url, "order_items", "order_item_id", lo, hi, properties, slices, columns)


def completed_orders_jdbc_export(
    spark: SparkSession, data_dir: str, url: str, table: str, properties: dict[str, str]
) -> DataFrame:
    """Create ``table`` with the completed orders (text ``_1``..``_4`` and the marker 1) and read it back.

    Fails without writing when the table already exists.
    """
    rows = export_plans.with_marker(export_plans.completed_orders(read_table(spark, data_dir, "landing_lines")))
    write_jdbc(rows, url, table, properties)
    return read_jdbc_table(spark, url, table, properties)


def bulk_load_tables(spark: SparkSession, data_dir: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Append every export folder to the database table of its name; rows appended per folder."""
    return bulk_load(read_table(spark, data_dir, "landing_lines"), url, properties)
