"""Jobs that keep orders as stored tables, laid out for the reads and changes that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day
from ledgerline.plans import documents, landing, parcels
from ledgerline.session import fresh_dir
from ledgerline.sinks.tables import replace_parts, store_by_key, store_by_part
from ledgerline.tables import ORDERS, read_table, read_tables


def order_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Every order with its customer and items, from tables that are stored by order id first."""
    target = out_dir or fresh_dir(spark, "orders_by_id")
    orders, items, customers, products = read_tables(spark, data_dir, "order_headers", "order_items", "customers", "products")
    orders = documents.orders_with_customer(orders, customers)
    items = documents.items_with_product(items, products)
    return documents.order_documents(
        store_by_key(orders, "order_id", f"{target}/orders", buckets), store_by_key(items, "order_id", f"{target}/items", buckets)
    )


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.select(F.trunc(order_day("order_date"), "month").alias("month"), *ORDERS.names)


def orders_month_reload(
    spark: SparkSession, data_dir: str, month: str = "2022-03-01", out_dir: str | None = None
) -> DataFrame:
    """The orders, stored by month, after one month was replaced by the good lines of the orders export.

    Files of other months stay as they are. Without an export line of that month, nothing
    changes. Equal lines are loaded once.
    """
    path = f"{out_dir or fresh_dir(spark, 'orders_by_month')}/orders"
    store_by_part(_with_month(read_table(spark, data_dir, "order_headers")), "month", path)
    reload_month(read_table(spark, data_dir, "landing_lines"), month, path)
    stored = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ORDERS)}, month date")
    return stored.parquet(path).select("month", *ORDERS.names)


def reload_month(lines: DataFrame, month: str, path: str) -> None:
    """Replace ``month`` (its first day) of the orders stored at ``path`` by the export ``lines``."""
    good = landing.classify_lines(lines.where("folder = 'orders'")).where("status = 'good'")
    loaded = _with_month(landing.order_lines_parse(good)).where(F.col("month") == F.lit(month).cast("date"))
    replace_parts(loaded.distinct(), "month", path)


def order_parcels(spark: SparkSession, data_dir: str, max_units: int = 6) -> DataFrame:
    """The items of every order packed into parcels of at most ``max_units`` units."""
    return parcels.order_parcels(read_table(spark, data_dir, "order_items"), max_units)
