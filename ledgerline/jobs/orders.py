"""Order-level jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import orders as plans
from ledgerline.session import fresh_dir
from ledgerline.sinks.files import write_parquet
from ledgerline.tables import read_table, read_tables


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per stored status text."""
    return plans.order_status_counts(read_table(spark, data_dir, "order_headers"))


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, item rows and revenue per order day."""
    return plans.daily_order_revenue(*read_tables(spark, data_dir, "order_headers", "order_items"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows, units and value per order id of the items."""
    return plans.order_totals(read_table(spark, data_dir, "order_items"))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no item row."""
    return plans.orders_without_items(*read_tables(spark, data_dir, "order_headers", "order_items"))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose order does not exist."""
    return plans.orphan_order_items(*read_tables(spark, data_dir, "order_items", "order_headers"))


def item_subtotal_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose subtotal is not quantity times unit price."""
    return plans.item_subtotal_mismatch(read_table(spark, data_dir, "order_items"))


def item_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose unit price differs from the catalogue price."""
    return plans.item_price_mismatch(*read_tables(spark, data_dir, "order_items", "products"))


def order_items_deduplicated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse rows loaded twice, write the result as a Parquet table and read it back."""
    target = out_dir or fresh_dir(spark, "order_items_deduplicated")
    write_parquet(plans.deduplicate_items(read_table(spark, data_dir, "order_items")), target)
    return spark.read.parquet(target)


def order_items_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item with its order's customer and status and its product lineage."""
    return plans.denormalize_items(
        *read_tables(spark, data_dir, "order_items", "order_headers", "products", "categories", "departments")
    )


def orders_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the time removed from the date, via the SQL function my_dt_to_date."""
    return plans.orders_with_dates(spark, read_table(spark, data_dir, "order_headers"))


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose date text is not a calendar day."""
    return plans.invalid_order_dates(read_table(spark, data_dir, "order_headers"))


def monthly_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month of the order day and stored status."""
    return plans.monthly_order_status_counts(read_table(spark, data_dir, "order_headers"))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    return plans.order_value_quantiles(read_table(spark, data_dir, "order_items"))


def orders_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten orders in whatever order they come."""
    return plans.first_rows(read_table(spark, data_dir, "order_headers"))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dated earlier than an order with a smaller id, and by how many days."""
    return plans.late_orders(read_table(spark, data_dir, "order_headers"))
