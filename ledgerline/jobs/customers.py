"""Customer jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import customers as plans
from ledgerline.session import checkpointed, fresh_dir
from ledgerline.sinks.files import write_key_value_text
from ledgerline.tables import read_table, read_tables


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer id over every status."""
    return plans.customer_order_counts(read_table(spark, data_dir, "order_headers"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of item subtotals per customer id."""
    return plans.customer_spend(*read_tables(spark, data_dir, "order_items", "order_headers"))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten known customers with the highest spend."""
    return plans.top_customers_by_spend(*read_tables(spark, data_dir, "order_items", "order_headers"))


def customer_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, product) pairs bought."""
    return plans.customer_product_pairs(*read_tables(spark, data_dir, "order_items", "order_headers"))


def customer_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ids per customer."""
    return plans.customer_distinct_products(*read_tables(spark, data_dir, "order_items", "order_headers"))


def customer_distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct product ids per customer."""
    return plans.customer_distinct_products_approx(*read_tables(spark, data_dir, "order_items", "order_headers"))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, spend, distinct products and categories per ordering customer."""
    return plans.customer_profile(*read_tables(spark, data_dir, "order_headers", "order_items", "products"))


def order_customer_listing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders with customer id and name, newest first, also written as key-tab-value text.

    The listing is checkpointed once to the shared folder; the text lines are
    written from that copy and the copy is returned, so the join and sort run once.
    """
    listing = plans.order_customer_listing(*read_tables(spark, data_dir, "order_headers", "customers"))
    saved = checkpointed(listing)
    target = out_dir or fresh_dir(spark, "order_listing")
    write_key_value_text(saved, "order_id", ["customer_id", "customer_name"], target)
    return saved


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who never ordered."""
    return plans.customers_without_orders(*read_tables(spark, data_dir, "customers", "order_headers"))


def customer_order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order day and order count per customer."""
    return plans.customer_order_date_range(read_table(spark, data_dir, "order_headers"))


def customer_order_ids_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order ids of each customer as one ascending comma-joined text."""
    return plans.customer_order_ids_concat(read_table(spark, data_dir, "order_headers"))


def customer_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, item rows and revenue per customer state."""
    return plans.customer_state_revenue(*read_tables(spark, data_dir, "order_items", "order_headers", "customers"))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with two or more orders, their spend and share of all revenue."""
    return plans.repeat_customers(*read_tables(spark, data_dir, "order_headers", "order_items"))
