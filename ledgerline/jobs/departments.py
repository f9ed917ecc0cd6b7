"""Department, category and product revenue jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import departments as plans
from ledgerline.plans import sales
from ledgerline.tables import read_table, read_tables


def department_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per department through the product, category and department chain."""
    return plans.department_revenue(
        *read_tables(spark, data_dir, "order_items", "products", "categories", "departments")
    )


def department_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue categories per department id."""
    return plans.department_category_counts(read_table(spark, data_dir, "categories"))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue categories, sold categories and revenue per department."""
    return plans.department_summary(
        *read_tables(spark, data_dir, "departments", "categories", "products", "order_items")
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows, units and revenue per category."""
    return plans.category_revenue(*read_tables(spark, data_dir, "order_items", "products", "categories"))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows, distinct orders, units and revenue per product id."""
    return plans.product_sales(read_table(spark, data_dir, "order_items"))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product ids with the highest revenue."""
    return plans.top_products_by_revenue(read_table(spark, data_dir, "order_items"))


def monthly_department_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month of the order day and department."""
    return plans.monthly_department_revenue(
        *read_tables(spark, data_dir, "order_items", "order_headers", "products", "categories", "departments")
    )


def department_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per department and order day with a running total per department."""
    return plans.department_daily_revenue(
        *read_tables(spark, data_dir, "order_items", "order_headers", "products", "categories", "departments")
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month, department and category with all subtotals."""
    tables = read_tables(spark, data_dir, "order_items", "order_headers", "products", "categories", "departments")
    return sales.revenue_subtotals(*tables)
