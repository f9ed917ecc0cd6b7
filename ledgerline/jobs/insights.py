"""Jobs that learn from orders and the user log: retention, scores, baskets and visits."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.operators.udf import map_rows
from ledgerline.plans import activity, attribution, baskets, customers, forecasts, loyalty
from ledgerline.sinks.files import written
from ledgerline.tables import read_table, read_tables


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers that order again in later months."""
    return loyalty.customer_retention_cohorts(read_table(spark, data_dir, "order_headers"))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every customer."""
    values = loyalty.customer_values(*read_tables(spark, data_dir, "order_headers", "order_items"))
    return loyalty.customer_value_segments(written(values, "customer_values"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "order_items"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer that they have not bought yet."""
    items, orders, products = read_tables(spark, data_dir, "order_items", "order_headers", "products")
    purchases = written(customers.customer_product_pairs(items, orders), "purchases")
    return baskets.product_recommendations(purchases, products)


def user_log_events(
    spark: SparkSession,
    data_dir: str,
    fn: Callable[[dict[str, Any]], Any] = activity.log_event,
    schema: T.StructType | str = activity.EVENT_SCHEMA,
) -> DataFrame:
    """Every log line as a structured event, through a row function and its schema."""
    return map_rows(read_table(spark, data_dir, "log_lines"), fn, schema)


def user_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user in the log, and the orders named in them."""
    return activity.user_log_sessions(written(activity.user_activity(user_log_events(spark, data_dir)), "activity"))


def peak_visits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most visits open at once in every hour of the log."""
    return activity.peak_visits_hourly(user_log_sessions(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with what its user did last before it."""
    return attribution.purchase_attribution(read_table(spark, data_dir, "events"))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rank and running revenue share of every customer."""
    spend = customers.customer_spend(*read_tables(spark, data_dir, "order_items", "order_headers"))
    return loyalty.customer_revenue_ranking(written(spend, "spend"))


def active_customers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers of the last 7, 30 and 90 days, for every day, from stored daily summaries."""
    summaries = loyalty.daily_customer_summaries(read_table(spark, data_dir, "order_headers"))
    return loyalty.active_customers_rolling(written(summaries, "daily_customers"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product expected in each of the next four weeks."""
    items, orders, products = read_tables(spark, data_dir, "order_items", "order_headers", "products")
    span = forecasts.order_span(orders)
    units = written(forecasts.weekly_units(items, orders, span[1]), "weekly_units")
    return forecasts.product_demand_forecast(units, products, span)


def customer_return_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every customer orders again within 90 days."""
    orders = read_table(spark, data_dir, "order_headers")
    habits = forecasts.customer_habits(orders, forecasts.order_span(orders)[1])
    return forecasts.customer_return_probability(written(habits, "customer_habits"))
