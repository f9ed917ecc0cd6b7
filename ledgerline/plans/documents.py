"""Orders as documents: each with its customer and items in one nested record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id``, ``order_day``, ``status`` and the ``customer`` record, never NULL."""
    people = customers.select(
        F.col("customer_id").alias("id"), F.col("customer_fname").alias("first_name"),
        F.col("customer_lname").alias("last_name"), F.col("customer_email").alias("email"),
    )
    return orders.join(people, F.col("order_customer_id") == F.col("id"), "left").select(
        "order_id", order_day("order_date").alias("order_day"), F.col("order_status").alias("status"),
        F.struct(F.col("order_customer_id").alias("id"), "first_name", "last_name", "email").alias("customer"),
    )


def items_with_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id`` and the columns of an item record, repeated rows included."""
    named = products.select("product_id", "product_name")
    return items.join(named, F.col("order_item_product_id") == F.col("product_id"), "left").select(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_id").alias("id"),
        F.col("order_item_product_id").alias("product_id"), "product_name",
        F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"),
        F.col("order_item_product_price").alias("price"),
    )


def order_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One record per order of :func:`orders_with_customer`, with its :func:`items_with_product` in order.

    Equal item rows count once. If both tables are stored by order id (see
    :func:`ledgerline.sinks.tables.store_by_key`), no row moves.
    """
    fields = [c for c in items.columns if c != "order_id"]
    lists = items.distinct().groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("items"), F.sum("subtotal").cast("decimal(28,2)").alias("total")
    )
    nothing = F.array().cast(lists.schema["items"].dataType)
    return orders.join(lists, "order_id", "left").select(
        "order_id", "order_day", "status", "customer", F.coalesce("items", nothing).alias("items"),
        F.coalesce("total", F.lit(0).cast("decimal(28,2)")).alias("total"),
    )
