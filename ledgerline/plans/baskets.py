"""What is bought together, and what to recommend because of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Purchases of the customers that one task recommends to; bounds its memory, not the results.
TASK_PURCHASES = 50_000

# An order's products are a set, so the catalogue bounds even the largest order.
BOUGHT_TOGETHER = """
WITH baskets AS (
  SELECT collect_set(order_item_product_id) AS products FROM {items}
  WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
  GROUP BY order_item_order_id
), pairs AS (
  SELECT product_a, product_b, COUNT(*) AS orders
  FROM (SELECT products, explode(products) AS product_a FROM baskets)
  LATERAL VIEW explode(filter(products, p -> p >= product_a)) AS product_b
  GROUP BY product_a, product_b
), singles AS (
  SELECT product_a AS product_id, CAST(orders AS DOUBLE) AS orders FROM pairs WHERE product_a = product_b
)
SELECT p.product_a, p.product_b, p.orders AS orders_together,
       p.orders * CAST((SELECT COUNT(*) FROM baskets) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs p JOIN singles a ON p.product_a = a.product_id JOIN singles b ON p.product_b = b.product_id
WHERE p.product_a < p.product_b
"""


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how many they share, and how far above chance that is."""
    return items.sparkSession.sql(BOUGHT_TOGETHER, items=items)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items
  WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
), singles AS (SELECT p, COUNT(*) AS orders FROM bought GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS orders_together
  FROM bought a JOIN bought b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together,
       orders_together * CAST((SELECT COUNT(DISTINCT o) FROM bought) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs JOIN singles a ON product_a = a.p JOIN singles b ON product_b = b.p
"""


def product_recommendations(purchases: DataFrame, products: DataFrame, count: int = 10, neighbours: int = 20) -> DataFrame:
    """The ``count`` products that each customer of ``purchases`` is likeliest to buy next.

    ``purchases`` holds distinct pairs of customer and product. Every purchase
    votes for the ``neighbours`` products that its other buyers bought most often;
    every product also gets its share of all buyers. That share alone ranks
    products for customers without shared purchases, and lets customers who have
    bought nearly everything still get what is left of ``products``.
    """
    catalogue = products.select("product_id").where("product_id IS NOT NULL").distinct()
    purchases = purchases.where("customer_id IS NOT NULL").join(catalogue, "product_id", "left_semi")
    baskets = purchases.select(F.col("customer_id").alias("order_item_order_id"), F.col("product_id").alias("order_item_product_id"))
    pairs = products_bought_together(baskets).select("product_a", "product_b", "orders_together")
    both = pairs.union(pairs.select("product_b", "product_a", "orders_together"))
    buyers = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    closest = Window.partitionBy("product_a").orderBy(F.desc("orders_together"), "product_b")
    close = both.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= neighbours)
    close = close.join(buyers, F.col("product_a") == F.col("product_id")).select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), (F.col("orders_together") / F.col("buyers")).alias("vote")
    )

    # From here on a customer's rows stay together, in as many groups as all purchases need. What
    # meets them has at most ``neighbours`` rows per product of the catalogue, so it goes to every task.
    groups = max(purchases.sparkSession.sparkContext.defaultParallelism, 1 + purchases.count() // TASK_PURCHASES)
    purchases = purchases.repartition(groups, "customer_id")
    votes = purchases.join(F.broadcast(close), "product_id").select("customer_id", F.col("other").alias("product_id"), "vote")

    # Among the first k + count products of this list, a customer with k purchases lacks at least ``count``.
    known = catalogue.join(buyers, "product_id", "left").fillna(0, "buyers")
    by_buyers = Window.orderBy(F.desc("buyers"), "product_id")  # one row per product of the catalogue
    share = F.coalesce(F.try_divide("buyers", F.sum("buyers").over(Window.partitionBy())), F.lit(0.0))
    popular = known.select("product_id", share.alias("vote"), F.row_number().over(by_buyers).alias("place"))
    reach = purchases.groupBy("customer_id").agg((F.count("*") + count).cast("int").alias("reach"))
    reach = reach.select("customer_id", F.explode(F.sequence(F.lit(1), "reach")).alias("place"))
    votes = votes.union(reach.join(F.broadcast(popular), "place").select("customer_id", "product_id", "vote"))

    owned = purchases.select("customer_id", "product_id", F.lit(None).cast("double").alias("vote"))
    scored = votes.union(owned).groupBy("customer_id", "product_id").agg(
        F.sum("vote").alias("score"), F.count_if(F.col("vote").isNull()).alias("owned")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = scored.where("owned = 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("customer_id", "rank", "product_id", "score")
