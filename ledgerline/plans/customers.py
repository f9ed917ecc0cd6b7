"""Customer reports: orders, spend and product variety per customer.

An item belongs to the customer of its order; an item whose order is missing,
or whose order has no customer, belongs to the NULL customer. One walk-in
account places a large share of all orders, so no report groups raw rows by
customer: every per-customer aggregate is partial on the map side, and distinct
counts first reduce to distinct (customer, value) pairs, which a hot customer
can only have as many of as there are products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day, order_day_duckdb
from ledgerline.operators.aggregates import concat_sorted_by_key, ranked_top

REVENUE = "decimal(28,2)"
NO_DATA = "no data"


def _order_owner(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("order_id").alias("_owner_order"), F.col("order_customer_id").alias("customer_id"))


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per customer id, every status; NULL and unknown ids included."""
    return orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT order_customer_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS order_count
FROM order_headers GROUP BY 1
"""


def _spend_per_customer(items: DataFrame, orders: DataFrame) -> DataFrame:
    per_order = items.groupBy("order_item_order_id").agg(F.sum("order_item_subtotal").alias("spend"))
    owners = _order_owner(orders)
    joined = per_order.join(owners, per_order["order_item_order_id"] == owners["_owner_order"], "left")
    return joined.groupBy("customer_id").agg(F.sum("spend").cast(REVENUE).alias("total_spend"))


# Spark SQL of customer_spend: items summed per order, then per customer.
SPEND_BY_CUSTOMER = """
WITH per_order AS (
  SELECT order_item_order_id, SUM(order_item_subtotal) AS spend FROM {items} GROUP BY order_item_order_id
)
SELECT o.order_customer_id AS customer_id, CAST(SUM(p.spend) AS DECIMAL(28,2)) AS total_spend
FROM per_order p LEFT JOIN {orders} o ON p.order_item_order_id = o.order_id
GROUP BY o.order_customer_id
ORDER BY customer_id NULLS FIRST
"""


def customer_spend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact sum of item subtotals per customer id, NULL customer included, sorted by id.

    Items are summed per order first; that aggregate's shuffle on the order id
    also serves the join to the orders. One SQL statement.
    """
    return items.sparkSession.sql(SPEND_BY_CUSTOMER, items=items, orders=orders)


CUSTOMER_SPEND_SQL = """
SELECT o.order_customer_id AS customer_id, CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS total_spend
FROM order_items i LEFT JOIN order_headers o ON i.order_item_order_id = o.order_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def top_customers_by_spend(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customer ids with the highest spend, ties by id."""
    spend = _spend_per_customer(items, orders).where(
        F.col("customer_id").isNotNull() & F.col("total_spend").isNotNull()
    )
    return ranked_top(spend, [F.col("total_spend").desc(), F.col("customer_id").asc()], k)


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spend
FROM (
  SELECT o.order_customer_id AS customer_id, CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS total_spend
  FROM order_items i JOIN order_headers o ON i.order_item_order_id = o.order_id
  WHERE o.order_customer_id IS NOT NULL
  GROUP BY 1 HAVING SUM(i.order_item_subtotal) IS NOT NULL
)
ORDER BY rank LIMIT 10
"""


def customer_product_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (customer id, product id) pairs bought; NULL is a value on either side.

    Items carry only their order and product ids into the join with the
    orders, and the pairs are de-duplicated with a map-side partial aggregate,
    so a hot customer leaves each task with at most one row per product.
    """
    facts = items.select("order_item_order_id", F.col("order_item_product_id").alias("product_id"))
    owners = _order_owner(orders)
    joined = facts.join(owners, facts["order_item_order_id"] == owners["_owner_order"], "left")
    return joined.select("customer_id", "product_id").distinct()


CUSTOMER_PRODUCT_PAIRS_SQL = """
SELECT DISTINCT o.order_customer_id AS customer_id, i.order_item_product_id AS product_id
FROM order_items i LEFT JOIN order_headers o ON i.order_item_order_id = o.order_id
"""


def customer_distinct_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids per customer id (NULL customer included)."""
    pairs = customer_product_pairs(items, orders)
    return pairs.groupBy("customer_id").agg(F.count("product_id").alias("product_count"))


CUSTOMER_DISTINCT_PRODUCTS_SQL = """
SELECT o.order_customer_id AS customer_id, CAST(COUNT(DISTINCT i.order_item_product_id) AS BIGINT) AS product_count
FROM order_items i LEFT JOIN order_headers o ON i.order_item_order_id = o.order_id
GROUP BY 1
"""


def customer_distinct_products_approx(items: DataFrame, orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-NULL product ids per customer id, from HLL sketches.

    Each task builds one sketch per customer (an exact list for a few values)
    and only sketches are shuffled to be merged, so the shuffle holds one row
    per customer and task whatever the customer's share of the items.
    ``lg_config_k=12`` gives about 1.6% relative standard error on large
    counts; small counts are exact.
    """
    facts = items.select("order_item_order_id", "order_item_product_id")
    owners = _order_owner(orders)
    joined = facts.join(owners, facts["order_item_order_id"] == owners["_owner_order"], "left")
    merged = joined.groupBy("customer_id").agg(
        F.hll_sketch_agg("order_item_product_id", lg_config_k).alias("sketch")
    )
    return merged.select(
        "customer_id",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("product_count"),
    )


# Spark SQL of customer_profile over the DataFrames bound to its placeholders.
PROFILE_BY_CUSTOMER = """
WITH owners AS (
  SELECT order_id, order_customer_id AS customer_id FROM {orders} WHERE order_customer_id IS NOT NULL
), counts AS (
  SELECT customer_id, COUNT(*) AS order_count FROM owners GROUP BY customer_id
), pairs AS (
  SELECT o.customer_id, i.order_item_product_id AS product_id, SUM(i.order_item_subtotal) AS spend
  FROM {items} i JOIN owners o ON i.order_item_order_id = o.order_id
  GROUP BY o.customer_id, i.order_item_product_id
), item_side AS (
  SELECT pr.customer_id, SUM(pr.spend) AS total_spend, COUNT(pr.product_id) AS product_count,
         COUNT(DISTINCT p.product_category_id) AS category_count
  FROM pairs pr LEFT JOIN {products} p ON pr.product_id = p.product_id
  GROUP BY pr.customer_id
)
SELECT c.customer_id, c.order_count,
       CAST(COALESCE(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
       COALESCE(s.product_count, 0) AS product_count,
       COALESCE(s.category_count, 0) AS category_count
FROM counts c LEFT JOIN item_side s ON s.customer_id = c.customer_id
"""


def customer_profile(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer id in the orders: order count, spend, distinct products and categories.

    Item rows take their order's customer in one join and are reduced to
    (customer, product) spend with a map-side partial aggregate before the
    product's category is attached; the distinct counts then run over those
    pairs, so a hot customer contributes at most one row per product. Customers
    with orders but no items get zeros. Written as one SQL statement.
    """
    return items.sparkSession.sql(PROFILE_BY_CUSTOMER, orders=orders, items=items, products=products)


CUSTOMER_PROFILE_SQL = """
WITH counts AS (
  SELECT order_customer_id AS customer_id, COUNT(*) AS order_count
  FROM order_headers WHERE order_customer_id IS NOT NULL GROUP BY 1
), item_side AS (
  SELECT o.order_customer_id AS customer_id,
         SUM(i.order_item_subtotal) AS total_spend,
         COUNT(DISTINCT i.order_item_product_id) AS product_count,
         COUNT(DISTINCT p.product_category_id) AS category_count
  FROM order_items i
  JOIN order_headers o ON i.order_item_order_id = o.order_id
  LEFT JOIN products p ON i.order_item_product_id = p.product_id
  WHERE o.order_customer_id IS NOT NULL
  GROUP BY 1
)
SELECT c.customer_id, CAST(c.order_count AS BIGINT) AS order_count,
       CAST(COALESCE(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(COALESCE(s.product_count, 0) AS BIGINT) AS product_count,
       CAST(COALESCE(s.category_count, 0) AS BIGINT) AS category_count
FROM counts c LEFT JOIN item_side s ON s.customer_id = c.customer_id
"""


def order_customer_listing(orders: DataFrame, customers: DataFrame, label: str = NO_DATA) -> DataFrame:
    """Every order with its customer id and first name, newest order id first.

    The stored name is kept as is (a stored NULL stays NULL); ``label`` marks
    orders whose customer id is NULL or has no customers row. A hot customer's
    orders meet one customers row; adaptive execution splits that skewed join
    partition across tasks.
    """
    c = customers.select(
        F.col("customer_id").alias("_known_customer"), F.col("customer_fname").alias("_fname")
    )
    joined = orders.join(c, orders["order_customer_id"] == c["_known_customer"], "left")
    return joined.select(
        "order_id",
        F.col("order_customer_id").alias("customer_id"),
        F.when(F.col("_known_customer").isNotNull(), F.col("_fname")).otherwise(F.lit(label)).alias("customer_name"),
    ).orderBy(F.col("order_id").desc())


ORDER_CUSTOMER_LISTING_SQL = """
SELECT o.order_id, o.order_customer_id AS customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.customer_fname ELSE 'no data' END AS customer_name
FROM order_headers o LEFT JOIN customers c ON o.order_customer_id = c.customer_id
ORDER BY o.order_id DESC
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id is no order's customer id (NULL order customers match nothing)."""
    buyers = orders.select(F.col("order_customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    ).distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "customer_fname", "customer_email"
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_fname, customer_email FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_customer_id = c.customer_id)
"""


def customer_order_date_range(orders: DataFrame) -> DataFrame:
    """First and last order day and order count per non-NULL customer id."""
    return (
        orders.where(F.col("order_customer_id").isNotNull())
        .select(F.col("order_customer_id").alias("customer_id"), order_day("order_date").alias("day"))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_order_day"),
            F.max("day").alias("last_order_day"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


CUSTOMER_ORDER_DATE_RANGE_SQL = f"""
SELECT order_customer_id AS customer_id,
       MIN({order_day_duckdb('order_date')}) AS first_order_day,
       MAX({order_day_duckdb('order_date')}) AS last_order_day,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM order_headers WHERE order_customer_id IS NOT NULL GROUP BY 1
"""


def customer_order_ids_concat(orders: DataFrame) -> DataFrame:
    """Per customer id (NULL included), its order ids ascending, comma-joined, and their count."""
    return concat_sorted_by_key(
        orders.select(F.col("order_customer_id").alias("customer_id"), F.col("order_id")),
        "customer_id",
        "order_id",
        sep=",",
        text_col="order_ids",
        count_col="order_count",
    )


CUSTOMER_ORDER_IDS_CONCAT_SQL = """
SELECT order_customer_id AS customer_id,
       string_agg(CAST(order_id AS VARCHAR), ',' ORDER BY order_id) AS order_ids,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM order_headers GROUP BY 1
"""


def customer_state_revenue(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, item rows and revenue per customer state (NULL: unknown state or customer).

    Items are summed per order first; that aggregate and the orders meet on
    the order id, and the per-order totals are summed per customer before the
    customers table is joined, so each join carries one row per order or per
    customer, never per item.
    """
    per_order = items.groupBy("order_item_order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("order_item_subtotal").alias("revenue")
    )
    o = orders.select(F.col("order_id"), F.col("order_customer_id"))
    per_customer = (
        o.join(per_order, o["order_id"] == per_order["order_item_order_id"], "left")
        .groupBy("order_customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("revenue").alias("revenue"),
        )
    )
    c = customers.select(F.col("customer_id"), F.col("customer_state"))
    joined = per_customer.join(c, per_customer["order_customer_id"] == c["customer_id"], "left")
    return joined.groupBy(F.col("customer_state")).agg(
        F.sum("order_count").cast("long").alias("order_count"),
        F.coalesce(F.sum("item_rows"), F.lit(0)).cast("long").alias("item_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )


CUSTOMER_STATE_REVENUE_SQL = """
WITH per_order AS (
  SELECT order_item_order_id, COUNT(*) AS item_rows, SUM(order_item_subtotal) AS revenue
  FROM order_items GROUP BY 1
)
SELECT c.customer_state,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(p.item_rows), 0) AS BIGINT) AS item_rows,
       CAST(COALESCE(SUM(p.revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM order_headers o
LEFT JOIN per_order p ON p.order_item_order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.order_customer_id
GROUP BY c.customer_state
"""


def repeat_customers(orders: DataFrame, items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` orders: order count, spend and share of all revenue.

    The share divides by the total of all item subtotals, taken as a scalar
    subquery (one partial sum per task, merged once), not a join.
    """
    counts = (
        orders.where(F.col("order_customer_id").isNotNull())
        .groupBy(F.col("order_customer_id").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )
    spend = _spend_per_customer(items, orders).where(F.col("customer_id").isNotNull())
    total = items.select(F.sum("order_item_subtotal")).scalar()
    return counts.join(spend, "customer_id", "left").select(
        "customer_id",
        "order_count",
        F.coalesce(F.col("total_spend"), F.lit(0)).cast(REVENUE).alias("total_spend"),
        F.try_divide(F.coalesce(F.col("total_spend"), F.lit(0)).cast("double"), total.cast("double")).alias("revenue_share"),
    )


REPEAT_CUSTOMERS_SQL = """
WITH counts AS (
  SELECT order_customer_id AS customer_id, COUNT(*) AS order_count
  FROM order_headers WHERE order_customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
), spend AS (
  SELECT o.order_customer_id AS customer_id, SUM(i.order_item_subtotal) AS total_spend
  FROM order_items i JOIN order_headers o ON i.order_item_order_id = o.order_id
  WHERE o.order_customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, CAST(c.order_count AS BIGINT) AS order_count,
       CAST(COALESCE(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(COALESCE(s.total_spend, 0) AS DOUBLE) / CAST((SELECT SUM(order_item_subtotal) FROM order_items) AS DOUBLE)
         AS revenue_share
FROM counts c LEFT JOIN spend s ON s.customer_id = c.customer_id
"""
