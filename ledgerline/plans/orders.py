"""Order-level reports: statuses, days, totals, integrity checks and enrichment.

Items are aggregated per order before they meet the orders table. That
aggregate's shuffle is hash-partitioned on the order id, which is exactly what
the following join needs, so the item side crosses the network once, already
reduced by the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day, order_day_duckdb, order_day_template, register_date_function

REVENUE = "decimal(28,2)"
ORDER_DAY_DUCK = order_day_duckdb("order_date")


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status text exactly as stored (case and spaces matter; NULL is a group)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS order_count
FROM order_headers GROUP BY order_status
"""


def items_per_order(items: DataFrame) -> DataFrame:
    """Item rows, units and value per ``order_item_order_id``."""
    return items.groupBy("order_item_order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("order_item_quantity").alias("quantity"),
        F.sum("order_item_subtotal").alias("total"),
    )


# Spark SQL of daily_order_revenue: items summed per order, then per order day.
REVENUE_BY_DAY = f"""
WITH per_order AS (
  SELECT order_item_order_id, COUNT(*) AS item_rows, SUM(order_item_subtotal) AS total
  FROM {{items}} GROUP BY order_item_order_id
)
SELECT {order_day_template('o.order_date')} AS order_day,
       COUNT(*) AS order_count,
       CAST(COALESCE(SUM(p.item_rows), 0) AS BIGINT) AS item_rows,
       CAST(COALESCE(SUM(p.total), 0) AS DECIMAL(28,2)) AS revenue
FROM {{orders}} o LEFT JOIN per_order p ON p.order_item_order_id = o.order_id
GROUP BY 1
"""


def daily_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, item rows and revenue per order day (NULL day is one group).

    Items are summed per order before they meet the orders; one SQL statement.
    """
    return items.sparkSession.sql(REVENUE_BY_DAY, orders=orders, items=items)


DAILY_ORDER_REVENUE_SQL = f"""
WITH per_order AS (
  SELECT order_item_order_id, COUNT(*) AS item_rows, SUM(order_item_subtotal) AS total
  FROM order_items GROUP BY 1
)
SELECT {order_day_duckdb('o.order_date')} AS order_day,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(p.item_rows), 0) AS BIGINT) AS item_rows,
       CAST(COALESCE(SUM(p.total), 0) AS DECIMAL(28,2)) AS revenue
FROM order_headers o LEFT JOIN per_order p ON p.order_item_order_id = o.order_id
GROUP BY 1
"""


def order_totals(items: DataFrame) -> DataFrame:
    """Per order id found in the items: item rows, units and total value."""
    return items_per_order(items).select(
        F.col("order_item_order_id").alias("order_id"),
        F.col("item_rows"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("total").cast(REVENUE).alias("total"),
    )


ORDER_TOTALS_SQL = """
SELECT order_item_order_id AS order_id, CAST(COUNT(*) AS BIGINT) AS item_rows,
       CAST(SUM(order_item_quantity) AS BIGINT) AS quantity,
       CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS total
FROM order_items GROUP BY 1
"""


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose id occurs in no item row.

    The item side is reduced to its distinct order ids first; the map-side
    partial aggregate collapses the adjacent items of each order.
    """
    ordered = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    return orders.join(ordered, "order_id", "left_anti").select("order_id", "order_customer_id", "order_status")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, order_customer_id, order_status FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose order id has no orders row; repeated rows each kept."""
    known = orders.select(F.col("order_id"))
    return items.join(known, items["order_item_order_id"] == known["order_id"], "left_anti")


ORPHAN_ORDER_ITEMS_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_item_order_id)
"""


def item_subtotal_mismatch(items: DataFrame) -> DataFrame:
    """Items whose subtotal differs exactly from quantity times unit price."""
    expected = (F.col("order_item_quantity") * F.col("order_item_product_price")).cast(REVENUE)
    return (
        items.withColumn("expected_subtotal", expected)
        .where(
            F.col("order_item_quantity").isNotNull()
            & F.col("order_item_product_price").isNotNull()
            & F.col("order_item_subtotal").isNotNull()
            & (F.col("order_item_subtotal") != F.col("expected_subtotal"))
        )
    )


ITEM_SUBTOTAL_MISMATCH_SQL = """
SELECT *, CAST(order_item_quantity * order_item_product_price AS DECIMAL(28,2)) AS expected_subtotal
FROM order_items
WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
  AND order_item_subtotal IS NOT NULL
  AND order_item_subtotal <> order_item_quantity * order_item_product_price
"""


def item_price_mismatch(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose unit price differs from their product's catalogue price.

    Only items of a known product where both prices are present take part;
    the catalogue is joined map-side when it fits the broadcast threshold.
    """
    catalogue = products.select(
        F.col("product_id").alias("_catalogue_product"), F.col("product_price").alias("catalogue_price")
    )
    joined = items.join(catalogue, items["order_item_product_id"] == catalogue["_catalogue_product"])
    return joined.where(
        F.col("order_item_product_price").isNotNull()
        & F.col("catalogue_price").isNotNull()
        & (F.col("order_item_product_price") != F.col("catalogue_price"))
    ).select(
        "order_item_id",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_product_price",
        "catalogue_price",
        (F.col("order_item_product_price") - F.col("catalogue_price")).alias("price_difference"),
    )


ITEM_PRICE_MISMATCH_SQL = """
SELECT i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_product_price,
       p.product_price AS catalogue_price,
       i.order_item_product_price - p.product_price AS price_difference
FROM order_items i JOIN products p ON i.order_item_product_id = p.product_id
WHERE i.order_item_product_price IS NOT NULL AND p.product_price IS NOT NULL
  AND i.order_item_product_price <> p.product_price
"""


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) collapse to one; all else is kept."""
    return items.dropDuplicates()


ORDER_ITEMS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM order_items"


# Spark SQL of denormalize_items over the DataFrames bound to its placeholders.
ITEMS_WITH_ORDER_AND_LINEAGE = """
SELECT i.order_item_id, i.order_item_order_id, o.order_customer_id, o.order_status,
       i.order_item_product_id, c.category_id, d.department_id, d.department_name,
       i.order_item_quantity, i.order_item_subtotal
FROM {items} i
LEFT JOIN {orders} o ON i.order_item_order_id = o.order_id
LEFT JOIN {products} p ON i.order_item_product_id = p.product_id
LEFT JOIN {categories} c ON p.product_category_id = c.category_id
LEFT JOIN {departments} d ON c.category_department_id = d.department_id
"""


def denormalize_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Every item row with its order's customer and status and its product lineage.

    The orders join is the only shuffle; the catalogue tables are joined
    map-side. One SQL statement; every item row is kept.
    """
    return items.sparkSession.sql(
        ITEMS_WITH_ORDER_AND_LINEAGE,
        items=items,
        orders=orders,
        products=products,
        categories=categories,
        departments=departments,
    )


ORDER_ITEMS_DENORMALIZED_SQL = """
SELECT i.order_item_id, i.order_item_order_id, o.order_customer_id, o.order_status,
       i.order_item_product_id, c.category_id, d.department_id, d.department_name,
       i.order_item_quantity, i.order_item_subtotal
FROM order_items i
LEFT JOIN order_headers o ON i.order_item_order_id = o.order_id
LEFT JOIN products p ON i.order_item_product_id = p.product_id
LEFT JOIN categories c ON p.product_category_id = c.category_id
LEFT JOIN departments d ON c.category_department_id = d.department_id
"""


def orders_with_dates(spark: SparkSession, orders: DataFrame, function_name: str = "my_dt_to_date") -> DataFrame:
    """Orders with the time removed from the date, through the registered SQL function."""
    name = register_date_function(spark, function_name)
    return spark.sql(
        f"SELECT order_id, {name}(order_date) AS order_date, order_customer_id AS customer_id, "
        "order_status AS status FROM {orders}",
        orders=orders,
    )


ORDERS_WITH_DATES_SQL = f"""
SELECT order_id, strftime({ORDER_DAY_DUCK}, '%Y-%m-%d') AS order_date,
       order_customer_id AS customer_id, order_status AS status
FROM order_headers
"""


def invalid_order_dates(orders: DataFrame) -> DataFrame:
    """Orders whose date text is not a valid calendar day (NULL text included)."""
    return orders.where(order_day("order_date").isNull()).select("order_id", "order_date")


INVALID_ORDER_DATES_SQL = f"""
SELECT order_id, order_date FROM order_headers WHERE {ORDER_DAY_DUCK} IS NULL
"""


def monthly_order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per (first day of the order day's month, stored status)."""
    month = F.trunc(order_day("order_date"), "month").alias("month")
    return orders.groupBy(month, F.col("order_status")).agg(F.count(F.lit(1)).alias("order_count"))


MONTHLY_ORDER_STATUS_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {ORDER_DAY_DUCK}) AS DATE) AS month, order_status,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM order_headers GROUP BY 1, 2
"""


def order_value_quantiles(
    items: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the order totals, one row per quantile.

    ``percentile_approx`` keeps a mergeable summary per task, so no task sees
    all totals; its rank error is at most ``n / accuracy``. No rows when no
    order has a total.
    """
    totals = (
        items.groupBy("order_item_order_id")
        .agg(F.sum("order_item_subtotal").alias("total"))
        .where(F.col("total").isNotNull())
    )
    summary = totals.agg(
        F.percentile_approx("total", list(quantiles), accuracy).alias("values")
    )
    pairs = summary.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                F.col("values").alias("value"),
            )
        ).alias("p")
    ).where(F.col("p.value").isNotNull())
    return pairs.select(
        F.col("p.quantile").cast("double").alias("quantile"), F.col("p.value").cast(REVENUE).alias("value")
    )


LATE_BY_DAY = f"""
WITH dated AS (
  SELECT order_id, {order_day_template('order_date')} AS order_day FROM {{orders}} WHERE order_id IS NOT NULL
), days AS (
  SELECT order_day, MIN(order_id) AS first_id FROM dated WHERE order_day IS NOT NULL GROUP BY order_day
), followed AS (
  SELECT order_day,
         MIN(first_id) OVER (ORDER BY order_day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_id
  FROM days
), late AS (
  SELECT d.order_id, d.order_day, (SELECT collect_list(struct(first_id, order_day)) FROM days) AS firsts
  FROM dated d JOIN followed f ON d.order_day = f.order_day
  WHERE d.order_id > f.later_id
), measured AS (
  SELECT order_id, order_day,
         array_max(transform(filter(firsts, f -> f.first_id < order_id), f -> f.order_day)) AS latest_earlier_day
  FROM late
)
SELECT order_id, order_day, latest_earlier_day, datediff(latest_earlier_day, order_day) AS days_late FROM measured
"""


def late_orders(orders: DataFrame) -> DataFrame:
    """Orders whose day is earlier than the latest day of any order with a smaller id.

    Exports mostly number orders in date order; a late order arrives with an
    older day. An order is late when its id is above the first id of any later
    day, so the orders only meet a table of first ids per day. The calendar
    bounds that table, however many orders there are and however their ids are
    spread. Orders without a valid day are neither late nor counted as latest.
    """
    return orders.sparkSession.sql(LATE_BY_DAY, orders=orders)


LATE_ORDERS_SQL = f"""
SELECT order_id, order_day, latest_earlier_day,
       CAST(datediff('day', order_day, latest_earlier_day) AS INTEGER) AS days_late
FROM (
  SELECT order_id, order_day,
         MAX(order_day) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_day
  FROM (SELECT order_id, {ORDER_DAY_DUCK} AS order_day FROM order_headers WHERE order_id IS NOT NULL)
)
WHERE order_day < latest_earlier_day
"""


def first_rows(orders: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of the table, whichever come first; no order is implied."""
    return orders.limit(n)
