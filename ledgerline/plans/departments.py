"""Department, category and product revenue reports.

Revenue follows the chain item -> product -> category -> department; a NULL or
unknown link anywhere sends the item to the NULL group. The item rows meet each
catalogue table in its own join; several reports are single SQL statements over
the table DataFrames, which Spark plans the same way and builds faster. The
catalogue does not grow with the orders, so the planner finds each table under
the broadcast threshold and joins it on the map side: the item table is never
shuffled, and each task sends one partial sum per department to the final
aggregate. Should a catalogue table outgrow the
threshold, the planner falls back to a shuffled join, and adaptive execution
splits the partition of a hot product across tasks.

Each report has a reference SQL statement (DuckDB dialect, over views named
after the tables) stating the same result in the plainest form; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day, order_day_duckdb, order_day_template
from ledgerline.operators.aggregates import ranked_top
from ledgerline.operators.joins import with_lineage

REVENUE = "decimal(28,2)"


# Spark SQL of department_revenue over the DataFrames bound to its placeholders.
# Each catalogue table is its own join, so the planner sees each one's size.
REVENUE_BY_DEPARTMENT = """
SELECT d.department_id, CAST(ROUND(SUM(i.order_item_subtotal), 1) AS DECIMAL(28,1)) AS revenue
FROM {items} i
LEFT JOIN {products} p ON i.order_item_product_id = p.product_id
LEFT JOIN {categories} c ON p.product_category_id = c.category_id
LEFT JOIN {departments} d ON c.category_department_id = d.department_id
GROUP BY d.department_id
ORDER BY d.department_id NULLS FIRST
"""


def department_revenue(
    items: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame
) -> DataFrame:
    """Revenue per department id reached, plus a NULL row for broken chains.

    Sorted by department id, NULL first; revenue rounded half up (on the exact
    decimal sum) to one decimal. Written as one SQL statement: the item rows
    meet each catalogue table map-side and only partial sums are shuffled.
    """
    return items.sparkSession.sql(
        REVENUE_BY_DEPARTMENT, items=items, products=products, categories=categories, departments=departments
    )


DEPARTMENT_REVENUE_SQL = """
SELECT d.department_id,
       CAST(ROUND(SUM(oi.order_item_subtotal), 1) AS DECIMAL(28,1)) AS revenue
FROM order_items oi
LEFT JOIN products p ON oi.order_item_product_id = p.product_id
LEFT JOIN categories c ON p.product_category_id = c.category_id
LEFT JOIN departments d ON c.category_department_id = d.department_id
GROUP BY d.department_id
ORDER BY d.department_id NULLS FIRST
"""


def department_category_counts(categories: DataFrame) -> DataFrame:
    """Catalogue categories per department id, sold or not; NULL and unknown ids kept."""
    return (
        categories.groupBy(F.col("category_department_id").alias("department_id"))
        .agg(F.count(F.lit(1)).alias("category_count"))
        .orderBy(F.col("department_id").asc_nulls_first())
    )


DEPARTMENT_CATEGORY_COUNTS_SQL = """
SELECT category_department_id AS department_id, CAST(COUNT(*) AS BIGINT) AS category_count
FROM categories
GROUP BY category_department_id
ORDER BY department_id NULLS FIRST
"""


# Spark SQL of department_summary over the DataFrames bound to its placeholders.
SUMMARY_BY_DEPARTMENT = """
WITH catalogue AS (
  SELECT category_department_id AS department_id, COUNT(*) AS category_count
  FROM {categories} GROUP BY category_department_id
), sold AS (
  SELECT d.department_id, COUNT(DISTINCT c.category_id) AS sold_category_count,
         SUM(i.order_item_subtotal) AS revenue
  FROM {items} i
  JOIN {products} p ON i.order_item_product_id = p.product_id
  JOIN {categories} c ON p.product_category_id = c.category_id
  JOIN {departments} d ON c.category_department_id = d.department_id
  GROUP BY d.department_id
)
SELECT d.department_id,
       CAST(COALESCE(k.category_count, 0) AS BIGINT) AS category_count,
       CAST(COALESCE(s.sold_category_count, 0) AS BIGINT) AS sold_category_count,
       CAST(ROUND(COALESCE(s.revenue, 0), 1) AS DECIMAL(28,1)) AS revenue
FROM {departments} d
LEFT JOIN catalogue k ON k.department_id = d.department_id
LEFT JOIN sold s ON s.department_id = d.department_id
ORDER BY d.department_id
"""


def department_summary(
    departments: DataFrame, categories: DataFrame, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Per departments row: catalogue categories, categories sold and revenue.

    Departments that sold nothing get zeros; items whose chain breaks are not
    reported here (see :func:`department_revenue` for that group). Items meet
    the catalogue map-side; the distinct category count runs over (department,
    category) partial groups, so no department's items gather in one task.
    """
    return items.sparkSession.sql(
        SUMMARY_BY_DEPARTMENT, items=items, products=products, categories=categories, departments=departments
    )


DEPARTMENT_SUMMARY_SQL = """
WITH catalogue AS (
  SELECT category_department_id AS department_id, COUNT(*) AS category_count
  FROM categories GROUP BY 1
), sold AS (
  SELECT d.department_id, COUNT(DISTINCT c.category_id) AS sold_category_count,
         SUM(oi.order_item_subtotal) AS revenue
  FROM order_items oi
  JOIN products p ON oi.order_item_product_id = p.product_id
  JOIN categories c ON p.product_category_id = c.category_id
  JOIN departments d ON c.category_department_id = d.department_id
  GROUP BY d.department_id
)
SELECT d.department_id,
       CAST(COALESCE(k.category_count, 0) AS BIGINT) AS category_count,
       CAST(COALESCE(s.sold_category_count, 0) AS BIGINT) AS sold_category_count,
       CAST(ROUND(COALESCE(s.revenue, 0), 1) AS DECIMAL(28,1)) AS revenue
FROM departments d
LEFT JOIN catalogue k ON k.department_id = d.department_id
LEFT JOIN sold s ON s.department_id = d.department_id
ORDER BY d.department_id
"""


def category_revenue(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Item rows, units and revenue per category reached, plus a NULL group; unrounded."""
    facts = items.select("order_item_product_id", "order_item_quantity", "order_item_subtotal")
    linked = with_lineage(facts, "order_item_product_id", products, categories)
    return linked.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("order_item_quantity").cast("long").alias("quantity"),
        F.sum("order_item_subtotal").cast(REVENUE).alias("revenue"),
    )


CATEGORY_REVENUE_SQL = """
SELECT c.category_id,
       CAST(COUNT(*) AS BIGINT) AS item_rows,
       CAST(SUM(oi.order_item_quantity) AS BIGINT) AS quantity,
       CAST(SUM(oi.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items oi
LEFT JOIN products p ON oi.order_item_product_id = p.product_id
LEFT JOIN categories c ON p.product_category_id = c.category_id
GROUP BY c.category_id
"""


def product_sales(items: DataFrame) -> DataFrame:
    """Per product id sold: item rows, distinct orders, units and revenue.

    The distinct order count is planned as a two-level aggregate keyed first by
    (product, order), so the hot product's orders spread over many tasks before
    they are counted.
    """
    return items.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_item_order_id").alias("order_count"),
        F.sum("order_item_quantity").cast("long").alias("quantity"),
        F.sum("order_item_subtotal").cast(REVENUE).alias("revenue"),
    )


PRODUCT_SALES_SQL = """
SELECT order_item_product_id AS product_id,
       CAST(COUNT(*) AS BIGINT) AS item_rows,
       CAST(COUNT(DISTINCT order_item_order_id) AS BIGINT) AS order_count,
       CAST(SUM(order_item_quantity) AS BIGINT) AS quantity,
       CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items
GROUP BY order_item_product_id
"""


def top_products_by_revenue(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-NULL product ids with the highest revenue, ties by id."""
    per_product = (
        items.where(F.col("order_item_product_id").isNotNull())
        .groupBy(F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum("order_item_subtotal").cast(REVENUE).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    return ranked_top(per_product, [F.col("revenue").desc(), F.col("product_id").asc()], k)


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue
FROM (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM order_items
  WHERE order_item_product_id IS NOT NULL
  GROUP BY 1
  HAVING SUM(order_item_subtotal) IS NOT NULL
)
ORDER BY rank
LIMIT 10
"""


# Spark SQL of monthly_department_revenue over the DataFrames bound to its placeholders.
REVENUE_BY_MONTH_AND_DEPARTMENT = f"""
SELECT CAST(trunc({order_day_template('o.order_date')}, 'month') AS DATE) AS month,
       d.department_id,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM {{items}} i
LEFT JOIN {{products}} p ON i.order_item_product_id = p.product_id
LEFT JOIN {{categories}} c ON p.product_category_id = c.category_id
LEFT JOIN {{departments}} d ON c.category_department_id = d.department_id
LEFT JOIN {{orders}} o ON i.order_item_order_id = o.order_id
GROUP BY 1, 2
"""


def monthly_department_revenue(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Unrounded revenue per (month of the order day, department id).

    Items take their department from the catalogue with map-side joins, then
    meet the orders (month of the order day) in one shuffled join on the order
    id; the final groups (months x departments) are few and partially
    aggregated before their shuffle. One SQL statement.
    """
    return items.sparkSession.sql(
        REVENUE_BY_MONTH_AND_DEPARTMENT,
        items=items,
        orders=orders,
        products=products,
        categories=categories,
        departments=departments,
    )


MONTHLY_DEPARTMENT_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', {order_day_duckdb('o.order_date')}) AS DATE) AS month,
       d.department_id,
       CAST(SUM(oi.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items oi
LEFT JOIN order_headers o ON oi.order_item_order_id = o.order_id
LEFT JOIN products p ON oi.order_item_product_id = p.product_id
LEFT JOIN categories c ON p.product_category_id = c.category_id
LEFT JOIN departments d ON c.category_department_id = d.department_id
GROUP BY 1, 2
"""


def department_daily_revenue(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Revenue per department id and order day, with each department's running total.

    Items are summed per (department, day) first, so the running-total window
    only sees one row per department and day: its partitions are bounded by the
    calendar, not by the number of items. Rows with a NULL day or department are
    kept; the running total orders NULL days first.
    """
    facts = with_lineage(
        items.select("order_item_order_id", "order_item_product_id", "order_item_subtotal"),
        "order_item_product_id",
        products,
        categories,
        departments,
    ).select("order_item_order_id", "department_id", "order_item_subtotal")
    days = orders.select(F.col("order_id"), order_day("order_date").alias("order_day"))
    daily = (
        facts.join(days, facts["order_item_order_id"] == days["order_id"], "left")
        .groupBy("department_id", "order_day")
        .agg(F.sum("order_item_subtotal").cast(REVENUE).alias("revenue"))
    )
    running = Window.partitionBy("department_id").orderBy(F.col("order_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_revenue", F.sum("revenue").over(running).cast(REVENUE))


DEPARTMENT_DAILY_REVENUE_SQL = f"""
WITH daily AS (
  SELECT d.department_id, {order_day_duckdb('o.order_date')} AS order_day,
         CAST(SUM(oi.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM order_items oi
  LEFT JOIN order_headers o ON oi.order_item_order_id = o.order_id
  LEFT JOIN products p ON oi.order_item_product_id = p.product_id
  LEFT JOIN categories c ON p.product_category_id = c.category_id
  LEFT JOIN departments d ON c.category_department_id = d.department_id
  GROUP BY 1, 2
)
SELECT department_id, order_day, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY department_id ORDER BY order_day NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_revenue
FROM daily
"""
