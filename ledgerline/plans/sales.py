"""Revenue at several levels of detail in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.dates import order_day_duckdb, order_day_template

_LEVELS = """GROUPING SETS (
  (month, department_id, category_id), (month, department_id), (month), (department_id, category_id), (department_id), ()
)"""

REVENUE_SUBTOTALS = f"""
WITH groups AS (
  SELECT trunc({order_day_template('o.order_date')}, 'month') AS month, d.department_id, c.category_id,
         COUNT(*) AS item_rows, SUM(i.order_item_subtotal) AS revenue
  FROM {{items}} i
  LEFT JOIN {{products}} p ON i.order_item_product_id = p.product_id
  LEFT JOIN {{categories}} c ON p.product_category_id = c.category_id
  LEFT JOIN {{departments}} d ON c.category_department_id = d.department_id
  LEFT JOIN {{orders}} o ON i.order_item_order_id = o.order_id
  GROUP BY ALL
)
SELECT month, department_id, category_id, grouping(month) = 1 AS month_total, grouping(department_id) = 1 AS department_total,
       grouping(category_id) = 1 AS category_total, SUM(item_rows) AS item_rows, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
FROM groups GROUP BY {_LEVELS}
"""


def revenue_subtotals(
    items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame
) -> DataFrame:
    """Item rows and revenue by month, department and category, with all subtotals and the grand total.

    ``month_total``, ``department_total`` and ``category_total`` tell a row over all
    months (departments, categories) from the group of those that have none. The items
    are summed per group once; the subtotals add up these few groups.
    """
    tables = {"items": items, "orders": orders, "products": products, "categories": categories, "departments": departments}
    return items.sparkSession.sql(REVENUE_SUBTOTALS, **tables)


REVENUE_SUBTOTALS_SQL = f"""
WITH facts AS (
  SELECT CAST(date_trunc('month', {order_day_duckdb('o.order_date')}) AS DATE) AS month, d.department_id, c.category_id,
         i.order_item_subtotal AS amount
  FROM order_items i
  LEFT JOIN order_headers o ON i.order_item_order_id = o.order_id
  LEFT JOIN products p ON i.order_item_product_id = p.product_id
  LEFT JOIN categories c ON p.product_category_id = c.category_id
  LEFT JOIN departments d ON c.category_department_id = d.department_id
), levels AS (
  SELECT month, department_id, category_id, false AS month_total, false AS department_total, false AS category_total, amount FROM facts
  UNION ALL SELECT month, department_id, NULL, false, false, true, amount FROM facts
  UNION ALL SELECT month, NULL, NULL, false, true, true, amount FROM facts
  UNION ALL SELECT NULL, department_id, category_id, true, false, false, amount FROM facts
  UNION ALL SELECT NULL, department_id, NULL, true, false, true, amount FROM facts
  UNION ALL SELECT NULL, NULL, NULL, true, true, true, amount FROM facts
)
SELECT month, department_id, category_id, month_total, department_total, category_total,
       COUNT(*) AS item_rows, CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM levels GROUP BY 1, 2, 3, 4, 5, 6
"""
