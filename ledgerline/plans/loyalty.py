"""Who comes back, and who is worth addressing: retention by cohort and customer scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day, order_day_duckdb, order_day_template
from ledgerline.operators.ranks import quantile_bounds, totals_from_top

_DAY_DUCK = order_day_duckdb("order_date")


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of those customers ordered then.

    Each customer is reduced to the set of months with an order, which the
    calendar bounds, so a customer with very many orders stays small. Orders
    without a customer or a valid day take no part.
    """
    month = F.trunc(order_day("order_date"), "month")
    months = (
        orders.select("order_customer_id", month.alias("month"))
        .where("order_customer_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("order_customer_id")
        .agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    since = F.expr("12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)")
    counts = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    # Everybody orders in the month of their first order.
    size = F.max(F.expr("if(months_since = 0, customers, NULL)")).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH active AS (
  SELECT DISTINCT order_customer_id AS customer_id, CAST(date_trunc('month', {_DAY_DUCK}) AS DATE) AS month
  FROM order_headers WHERE order_customer_id IS NOT NULL AND {_DAY_DUCK} IS NOT NULL
), cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, cohort_size, COUNT(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""


CUSTOMER_VALUES = f"""
WITH dated AS (
  SELECT order_id, order_customer_id AS customer_id, {order_day_template('order_date')} AS day FROM {{orders}}
), habits AS (
  SELECT customer_id, COUNT(*) AS order_count, MAX(day) AS last_day
  FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id
), spend AS (
  SELECT d.customer_id, SUM(i.order_item_subtotal) AS total_spend
  FROM {{items}} i JOIN dated d ON i.order_item_order_id = d.order_id
  WHERE d.customer_id IS NOT NULL GROUP BY d.customer_id
)
SELECT h.customer_id, datediff((SELECT MAX(day) FROM dated), h.last_day) AS recency_days, h.order_count,
       CAST(COALESCE(s.total_spend, 0) AS DECIMAL(28,2)) AS total_spend
FROM habits h LEFT JOIN spend s ON h.customer_id = s.customer_id
"""


def customer_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer id: days since the last order, number of orders and spend."""
    return orders.sparkSession.sql(CUSTOMER_VALUES, orders=orders, items=items)


def customer_value_segments(values: DataFrame) -> DataFrame:
    """Adds a score from 1 to 5 for each column of ``values`` (see :func:`customer_values`).

    A score says how many fifths of all customers are worse on that value, so
    equal values score alike. Only the four bounds between the fifths are needed,
    not every customer's rank.
    """
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spend"),
    }
    scores = {}
    for name, value in measures.items():
        score = F.when(value.isNotNull(), 1)
        for bound in quantile_bounds(values, value, 5):
            score = score + (value > F.lit(bound)).cast("int")
        scores[name] = score
    return values.withColumns(scores)


def _score_duck(value: str) -> str:
    rank = f"RANK() OVER (ORDER BY {value} NULLS LAST)"
    return f"CASE WHEN {value} IS NOT NULL THEN CAST(1 + 5 * ({rank} - 1) // COUNT({value}) OVER () AS INTEGER) END"


CUSTOMER_VALUE_SEGMENTS_SQL = f"""
WITH habits AS (
  SELECT order_customer_id AS customer_id, COUNT(*) AS order_count, MAX({_DAY_DUCK}) AS last_day
  FROM order_headers WHERE order_customer_id IS NOT NULL GROUP BY 1
), spend AS (
  SELECT o.order_customer_id AS customer_id, SUM(i.order_item_subtotal) AS total_spend
  FROM order_items i JOIN order_headers o ON i.order_item_order_id = o.order_id GROUP BY 1
), measured AS (
  SELECT h.customer_id,
         CAST(datediff('day', last_day, (SELECT MAX({_DAY_DUCK}) FROM order_headers)) AS INTEGER) AS recency_days,
         order_count, CAST(COALESCE(total_spend, 0) AS DECIMAL(28,2)) AS total_spend
  FROM habits h LEFT JOIN spend s ON h.customer_id = s.customer_id
)
SELECT *, {_score_duck('(-recency_days)')} AS recency_score, {_score_duck('order_count')} AS frequency_score,
       {_score_duck('total_spend')} AS spend_score
FROM measured
"""


def customer_revenue_ranking(spend: DataFrame) -> DataFrame:
    """Customers of ``spend(customer_id, total_spend)`` by spend, with their running share of all revenue.

    ``rank`` is 1 plus the number of customers who spent more, so equal spends share a
    rank and a running share. Rows with a NULL take no part.
    """
    spend = spend.where("customer_id IS NOT NULL AND total_spend IS NOT NULL").select("customer_id", "total_spend")
    return spend.join(totals_from_top(spend, "total_spend"), "total_spend").select(
        (F.col("above") + 1).alias("rank"), "customer_id", "total_spend",
        F.col("running").cast("decimal(38,2)").alias("running_spend"),
        F.expr("try_divide(CAST(running AS DOUBLE), CAST(total AS DOUBLE))").alias("running_share"),
    )


CUSTOMER_REVENUE_RANKING_SQL = """
WITH spend AS (
  SELECT o.order_customer_id AS customer_id, CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS total_spend
  FROM order_items i JOIN order_headers o ON i.order_item_order_id = o.order_id
  WHERE o.order_customer_id IS NOT NULL GROUP BY 1 HAVING total_spend IS NOT NULL
), ranked AS (
  SELECT *, RANK() OVER (ORDER BY total_spend DESC) AS rank,
         CAST(SUM(total_spend) OVER (ORDER BY total_spend DESC) AS DECIMAL(38,2)) AS running_spend FROM spend
)
SELECT rank, customer_id, total_spend, running_spend,
       CAST(running_spend AS DOUBLE) / NULLIF(CAST((SELECT SUM(total_spend) FROM spend) AS DOUBLE), 0) AS running_share
FROM ranked
"""


def daily_customer_summaries(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Per order day a small summary (HyperLogLog sketch) of the customers who ordered.

    Summaries of any days can be merged, so new days are added without reading earlier
    orders again. Up to some thousand customers are told apart almost exactly, more with a
    standard error of about ``1 / sqrt(2 ** precision)``.
    """
    days = orders.select(order_day("order_date").alias("order_day"), "order_customer_id")
    days = days.where("order_day IS NOT NULL AND order_customer_id IS NOT NULL")
    return days.groupBy("order_day").agg(F.hll_sketch_agg("order_customer_id", precision).alias("customers"))


def distinct_customers(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row: how many different customers ordered from ``first_day`` to ``last_day``."""
    chosen = summaries.where(F.col("order_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def active_customers_rolling(summaries: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Per day and number of days: how many different customers ordered in the days up to it.

    Every day from the first to the last summary has a row. The days are cut into months,
    each of which gets the summaries it needs and is worked off by a task of its own.
    """
    span = summaries.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("order_day"), F.col("last"))
    days = days.join(summaries.groupBy("order_day").agg(F.hll_union_agg("customers").alias("customers")), "order_day", "left")
    days = days.withColumn("window_days", F.explode(F.array(*map(F.lit, windows)))).withColumn(
        "month", F.expr("explode(sequence(trunc(order_day, 'month'), least(last, date_add(order_day, window_days - 1)), INTERVAL 1 MONTH))")
    )
    rolling = None
    for size in windows:
        frame = Window.partitionBy("month").orderBy(F.unix_date("order_day")).rangeBetween(1 - size, 0)
        part = days.where(F.col("window_days") == size).withColumn("merged", F.hll_union_agg("customers").over(frame))
        rolling = part if rolling is None else rolling.union(part)
    return rolling.where("month = trunc(order_day, 'month')").select(
        "order_day", "window_days", F.hll_sketch_estimate("merged").alias("customers")
    )
