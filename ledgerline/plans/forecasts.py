"""What comes next: units per product in the coming weeks, and customers who will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day


def order_span(orders: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and latest order day, both ``None`` without any."""
    day = order_day("order_date")
    return tuple(orders.agg(F.min(day), F.max(day)).first())


def weekly_units(items: DataFrame, orders: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Units ordered per product and week; ``age`` counts the weeks back from ``last_day``.

    The catalogue and the calendar bound the number of rows. Items whose order is
    unknown or has no valid day take no part.
    """
    dated = orders.select("order_id", F.datediff(F.lit(last_day).cast("date"), order_day("order_date")).alias("days_ago"))
    sold = items.join(dated.where("days_ago >= 0"), F.col("order_item_order_id") == F.col("order_id"))
    return sold.groupBy(F.col("order_item_product_id").alias("product_id"), F.expr("days_ago DIV 7").alias("age")).agg(
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units")
    )


def _level(half_life: float, history: int, first_age: Column) -> Column:
    """Mean weekly units from ``first_age`` back, where a week counts half as much as one ``half_life`` later."""
    keep = 0.5 ** (1 / half_life)
    age = F.col("age") - first_age
    weight = F.when(age >= 0, F.pow(F.lit(keep), age)).otherwise(0.0)
    return F.sum(weight * F.col("units")) * (1 - keep) / (1 - F.pow(F.lit(keep), F.lit(history) - first_age))


def best_half_life(units: DataFrame, history: int, weeks: int, half_lives: tuple[float, ...], trials: int) -> float:
    """The half-life that would have forecast best at the end of each of the ``trials`` periods before the last.

    Every period of ``weeks`` weeks is forecast from the weeks before it; squared errors
    are summed over all products. Too short a history has no trial: then the longest one.
    """
    starts = [weeks * i for i in range(1, trials + 1) if weeks * i * 2 <= history]
    if not starts:
        return max(half_lives)
    start = F.col("start")
    tested = (F.col("age") < start) & (F.col("age") >= start - weeks)
    per_product = (
        units.withColumn("start", F.explode(F.array(*map(F.lit, starts))))
        .groupBy("product_id", "start")
        .agg(
            F.sum(F.when(tested, F.col("units")).otherwise(0)).alias("sold"),
            *(_level(h, history, start).alias(f"level_{i}") for i, h in enumerate(half_lives)),
        )
    )
    # The squares of the sold units are the same for every half-life and left out.
    errors = [F.sum(weeks * level**2 - 2 * level * F.col("sold")) for level in (F.col(f"level_{i}") for i in range(len(half_lives)))]
    found = per_product.agg(*errors).first()
    return min(zip(found, half_lives), key=lambda pair: (pair[0] is None, pair[0] or 0))[1]


def product_demand_forecast(
    units: DataFrame,
    products: DataFrame,
    span: tuple[dt.date | None, dt.date | None],
    weeks: int = 4,
    half_lives: tuple[float, ...] = (2, 4, 8, 16, 32, 64, 128),
    trials: int = 6,
) -> DataFrame:
    """Forecast units of every product for each of the ``weeks`` weeks after the latest order day.

    ``units`` are :func:`weekly_units` and ``span`` is :func:`order_span`. The forecast is
    a mean of the past weeks that forgets older ones at the rate which did best on
    the periods before. Products never sold have 0. Without any order day
    ``week_start`` is NULL.
    """
    first, last = span
    history = max(1, ((last - first).days + 1) // 7) if last else 1
    units = units.where(F.col("age") < history)  # the oldest week may be a part of one
    half_life = best_half_life(units, history, weeks, half_lives, trials)
    level = units.groupBy("product_id").agg(_level(half_life, history, F.lit(0)).alias("level"))
    coming = products.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    return coming.join(level, "product_id", "left").select(
        "product_id", "week",
        F.date_add(F.lit(last).cast("date"), F.expr("7 * week - 6")).alias("week_start"),
        F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0)).alias("units"),
    )


# What is known of a customer on some day: orders so far and lately, days since the last and the first one.
HABITS = ("orders", "orders_quarter", "orders_year", "days_since_last", "days_since_first")


def _habits(days_ago: Column, prefix: str) -> list[Column]:
    """Aggregates for :data:`HABITS`; rows with a negative ``days_ago`` are still to come."""
    known = F.when(days_ago >= 0, days_ago)
    values = [F.count(known), F.count_if(known < 90), F.count_if(known < 365), F.min(known), F.max(known)]
    return [F.log1p(value).alias(f"{prefix}{name}") for name, value in zip(HABITS, values)]


def customer_habits(orders: DataFrame, last_day: dt.date | None, days: int = 90) -> DataFrame:
    """Per customer id the logarithms of :data:`HABITS` on ``last_day`` and, as ``past_...``, ``days`` before it.

    ``returned`` is 1 for customers who ordered in between and else 0. All orders of a customer are
    summed up where they are read, so one with very many stays small.
    """
    ago = F.datediff(F.lit(last_day).cast("date"), order_day("order_date"))
    dated = orders.select(F.col("order_customer_id").alias("customer_id"), ago.alias("ago"))
    return dated.where("customer_id IS NOT NULL AND ago IS NOT NULL").groupBy("customer_id").agg(
        *_habits(F.col("ago"), ""), *_habits(F.col("ago") - days, "past_"),
        F.max(F.when(F.col("ago") < days, 1).otherwise(0)).alias("returned"),
    )


def customer_return_probability(habits: DataFrame, days: int = 90) -> DataFrame:
    """How likely each customer of :func:`customer_habits` orders within the next ``days`` days.

    A logistic regression learns from the last ``days`` days who came back, given what was known
    before them, and is applied to what is known now. If the orders don't reach back that far,
    the probability follows from the customer's own number of orders per day.
    """
    past = habits.where("past_orders > 0")
    if past.isEmpty():
        rate = F.expm1("orders") / (F.expm1("days_since_first") + days)
        return habits.select("customer_id", (1 - F.exp(-days * rate)).alias("probability"))
    gather = VectorAssembler(inputCols=[f"past_{name}" for name in HABITS], outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=1e-4).fit(gather.transform(past))
    score = F.lit(float(model.intercept))
    for name, weight in zip(HABITS, model.coefficients):
        score = score + F.lit(float(weight)) * F.col(name)
    return habits.select("customer_id", (1 / (1 + F.exp(-score))).alias("probability"))
