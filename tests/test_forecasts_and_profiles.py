"""Forecasts against what was really ordered, and column profiles against plain counting."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import order_day
from ledgerline.jobs import insights, views
from ledgerline.operators.profiles import column_profiles
from ledgerline.plans import forecasts
from ledgerline.tables import ORDER_ITEMS, ORDERS, PRODUCTS, read_table, read_tables
from tests.conftest import data_root, duck


def test_forecast_beats_repeating_the_last_weeks(spark, data_dir):
    items, orders, products = read_tables(spark, data_dir, "order_items", "order_headers", "products")
    last = forecasts.order_span(orders)[1]
    cut = last - dt.timedelta(days=28)
    known = orders.where(order_day("order_date") <= F.lit(cut))
    span = forecasts.order_span(known)
    assert span[1] == cut
    found = forecasts.product_demand_forecast(forecasts.weekly_units(items, known, cut), products, span).collect()
    assert len(found) == 4 * products.count() == len({(r.product_id, r.week) for r in found})
    assert {(r.week, r.week_start) for r in found} == {(w, cut + dt.timedelta(days=7 * w - 6)) for w in range(1, 5)}
    sold = {(r.product_id, r.age): r.units for r in forecasts.weekly_units(items, orders, last).where("age < 8").collect()}
    real = {(r.product_id, r.week): sold.get((r.product_id, 4 - r.week), 0) for r in found}
    error = sum((r.units - real[r.product_id, r.week]) ** 2 for r in found)
    repeated = sum((sold.get((p, 8 - w), 0) - n) ** 2 for (p, w), n in real.items())
    assert error <= 0.7 * repeated


def test_forecast_follows_a_new_level_and_handles_short_or_no_history(spark):
    start = dt.date(2024, 1, 1)
    orders = [(i, str(start + dt.timedelta(days=7 * i)), 1, "CLOSED") for i in range(40)]
    items = [(i, i, 5, 2 if i < 20 else 10, None, Decimal(1)) for i in range(40)] + [(90, 999, 6, 3, None, Decimal(1))]
    items, orders = spark.createDataFrame(items, ORDER_ITEMS), spark.createDataFrame(orders, ORDERS)
    products = spark.createDataFrame([(5, None, "ball", None), (6, None, "net", None)], PRODUCTS)

    def forecast(items, orders):
        span = forecasts.order_span(orders)
        rows = forecasts.product_demand_forecast(forecasts.weekly_units(items, orders, span[1]), products, span).collect()
        return {(r.product_id, r.week): (r.week_start, r.units) for r in rows}

    found = forecast(items, orders)
    assert found[5, 1][0] == start + dt.timedelta(days=7 * 39 + 1)
    assert 9 < found[5, 4][1] <= 10 and found[6, 1][1] == 0
    assert forecast(items, orders.where("order_id = 0"))[5, 2][1] == 2
    assert forecast(items.limit(0), orders)[5, 1][1] == 0
    assert set(forecast(items, orders.limit(0)).values()) == {(None, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_returning_customers_have_higher_probabilities(spark, folder):
    orders = read_table(spark, os.path.join(data_root(), folder), "order_headers")
    last = forecasts.order_span(orders)[1]
    cut = last - dt.timedelta(days=90)
    known = orders.where(order_day("order_date") <= F.lit(cut))
    found = forecasts.customer_return_probability(forecasts.customer_habits(known, cut)).collect()
    later = orders.where(order_day("order_date") > F.lit(cut)).select("order_customer_id").distinct()
    returned = {r[0] for r in later.collect()}
    assert len({r.customer_id for r in found}) == len(found) == known.select("order_customer_id").distinct().count() - 1
    places: dict[float, list[bool]] = {}
    for r in found:
        places.setdefault(r.probability, []).append(r.customer_id in returned)
    wins = below = 0.0
    for _, came in sorted(places.items()):
        stayed_away = came.count(False)
        wins += came.count(True) * (below + stayed_away / 2)
        below += stayed_away
    came = sum(r.customer_id in returned for r in found)
    assert wins >= 0.75 * came * below
    assert abs(sum(r.probability for r in found) - came) <= 0.05 * len(found)


def test_probabilities_from_short_histories(spark):
    rows = [(1, "2024-01-01", 7, None), (2, "2024-01-09", 7, None), (3, "2024-01-09", 8, None), (4, "n/a", 9, None)]
    orders = spark.createDataFrame([*rows, (5, "2024-01-02", None, None)], ORDERS)

    def chances(orders):
        habits = forecasts.customer_habits(orders, forecasts.order_span(orders)[1])
        return {r.customer_id: r.probability for r in forecasts.customer_return_probability(habits).collect()}

    found = chances(orders)
    assert found.keys() == {7, 8} and 0 < found[8] < found[7] < 1
    assert chances(orders.limit(0)) == {}
    everybody = spark.createDataFrame([(i, day, i % 3, None) for i in range(9) for day in ("2023-01-01", "2024-01-01")], ORDERS)
    assert all(0 <= p <= 1 for p in chances(everybody).values())


def test_profiles_match_plain_counting(spark):
    chance = random.Random(3)
    texts = ["", " a", "a", "A", "\u00e9", "e\u0301", "\uffee", "\U0001f3c0", "10", "9", None]
    schema = "n int, n2 long, `dotted.name` string, Text string, text2 string, d date, x double, tags array<int>, m map<string,int>, never int"
    day = dt.date(2024, 2, 28)
    rows = [
        (chance.choice([-5, 9, 10, 100, None]), i, chance.choice(texts), chance.choice(texts), "same",
         day + dt.timedelta(days=chance.randrange(4)), chance.choice([0.5, -2.0, None]), [chance.randrange(3)], {"k": 1}, None)
        for i in range(200)
    ]
    found = column_profiles(spark.createDataFrame(rows, schema)).collect()
    names = [name.strip("`").split("`")[0].split(" ")[0] for name in schema.split(", ")]
    assert sorted(r.column_name for r in found) == sorted(names)
    by_name = {r.column_name: r for r in found}
    for i, name in enumerate(names[:6]):
        values = [row[i] for row in rows if row[i] is not None]
        order = (lambda v: v.encode()) if isinstance(values[0], str) else (lambda v: v)
        counts = Counter(values)
        top = min(counts, key=lambda v: (-counts[v], order(v)))
        expected = (200, 200 - len(values), len(counts), *map(str, (min(values, key=order), max(values, key=order), top)), counts[top])
        assert tuple(by_name[name])[1:] == expected
    assert tuple(by_name["never"])[1:] == (200, 200, 0, None, None, None, 0)
    assert (by_name["m"].distinct_values, by_name["tags"].min_value, by_name["x"].min_value) == (1, "[0]", "-2.0")
    empty = column_profiles(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 10 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None, None, 0)}


def test_shop_table_profiles_match_sql(spark, data_dir):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in views.table_profiles(spark, data_dir).collect()}
    con = duck(data_dir)
    expected = {}
    for table in views.SHOP_TABLES:
        for column in [row[0] for row in con.execute(f"DESCRIBE {table}").fetchall()]:
            expected[table, column] = con.execute(f"""
                WITH counts AS (SELECT {column} AS v, COUNT(*) AS n FROM {table} GROUP BY 1),
                top AS (SELECT v, n FROM counts WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1)
                SELECT CAST(SUM(n) AS BIGINT), CAST(COALESCE(SUM(n) FILTER (v IS NULL), 0) AS BIGINT), COUNT(v),
                       CAST(MIN(v) AS VARCHAR), CAST(MAX(v) AS VARCHAR), (SELECT CAST(v AS VARCHAR) FROM top), (SELECT n FROM top)
                FROM counts""").fetchone()
    assert found == expected


def test_forecast_jobs(spark, small_dir):
    assert insights.product_demand_forecast(spark, small_dir).columns == ["product_id", "week", "week_start", "units"]
    assert insights.customer_return_probability(spark, small_dir).columns == ["customer_id", "probability"]
