"""Retention, customer scores, baskets, recommendations, visits and the export merge."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.jobs import insights, landing
from ledgerline.plans import activity, baskets, customers, loyalty
from ledgerline.tables import EXPORT_SCHEMAS, TABLE_FILES, read_table, read_tables
from tests.conftest import assert_matches_sql
from tests.test_plans import plan_text

ORDERS = "order_id long, order_date string, order_customer_id long, order_status string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_retention(spark, data_dir):
    orders = [(1, "2022-01-31", 1, "a"), (2, "2022-02-01", 1, "a"), (3, "2022-01-05", 2, "a"), (4, "2023-01-05", 2, "a"),
              (5, "2023-01-06", 2, "a"), (6, "junk", 3, "a"), (7, "2022-01-01", None, "a")]
    january = dt.date(2022, 1, 1)
    got = rows(loyalty.customer_retention_cohorts(spark.createDataFrame(orders, ORDERS)))
    assert got == [(january, 0, 2, 2, 1.0), (january, 1, 1, 2, 0.5), (january, 12, 1, 2, 0.5)]
    assert_matches_sql(
        insights.customer_retention_cohorts(spark, data_dir), data_dir, loyalty.CUSTOMER_RETENTION_COHORTS_SQL
    )


def test_value_segments(spark, data_dir):
    values = [(i, None if i == 9 else 10 - i, 1, Decimal(max(i, 5))) for i in range(10)]
    df = spark.createDataFrame(values, "customer_id long, recency_days int, order_count long, total_spend decimal(28,2)")
    got = rows(loyalty.customer_value_segments(df))
    assert [r[4] for r in got] == [1, 1, 2, 2, 3, 3, 4, 4, 5, None]
    assert {r[5] for r in got} == {1}
    assert [r[6] for r in got] == [1, 1, 1, 1, 1, 1, 4, 4, 5, 5]
    assert loyalty.customer_value_segments(df.where("false")).count() == 0
    assert_matches_sql(insights.customer_value_segments(spark, data_dir), data_dir, loyalty.CUSTOMER_VALUE_SEGMENTS_SQL)


def test_bought_together(spark, data_dir):
    items = [(1, 7), (1, 8), (1, 8), (2, 7), (2, 8), (2, 9), (3, 9), (4, None), (None, 7)]
    df = spark.createDataFrame(items, "order_item_order_id long, order_item_product_id long")
    assert rows(baskets.products_bought_together(df)) == [(7, 8, 2, 1.5), (7, 9, 1, 0.75), (8, 9, 1, 0.75)]
    assert_matches_sql(insights.products_bought_together(spark, data_dir), data_dir, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_recommendations_find_removed_purchases(spark, data_dir):
    items, orders, products = read_tables(spark, data_dir, "order_items", "order_headers", "products")
    pairs = customers.customer_product_pairs(items, orders).where("customer_id IS NOT NULL")
    bought = defaultdict(set)
    catalogue = {r.product_id for r in products.collect()}
    for customer, product in pairs.collect():
        if product in catalogue:
            bought[customer].add(product)
    removed = {c: sorted(p, key=lambda x: hash((c, x)))[0] for c, p in bought.items() if len(p) > 1}
    left = [(c, p) for c, ps in bought.items() for p in ps if removed.get(c) != p]
    found = defaultdict(list)
    recommended = baskets.product_recommendations(spark.createDataFrame(left, pairs.schema), products)
    for r in recommended.orderBy("customer_id", "rank").collect():
        found[r.customer_id].append((r["rank"], r.product_id, r.score))
    assert found.keys() == bought.keys()
    chance = 0.0
    for customer, rows_ in found.items():
        ranks, ids, scores = zip(*rows_)
        open_ = catalogue - (bought[customer] - {removed.get(customer)})
        assert list(ranks) == list(range(1, min(10, len(open_)) + 1))
        assert len(set(ids)) == len(ids) and set(ids) <= open_
        assert list(scores) == sorted(scores, reverse=True)
        if customer in removed:
            chance += min(1, 10 / len(open_))
    if len(removed) > 500:
        hits = sum(removed[c] in {p for _, p, _ in found[c]} for c in removed)
        assert hits >= 5 * chance


def test_recommendations_spread_with_the_purchases(spark, monkeypatch):
    """The groups that customers are dealt into grow in number, not in size, and don't change the result."""
    pairs = sorted({(c, c * p % 17) for c in range(1, 40) for p in range(1, 6)})
    bought = spark.createDataFrame(pairs, "customer_id long, product_id long")
    products = spark.range(17).withColumnRenamed("id", "product_id")
    plain = baskets.product_recommendations(bought, products)
    monkeypatch.setattr(baskets, "TASK_PURCHASES", 10)
    spread = baskets.product_recommendations(bought, products)
    plan = plan_text(spread)
    assert f", {1 + len(pairs) // 10}), REPARTITION_BY_NUM" in plan
    assert not re.search(r"hashpartitioning\(customer_id#\d+L, product_id#", plan)  # votes are not dealt anew
    ids = ["customer_id", "rank", "product_id"]
    assert rows(plain.select(*ids)) == rows(spread.select(*ids))


def test_log_event():
    event = activity.log_event({"value": "2022-01-01 10:00:00\tINFO  cart user=u7 a=b=c =x"})
    fields = [{"name": "user", "value": "u7"}, {"name": "a", "value": "b=c"}]
    assert event == (dt.datetime(2022, 1, 1, 10), "INFO", fields, ["cart", "=x"])
    assert activity.log_event({"value": "2022-02-30 10:00:00"}) == (None, None, [], [])
    assert activity.log_event({"value": None}) == (None, None, [], [])


def test_visits_match_a_plain_loop(spark, data_dir):
    lines = defaultdict(list)
    events = insights.user_log_events(spark, data_dir)
    assert events.count() == read_table(spark, data_dir, "log_lines").count()
    for event in events.where("event_time IS NOT NULL").collect():
        users = [f.value for f in event.fields if f.name == "user"]
        if users and users[0]:
            lines[users[0]].append((event.event_time, [f.value for f in event.fields if f.name == "order" and f.value]))
    expected = []
    for user, seen in lines.items():
        seen.sort(key=lambda line: line[0])
        visits = []
        for time, named in seen:
            if not visits or time - visits[-1][1] > dt.timedelta(minutes=30):
                visits.append([time, time, 0, set()])
            visits[-1][1] = time
            visits[-1][2] += 1
            visits[-1][3].update(named)
        expected += [(user, start, end, n, len(named)) for start, end, n, named in visits]
    assert rows(insights.user_log_sessions(spark, data_dir)) == sorted(expected)


def test_visits_join_across_stretches(spark):
    times = ["09:50:00", "10:20:00", "10:29:59", "10:59:59", "11:30:00"]
    df = spark.createDataFrame([("u", f"2022-03-27 {t}", ["o"]) for t in times], "user_name string, t string, orders array<string>")
    df = df.select("user_name", F.col("t").cast("timestamp_ntz").alias("event_time"), "orders")
    at = lambda text: dt.datetime.fromisoformat(f"2022-03-27 {text}")
    assert rows(activity.user_log_sessions(df)) == [
        ("u", at("09:50:00"), at("10:59:59"), 4, 1), ("u", at("11:30:00"), at("11:30:00"), 1, 1)
    ]


def test_visits_around_the_year_1970(spark):
    times = ["1969-12-31 23:31:00", "1970-01-01 00:29:00"]
    df = spark.createDataFrame([("u", t, []) for t in times], "user_name string, t string, orders array<string>")
    df = df.select("user_name", F.col("t").cast("timestamp_ntz").alias("event_time"), "orders")
    assert [r.lines for r in activity.user_log_sessions(df).collect()] == [1, 1]


def test_export_merge(spark, tmp_path):
    for folder, schema in EXPORT_SCHEMAS.items():
        rows_ = [(1, "Old"), (2, "Same"), (3, None), (5, "Kept"), (5, "Kept")] if folder == "departments" else []
        spark.createDataFrame(rows_, schema).write.parquet(f"{tmp_path}/in/{TABLE_FILES[folder]}.parquet")
    lines = ["1|New", "1|New", "2|Same", "3|", "4|Added", "5|A", "5|B", "x|Bad", " "]
    df = spark.createDataFrame([("departments", "part-0", v) for v in lines], "folder string, file_name string, value string")
    df.write.parquet(f"{tmp_path}/in/landing_lines.parquet")
    got = rows(landing.export_merge(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    assert got == [("departments", 1, "updated"), ("departments", 4, "inserted"), ("departments", 5, "conflict")]
    merged = read_table(spark, f"{tmp_path}/out", "departments").fillna("", "department_name")
    assert rows(merged) == [(1, "New"), (2, "Same"), (3, ""), (4, "Added"), (5, "Kept"), (5, "Kept")]
    df.write.parquet(f"{tmp_path}/out/landing_lines.parquet")
    assert rows(landing.export_merge(spark, f"{tmp_path}/out", f"{tmp_path}/again")) == [("departments", 5, "conflict")]
