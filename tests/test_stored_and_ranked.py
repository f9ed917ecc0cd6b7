"""As-of joins, stored layouts, interval peaks, exact ranks, subtotals, summaries and table functions."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerline.jobs import departments, insights, stored
from ledgerline.operators.asof import last_before
from ledgerline.operators.ranks import totals_from_top
from ledgerline.plans import activity, attribution, customers, documents, loyalty, parcels, sales
from ledgerline.sinks.tables import store_by_key, store_by_part
from ledgerline.tables import ORDER_ITEMS, read_table, read_tables
from tests.conftest import assert_matches_sql, rows_of
from tests.test_plans import plan_text


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_last_before_matches_a_plain_loop(spark):
    chance = random.Random(5)
    start = dt.datetime(2024, 3, 31)
    time = lambda: chance.choice([None, *[start + dt.timedelta(minutes=20 * chance.randrange(400))] * 9])
    # User 1 has half of all rows.
    make = lambda n: [(chance.choice([1, 1, 1, 2, 3, None]), time(), chance.choice("abc")) for _ in range(n)]
    seekers, sought = make(300), make(300)
    left = spark.createDataFrame([(u, t, i) for i, (u, t, _) in enumerate(seekers)], "user long, t timestamp_ntz, id int")
    right = spark.createDataFrame(sought, "user long, t timestamp_ntz, kind string")
    found = last_before(left, right, "user", "t", ["kind"])
    assert found.columns == ["user", "t", "id", "last_time", "kind"]
    expected = []
    for i, (user, t, _) in enumerate(seekers):
        before = [(s, kind) for u, s, kind in sought if None not in (user, t, u, s) and u == user and s < t]
        expected.append((user, t, i, *max(before, default=(None, None))))
    assert rows(found) == sorted(expected, key=str)
    assert last_before(left.where("false"), right, "user", "t", ["kind"]).count() == 0
    # No task gets all rows of a user: rows are dealt by user and hour.
    assert "hashpartitioning(_key" in plan_text(found, "simple") and ", _hour" in plan_text(found, "simple")


def test_purchase_attribution(spark, data_dir):
    report = insights.purchase_attribution(spark, data_dir)
    assert_matches_sql(report, data_dir, attribution.PURCHASE_ATTRIBUTION_SQL)


def below_top_exchange(plan):
    """The part of a plan under its final sort and sum."""
    return plan.split("Join", 1)[1]


def test_tables_stored_by_order_join_without_an_exchange(spark, data_dir, tmp_path):
    items, orders = read_tables(spark, data_dir, "order_items", "order_headers")
    by_order = (
        store_by_key(items, "order_item_order_id", f"{tmp_path}/items", 8), store_by_key(orders, "order_id", f"{tmp_path}/orders", 8)
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = customers.customer_spend(*by_order)
        assert "Exchange" not in below_top_exchange(plan_text(report, "simple"))
        assert "Exchange" in below_top_exchange(plan_text(customers.customer_spend(items, orders), "simple"))
        assert "Exchange" not in plan_text(stored.order_documents(spark, data_dir, f"{tmp_path}/documents"), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert_matches_sql(report, data_dir, customers.CUSTOMER_SPEND_SQL, ordered=True)


def test_order_documents_match_a_plain_loop(spark, data_dir):
    orders, items, people, products = (
        [r.asDict() for r in df.collect()] for df in read_tables(spark, data_dir, "order_headers", "order_items", "customers", "products")
    )
    names = {p["product_id"]: p["product_name"] for p in products}
    known = {c["customer_id"]: (c["customer_fname"], c["customer_lname"], c["customer_email"]) for c in people}
    lists = defaultdict(set)
    for i in items:
        key = i["order_item_product_id"]
        lists[i["order_item_order_id"]].add(
            (i["order_item_id"], key, names.get(key), i["order_item_quantity"], i["order_item_subtotal"], i["order_item_product_price"])
        )
    nulls_first = lambda item: [(x is not None, x) if x is not None else (False,) for x in (item[:2] + item[3:])]
    got = {r.order_id: r for r in stored.order_documents(spark, data_dir).collect()}
    assert len(got) == len(orders)
    for order in orders:
        r = got[order["order_id"]]
        customer = order["order_customer_id"]
        assert r.status == order["order_status"] and tuple(r.customer) == (customer, *known.get(customer, (None,) * 3))
        listed = sorted(lists[order["order_id"]], key=nulls_first)
        assert [tuple(i) for i in r["items"]] == listed
        assert r.total == sum((i[4] for i in listed if i[4] is not None), Decimal("0.00"))


def test_peak_visits_match_a_count_per_second(spark):
    chance = random.Random(8)
    start = dt.datetime(2022, 3, 27)
    visits = [(f"u{i}", start + dt.timedelta(seconds=chance.randrange(20_000))) for i in range(60)]
    visits = [(u, t, t + dt.timedelta(seconds=chance.choice([0, 5, 900, 8000]))) for u, t in visits]
    visits.append(("late", dt.datetime(1969, 12, 31, 23, 15), dt.datetime(1969, 12, 31, 23, 30)))
    df = spark.createDataFrame(visits, "user_name string, session_start timestamp_ntz, session_end timestamp_ntz")
    at_once, names = defaultdict(int), defaultdict(set)
    for user, first, last in visits:
        t = first
        while t <= last + dt.timedelta(minutes=30):
            at_once[t] += 1
            names[t.replace(minute=0, second=0)].add(user)
            t += dt.timedelta(seconds=1)
    expected = []
    for hour, users in names.items():
        seconds = [hour + dt.timedelta(seconds=s) for s in range(3600)]
        peak = max(seconds, key=lambda t: at_once.get(t, 0))
        expected.append((hour, len(users), at_once[peak], peak))
    assert rows(activity.peak_visits_hourly(df)) == sorted(expected, key=str)
    assert activity.peak_visits_hourly(df.where("false")).count() == 0


def test_peak_visits_of_the_log(spark, data_dir):
    for r in insights.peak_visits_hourly(spark, data_dir).collect():
        assert 1 <= r.peak_visits <= r.visits and r.hour <= r.peak_time < r.hour + dt.timedelta(hours=1)


def test_totals_from_top_with_ties(spark):
    df = spark.createDataFrame([(i, Decimal(v) if v is not None else None) for i, v in enumerate([5, 5, 5, 9, 1, -1, None])], "id int, v decimal(18,2)")
    got = sorted((int(r.v), r.above, int(r.running), int(r.total)) for r in totals_from_top(df, "v", parts=3).collect())
    assert got == [(-1, 5, 24, 24), (1, 4, 25, 24), (5, 1, 24, 24), (9, 0, 9, 24)]
    assert totals_from_top(df.where("false"), "v").count() == 0


def test_revenue_ranking(spark, data_dir):
    ranking = insights.customer_revenue_ranking(spark, data_dir)
    assert "SinglePartition" not in plan_text(ranking, "simple")
    assert_matches_sql(ranking, data_dir, loyalty.CUSTOMER_REVENUE_RANKING_SQL)


def test_revenue_subtotals(spark, data_dir):
    report = departments.revenue_subtotals(spark, data_dir)
    assert_matches_sql(report, data_dir, sales.REVENUE_SUBTOTALS_SQL)
    tables = read_tables(spark, data_dir, "order_items", "order_headers", "products", "categories", "departments")
    assert sales.revenue_subtotals(tables[0].where("false"), *tables[1:]).count() == 0


def test_active_customers_stay_close_to_the_exact_number(spark, data_dir):
    days = defaultdict(set)
    orders = read_table(spark, data_dir, "order_headers")
    for r in documents.orders_with_customer(orders, read_table(spark, data_dir, "customers")).select("order_day", "customer.id").collect():
        if r.order_day and r.id is not None:
            days[r.order_day].add(r.id)
    got = {(r.order_day, r.window_days): r.customers for r in insights.active_customers_rolling(spark, data_dir).collect()}
    first, last = min(days), max(days)
    assert len(got) == 3 * ((last - first).days + 1)
    for (day, size), found in got.items():
        exact = len(set().union(*(days.get(day - dt.timedelta(days=d), ()) for d in range(size))))
        assert abs(found - exact) <= max(1, 0.05 * exact)


def test_summaries_of_new_days_are_added(spark):
    schema = "order_id long, order_date string, order_customer_id long, order_status string"
    old = loyalty.daily_customer_summaries(spark.createDataFrame([(1, "2022-01-30", 7, "a"), (2, "2022-01-31", 7, "a")], schema))
    new = loyalty.daily_customer_summaries(spark.createDataFrame([(3, "2022-02-02", 8, "a"), (4, "2022-01-31", 9, "a")], schema))
    both = old.union(new)
    assert [loyalty.distinct_customers(both, "2022-01-30", d).first()[0] for d in ("2022-01-30", "2022-01-31", "2022-03-01")] == [1, 2, 3]
    assert loyalty.distinct_customers(both, "2023-01-01", "2023-02-01").first()[0] == 0
    assert rows(loyalty.active_customers_rolling(both, windows=(2,))) == [
        (dt.date(2022, 1, 30), 2, 1), (dt.date(2022, 1, 31), 2, 2), (dt.date(2022, 2, 1), 2, 2), (dt.date(2022, 2, 2), 2, 1)
    ]
    assert loyalty.active_customers_rolling(both.where("false")).count() == 0


def files_by_month(path):
    return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("month=")}


def test_reload_replaces_one_month_only(spark, tmp_path):
    schema = "order_id long, order_date string, order_customer_id long, order_status string"
    orders = spark.createDataFrame([(1, "2022-03-05", 1, "OLD"), (2, "2022-04-01 00:00:00", 1, "KEPT"), (3, "junk", 1, "KEPT")], schema)
    path = f"{tmp_path}/orders"
    store_by_part(stored._with_month(orders), "month", path)
    before = files_by_month(path)
    export = ["9|2022-03-31|1|NEW", "9|2022-03-31|1|NEW", "8|2022-05-01|1|OTHER", "x|2022-03-31|1|BAD", "1|2022-03-01"]
    lines = spark.createDataFrame([("orders", "part-0", v) for v in export], "folder string, file_name string, value string")
    for month, status in (("2022-02-01", "OLD"), ("2022-03-01", "NEW"), ("2022-03-01", "NEW")):
        stored.reload_month(lines, month, path)
        table = spark.read.parquet(path)
        assert rows(table.select("order_id", "order_status")) == sorted([(2, "KEPT"), (3, "KEPT"), (9 if status == "NEW" else 1, status)])
    after = files_by_month(path)
    assert after.pop("month=2022-03-01") != before.pop("month=2022-03-01") and after == before
    march = plan_text(spark.read.parquet(path).where("month = DATE'2022-03-01'"))
    assert "PartitionFilters: [isnotnull(month" in march


def test_month_reload_of_the_tables(spark, data_dir):
    stored_rows = stored.orders_month_reload(spark, data_dir)
    assert stored_rows.columns == ["month", "order_id", "order_date", "order_customer_id", "order_status"]
    others = read_table(spark, data_dir, "order_headers")
    others = stored._with_month(others).where("month IS NULL OR month <> DATE'2022-03-01'")
    kept = stored_rows.where("month IS NULL OR month <> DATE'2022-03-01'")
    assert sorted(map(str, rows_of(kept))) == sorted(map(str, rows_of(others)))


def plain_parcels(items, limit):
    orders = defaultdict(set)
    for i in items:
        if i.order_item_quantity and i.order_item_quantity >= 1:
            orders[i.order_item_order_id].add(
                (i.order_item_id, i.order_item_product_id, i.order_item_subtotal, i.order_item_product_price, i.order_item_quantity)
            )
    out = []
    for order, listed in orders.items():
        packed = []
        for _, _, subtotal, _, quantity in sorted(listed, key=lambda r: [(x is not None, x or 0) for x in r]):
            if not packed or packed[-1][1] + quantity > limit:
                packed.append([0, 0, Decimal("0.00")])
            packed[-1] = [packed[-1][0] + 1, packed[-1][1] + quantity, packed[-1][2] + (subtotal or 0)]
        out += [(order, n, *p) for n, p in enumerate(packed, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [3, 6])
def test_order_parcels_match_a_plain_loop(spark, data_dir, limit):
    items = read_table(spark, data_dir, "order_items")
    assert rows(stored.order_parcels(spark, data_dir, limit)) == plain_parcels(items.collect(), limit)


def test_parcel_columns_follow_from_the_arguments(spark):
    items = spark.createDataFrame([(1, 2, 3, 9, None, None), (2, 2, 3, None, Decimal(1), None)], ORDER_ITEMS)
    text_ids = items.withColumn("order_item_order_id", F.lit("A-2"))
    report = parcels.order_parcels(text_ids)
    assert report.schema["order_id"].dataType.simpleString() == "string"
    assert report.schema["parcel_value"].dataType.simpleString() == "decimal(28,2)"
    assert rows(report) == [("A-2", 1, 1, 9, Decimal("0.00"))]


def test_an_order_is_packed_in_one_call():
    order = Row(id=7, sizes=[2, 5, 1], amounts=[Decimal("1.50"), None, Decimal("2.00")])
    packed = list(parcels.PackInOrder().eval(order, "id", "sizes", "amounts", 6))
    assert packed == [(7, 1, 1, 2, Decimal("1.50")), (7, 2, 2, 6, Decimal("2.00"))]
