"""Small hand-checked shop: every broken link and edge case in a few rows.

It has an unknown customer (9), order (77), product (999) and department (99);
an order with no items (4); a customer with no orders (3); an unsold category
(6); an empty department (11); a lower-case status; and a rounding tie (20.25).
The tables are parsed from pipe-delimited text, as the export writes them.
"""

from datetime import date
from decimal import Decimal

import pytest

from ledgerline.plans import customers, departments, exports, orders
from ledgerline.sources.delimited import parse_delimited
from ledgerline.tables import CATEGORIES, CUSTOMERS, DEPARTMENTS, ORDER_ITEMS, ORDERS, PRODUCTS

TEXT = {
    "departments": ["2|Fitness", "3|Footwear", "10|Outdoors", "11|Empty"],
    "categories": ["1|2|Soccer", "2|2|Yoga", "3|3|Running", "4|10|Camping", "5|99|Orphaned", "6|2|Unsold"],
    "products": ["101|1", "102|1", "103|2", "104|3", "105|4", "106|5"],
    "customers": ["1|Ann", "2|Bo", "3|Cy"],
    "orders": [
        "1|2014-02-22 00:00:00|1|COMPLETE",
        "2|2014-02-23 00:00:00.0|1|PENDING",
        "3|2014-02-24 00:00:00|2|COMPLETE",
        "4|2014-02-25 00:00:00|2|CLOSED",
        "10|2014-02-26 00:00:00|9|complete",
    ],
    "order_items": [
        "1|1|101|1|100.00|100.00",
        "2|1|103|2|50.50|25.25",
        "3|2|101|1|100.00|100.00",
        "4|2|104|1|20.25|20.25",
        "5|2|102|1|10.00|10.00",
        "6|3|105|3|30.00|10.00",
        "7|3|106|1|5.00|5.00",
        "8|10|999|1|7.00|7.00",
        "9|77|101|1|1.00|1.00",
    ],
}
SCHEMAS = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}


@pytest.fixture(scope="module")
def shop(spark):
    tables = {}
    for name, lines in TEXT.items():
        df = spark.createDataFrame([(v,) for v in lines], "value string")
        tables[name] = parse_delimited(df, SCHEMAS[name])
    return tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_counts(shop):
    got = sorted(rows(customers.customer_order_counts(shop["orders"])))
    assert got == [(1, 2), (2, 2), (9, 1)]


def test_spend_keeps_orphan_items(shop):
    got = rows(customers.customer_spend(shop["order_items"], shop["orders"]))
    assert got == [(None, Decimal("1.00")), (1, Decimal("280.75")), (2, Decimal("35.00")), (9, Decimal("7.00"))]


def test_distinct_products(shop):
    got = sorted(rows(customers.customer_distinct_products(shop["order_items"], shop["orders"])), key=str)
    assert got == sorted([(None, 1), (1, 4), (2, 2), (9, 1)], key=str)


def test_profile(shop):
    got = sorted(rows(customers.customer_profile(shop["orders"], shop["order_items"], shop["products"])))
    assert got == [
        (1, 2, Decimal("280.75"), 4, 3),
        (2, 2, Decimal("35.00"), 2, 2),
        (9, 1, Decimal("7.00"), 1, 0),
    ]


def test_listing(shop):
    got = rows(customers.order_customer_listing(shop["orders"], shop["customers"]))
    assert got == [(10, 9, "no data"), (4, 2, "Bo"), (3, 2, "Bo"), (2, 1, "Ann"), (1, 1, "Ann")]


def test_catalogue_counts(shop):
    assert rows(departments.department_category_counts(shop["categories"])) == [(2, 3), (3, 1), (10, 1), (99, 1)]


def test_department_revenue_rounds_half_up(shop):
    got = rows(
        departments.department_revenue(
            shop["order_items"], shop["products"], shop["categories"], shop["departments"]
        )
    )
    assert got == [(None, Decimal("12.0")), (2, Decimal("261.5")), (3, Decimal("20.3")), (10, Decimal("30.0"))]


def test_department_summary(shop):
    got = rows(
        departments.department_summary(
            shop["departments"], shop["categories"], shop["products"], shop["order_items"]
        )
    )
    assert got == [
        (2, 3, 2, Decimal("261.5")),
        (3, 1, 1, Decimal("20.3")),
        (10, 1, 1, Decimal("30.0")),
        (11, 0, 0, Decimal("0.0")),
    ]


def test_completed_orders_match_exactly(spark):
    lines = spark.createDataFrame([(v,) for v in TEXT["orders"]], "value string")
    landing = lines.selectExpr("'orders' AS folder", "'part-00000' AS file_name", "value")
    assert sorted(r._1 for r in exports.completed_orders(landing).collect()) == ["1", "3"]


def test_customers_without_orders(shop):
    got = rows(customers.customers_without_orders(shop["customers"], shop["orders"]))
    assert got == [(3, "Cy", None)]


def test_product_sales(shop):
    assert sorted(rows(departments.product_sales(shop["order_items"]))) == [
        (101, 3, 3, 3, Decimal("201.00")),
        (102, 1, 1, 1, Decimal("10.00")),
        (103, 1, 1, 2, Decimal("50.50")),
        (104, 1, 1, 1, Decimal("20.25")),
        (105, 1, 1, 3, Decimal("30.00")),
        (106, 1, 1, 1, Decimal("5.00")),
        (999, 1, 1, 1, Decimal("7.00")),
    ]


def test_category_revenue_gathers_broken_links(shop):
    got = rows(departments.category_revenue(shop["order_items"], shop["products"], shop["categories"]))
    assert sorted(got, key=str) == [
        (1, 4, 4, Decimal("211.00")),
        (2, 1, 2, Decimal("50.50")),
        (3, 1, 1, Decimal("20.25")),
        (4, 1, 3, Decimal("30.00")),
        (5, 1, 1, Decimal("5.00")),
        (None, 1, 1, Decimal("7.00")),
    ]


def test_monthly_department_revenue(shop):
    catalogue = (shop["products"], shop["categories"], shop["departments"])
    got = rows(departments.monthly_department_revenue(shop["order_items"], shop["orders"], *catalogue))
    february = date(2014, 2, 1)
    assert sorted(got, key=str) == sorted(
        [
            (february, 2, Decimal("260.50")),
            (february, 3, Decimal("20.25")),
            (february, 10, Decimal("30.00")),
            (february, None, Decimal("12.00")),
            (None, 2, Decimal("1.00")),
        ],
        key=str,
    )


def test_order_totals(shop):
    assert sorted(rows(orders.order_totals(shop["order_items"]))) == [
        (1, 2, 3, Decimal("150.50")),
        (2, 3, 3, Decimal("130.25")),
        (3, 2, 4, Decimal("35.00")),
        (10, 1, 1, Decimal("7.00")),
        (77, 1, 1, Decimal("1.00")),
    ]


def test_daily_order_revenue(shop):
    assert sorted(rows(orders.daily_order_revenue(shop["orders"], shop["order_items"]))) == [
        (date(2014, 2, 22), 1, 2, Decimal("150.50")),
        (date(2014, 2, 23), 1, 3, Decimal("130.25")),
        (date(2014, 2, 24), 1, 2, Decimal("35.00")),
        (date(2014, 2, 25), 1, 0, Decimal("0.00")),
        (date(2014, 2, 26), 1, 1, Decimal("7.00")),
    ]


def test_orders_and_items_without_each_other(shop):
    assert rows(orders.orders_without_items(shop["orders"], shop["order_items"])) == [(4, 2, "CLOSED")]
    orphans = orders.orphan_order_items(shop["order_items"], shop["orders"])
    assert [(r.order_item_id, r.order_item_order_id) for r in orphans.collect()] == [(9, 77)]


def test_customer_order_date_range(shop):
    assert sorted(rows(customers.customer_order_date_range(shop["orders"]))) == [
        (1, date(2014, 2, 22), date(2014, 2, 23), 2),
        (2, date(2014, 2, 24), date(2014, 2, 25), 2),
        (9, date(2014, 2, 26), date(2014, 2, 26), 1),
    ]


def test_denormalized_items_keep_broken_links(shop):
    names = ("order_items", "orders", "products", "categories", "departments")
    got = {r[0]: tuple(r) for r in orders.denormalize_items(*(shop[n] for n in names)).collect()}
    assert len(got) == 9
    assert got[2] == (2, 1, 1, "COMPLETE", 103, 2, 2, "Fitness", 2, Decimal("50.50"))
    assert got[7] == (7, 3, 2, "COMPLETE", 106, 5, None, None, 1, Decimal("5.00"))
    assert got[8] == (8, 10, 9, "complete", 999, None, None, None, 1, Decimal("7.00"))
    assert got[9] == (9, 77, None, None, 101, 1, 2, "Fitness", 1, Decimal("1.00"))


def test_customer_state_revenue(spark, shop):
    states = spark.createDataFrame([(1, "TX"), (2, None), (3, "CA")], "customer_id long, customer_state string")
    got = rows(customers.customer_state_revenue(shop["order_items"], shop["orders"], states))
    assert sorted(got, key=str) == [("TX", 2, 5, Decimal("280.75")), (None, 3, 3, Decimal("42.00"))]
