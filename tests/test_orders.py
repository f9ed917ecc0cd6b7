
from ledgerline.jobs import orders as jobs
from ledgerline.plans import orders as plans
from tests.conftest import assert_matches_sql, duck, rows_of, sql_rows


def test_order_status_counts(spark, data_dir):
    assert_matches_sql(jobs.order_status_counts(spark, data_dir), data_dir, plans.ORDER_STATUS_COUNTS_SQL)


def test_daily_order_revenue(spark, data_dir):
    assert_matches_sql(jobs.daily_order_revenue(spark, data_dir), data_dir, plans.DAILY_ORDER_REVENUE_SQL)


def test_order_totals(spark, data_dir):
    assert_matches_sql(jobs.order_totals(spark, data_dir), data_dir, plans.ORDER_TOTALS_SQL)


def test_orders_without_items(spark, data_dir):
    assert_matches_sql(jobs.orders_without_items(spark, data_dir), data_dir, plans.ORDERS_WITHOUT_ITEMS_SQL)


def test_orphan_order_items(spark, data_dir):
    assert_matches_sql(jobs.orphan_order_items(spark, data_dir), data_dir, plans.ORPHAN_ORDER_ITEMS_SQL)


def test_item_subtotal_mismatch(spark, data_dir):
    df = jobs.item_subtotal_mismatch(spark, data_dir)
    assert df.schema["expected_subtotal"].dataType.simpleString() == "decimal(28,2)"
    assert_matches_sql(df, data_dir, plans.ITEM_SUBTOTAL_MISMATCH_SQL)


def test_order_items_deduplicated(spark, data_dir):
    assert_matches_sql(jobs.order_items_deduplicated(spark, data_dir), data_dir, plans.ORDER_ITEMS_DEDUPLICATED_SQL)


def test_order_items_denormalized(spark, data_dir):
    assert_matches_sql(jobs.order_items_denormalized(spark, data_dir), data_dir, plans.ORDER_ITEMS_DENORMALIZED_SQL)


def test_orders_with_dates(spark, data_dir):
    assert_matches_sql(jobs.orders_with_dates(spark, data_dir), data_dir, plans.ORDERS_WITH_DATES_SQL)


def test_date_function_examples(spark):
    from ledgerline.functions.dates import register_date_function

    register_date_function(spark)
    cases = {
        "2014-02-22 00:00:00": "2014-02-22",
        "2014-02-22 00:00:00.0": "2014-02-22",
        "2014-02-22": "2014-02-22",
        "2014-2-3 1:2:3": "2014-02-03",
        " 2014-02-22 00:00:00 ": "2014-02-22",
        "2014-02-30 00:00:00": None,
        "2021-04-31": None,
        "0000-00-00 00:00:00": None,
        "2022/03/04 00:00:00": None,
        "n/a": None,
        "": None,
        "junk": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.day for r in df.selectExpr("d", "my_dt_to_date(d) AS day").collect()}
    assert got == cases


def test_invalid_order_dates(spark, data_dir):
    assert_matches_sql(jobs.invalid_order_dates(spark, data_dir), data_dir, plans.INVALID_ORDER_DATES_SQL)


def test_monthly_order_status_counts(spark, data_dir):
    df = jobs.monthly_order_status_counts(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.MONTHLY_ORDER_STATUS_COUNTS_SQL)


def test_order_value_quantiles_within_rank_error(spark, data_dir):
    got = {r.quantile: r.value for r in jobs.order_value_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    con = duck(data_dir)
    totals = [r[0] for r in con.execute(
        "SELECT SUM(order_item_subtotal) t FROM order_items GROUP BY order_item_order_id "
        "HAVING t IS NOT NULL ORDER BY t").fetchall()]
    n = len(totals)
    for q, v in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == v]
        assert ranks, (q, v)
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_orders_first_rows(spark, data_dir):
    df = jobs.orders_first_rows(spark, data_dir)
    got = rows_of(df)
    assert len(got) == 10 and len(set(got)) == 10
    _, everything = sql_rows(data_dir, "SELECT * FROM order_headers")
    assert set(got) <= set(everything)


def test_item_price_mismatch(spark, data_dir):
    assert_matches_sql(jobs.item_price_mismatch(spark, data_dir), data_dir, plans.ITEM_PRICE_MISMATCH_SQL)


def test_late_orders(spark, data_dir):
    assert_matches_sql(jobs.late_orders(spark, data_dir), data_dir, plans.LATE_ORDERS_SQL)


def test_late_orders_across_ranges(spark):
    # made-up orders: ranges of width 4, a late order at the start of a range, invalid dates
    rows = [(1, "2022-01-05"), (2, "2022-01-03"), (3, None), (5, "2022-01-09"), (8, "junk"),
            (9, "2022-01-02"), (10, "2022-01-10"), (17, "2022-01-08"), (18, "2022-01-11")]
    df = spark.createDataFrame([(i, d, 1, "COMPLETE") for i, d in rows],
                               "order_id bigint, order_date string, order_customer_id bigint, order_status string")
    got = sorted((r.order_id, r.days_late) for r in plans.late_orders(df).collect())
    assert got == [(2, 2), (9, 7), (17, 2)]


def test_late_orders_with_sparse_ids(spark):
    orders = [(5, "2022-01-03", 1, "a"), (10**15, "2022-01-01", 1, "a"), (10**17, "2022-01-04", 1, "a"), (7, "bad", 1, "a")]
    df = spark.createDataFrame(orders, "order_id long, order_date string, order_customer_id long, order_status string")
    assert [(r.order_id, r.days_late) for r in plans.late_orders(df).collect()] == [(10**15, 2)]
