from ledgerline.jobs import customers as jobs
from ledgerline.plans import customers as plans
from tests.conftest import assert_matches_sql, sql_rows


def test_customer_order_counts(spark, data_dir):
    assert_matches_sql(jobs.customer_order_counts(spark, data_dir), data_dir, plans.CUSTOMER_ORDER_COUNTS_SQL)


def test_customer_spend(spark, data_dir):
    assert_matches_sql(jobs.customer_spend(spark, data_dir), data_dir, plans.CUSTOMER_SPEND_SQL, ordered=True)


def test_top_customers_by_spend(spark, data_dir):
    df = jobs.top_customers_by_spend(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.TOP_CUSTOMERS_BY_SPEND_SQL, ordered=True)


def test_customer_product_pairs(spark, data_dir):
    assert_matches_sql(jobs.customer_product_pairs(spark, data_dir), data_dir, plans.CUSTOMER_PRODUCT_PAIRS_SQL)


def test_customer_distinct_products(spark, data_dir):
    df = jobs.customer_distinct_products(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.CUSTOMER_DISTINCT_PRODUCTS_SQL)


def test_customer_distinct_products_approx(spark, data_dir):
    got = {r.customer_id: r.product_count for r in jobs.customer_distinct_products_approx(spark, data_dir).collect()}
    _, exact = sql_rows(data_dir, plans.CUSTOMER_DISTINCT_PRODUCTS_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if got[k] >= 0 and abs(got[k] - v) <= max(1, 0.05 * v))
    assert close >= 0.95 * len(exact)


def test_customer_profile(spark, data_dir):
    assert_matches_sql(jobs.customer_profile(spark, data_dir), data_dir, plans.CUSTOMER_PROFILE_SQL)


def test_order_customer_listing(spark, data_dir):
    df = jobs.order_customer_listing(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.ORDER_CUSTOMER_LISTING_SQL, ordered=True)


def test_customers_without_orders(spark, data_dir):
    df = jobs.customers_without_orders(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.CUSTOMERS_WITHOUT_ORDERS_SQL)


def test_customer_order_date_range(spark, data_dir):
    df = jobs.customer_order_date_range(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.CUSTOMER_ORDER_DATE_RANGE_SQL)


def test_customer_order_ids_concat(spark, data_dir):
    df = jobs.customer_order_ids_concat(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.CUSTOMER_ORDER_IDS_CONCAT_SQL)
    for row in df.collect():
        assert row.order_count == row.order_ids.count(",") + 1


def test_concat_across_buckets(spark):
    from ledgerline.operators.aggregates import concat_sorted_by_key

    # made-up ids spread over several buckets of width 4, plus a NULL key
    rows = [(1, v) for v in [17, 3, 9, 2, 40, 10, 11, 1]] + [(None, 5), (None, 4)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r.k: (r.values, r["count"]) for r in concat_sorted_by_key(df, "k", "v", bucket_width=4).collect()}
    assert got == {1: ("1,2,3,9,10,11,17,40", 8), None: ("4,5", 2)}


def test_customer_state_revenue(spark, data_dir):
    df = jobs.customer_state_revenue(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.CUSTOMER_STATE_REVENUE_SQL)
    _, total = sql_rows(data_dir, "SELECT COUNT(*) FROM order_headers")
    assert sum(r.order_count for r in df.collect()) == total[0][0]


def test_order_listing_text_lines(spark, data_dir, tmp_path):
    import os

    out = str(tmp_path / "listing")
    df = jobs.order_customer_listing(spark, data_dir, out)
    text = "".join(
        open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.startswith("part")
    )
    lines = text.split("\n")[:-1]
    assert len(lines) == df.count()
    first = {line.split("\t", 1)[0] for line in lines}
    assert first == {str(r.order_id) for r in df.collect()}


def test_repeat_customers(spark, data_dir):
    df = jobs.repeat_customers(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.REPEAT_CUSTOMERS_SQL)
    assert all(r.order_count >= 2 for r in df.collect())
