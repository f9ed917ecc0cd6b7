from ledgerline.jobs import views as jobs
from ledgerline.operators.udf import map_rows
from tests.conftest import assert_matches_sql


def test_sql_over_views(spark, data_dir):
    assert_matches_sql(jobs.sql_over_views(spark, data_dir), data_dir, jobs.STATUS_REVENUE_DUCKDB_SQL)


def test_sql_over_views_any_text(spark, data_dir):
    df = jobs.sql_over_views(spark, data_dir, "SELECT COUNT(*) AS n FROM customers c JOIN orders o ON o.order_customer_id = c.customer_id")
    assert_matches_sql(
        df, data_dir,
        "SELECT CAST(COUNT(*) AS BIGINT) AS n FROM customers c JOIN order_headers o ON o.order_customer_id = c.customer_id",
    )


def test_map_rows_user_function(spark, data_dir):
    assert_matches_sql(jobs.map_rows_user_function(spark, data_dir), data_dir, jobs.ORDER_SUMMARY_DUCKDB_SQL)


def test_map_rows_shapes(spark):
    # made-up rows: NULL ids stay integers, dict results and dropped rows work
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "a bigint, b bigint")

    def fn(r):
        if r["a"] == 3:
            return None
        return {"a": r["a"], "b_plus": None if r["b"] is None else r["b"] + 1}

    got = [tuple(r) for r in map_rows(df, fn, "a bigint, b_plus bigint").orderBy("a").collect()]
    assert got == [(1, None), (2, 6)]


def test_orders_under_both_names(spark, data_dir):
    df = jobs.sql_over_views(spark, data_dir, "SELECT (SELECT COUNT(*) FROM orders) - (SELECT COUNT(*) FROM order_headers) AS d")
    assert df.collect()[0].d == 0


def test_map_rows_returns_nested_and_timed_columns(spark):
    import datetime as dt

    from ledgerline.operators.udf import map_rows

    schema = "at timestamp, tags array<string>, record struct<id: bigint, name: string>"
    moment = dt.datetime(2024, 5, 1, 12, 30)
    rows = map_rows(spark.range(1), lambda r: (moment, ["a", None], {"id": r["id"], "name": "x"}), schema).collect()
    assert rows[0]["at"] == moment and rows[0]["tags"] == ["a", None] and tuple(rows[0]["record"]) == (0, "x")
