from ledgerline.jobs import departments as jobs
from ledgerline.plans import departments as plans
from tests.conftest import assert_matches_sql


def test_department_revenue(spark, data_dir):
    df = jobs.department_revenue(spark, data_dir)
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "decimal(28,1)"]
    assert_matches_sql(df, data_dir, plans.DEPARTMENT_REVENUE_SQL, ordered=True)


def test_department_category_counts(spark, data_dir):
    df = jobs.department_category_counts(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.DEPARTMENT_CATEGORY_COUNTS_SQL, ordered=True)


def test_department_summary(spark, data_dir):
    df = jobs.department_summary(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.DEPARTMENT_SUMMARY_SQL, ordered=True)
    for row in df.collect():
        assert row.sold_category_count <= row.category_count


def test_category_revenue(spark, data_dir):
    assert_matches_sql(jobs.category_revenue(spark, data_dir), data_dir, plans.CATEGORY_REVENUE_SQL)


def test_product_sales(spark, data_dir):
    assert_matches_sql(jobs.product_sales(spark, data_dir), data_dir, plans.PRODUCT_SALES_SQL)


def test_top_products_by_revenue(spark, data_dir):
    df = jobs.top_products_by_revenue(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.TOP_PRODUCTS_BY_REVENUE_SQL, ordered=True)


def test_monthly_department_revenue(spark, data_dir):
    df = jobs.monthly_department_revenue(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.MONTHLY_DEPARTMENT_REVENUE_SQL)


def test_department_daily_revenue(spark, data_dir):
    df = jobs.department_daily_revenue(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.DEPARTMENT_DAILY_REVENUE_SQL)
