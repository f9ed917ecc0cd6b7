"""Laws that hold whatever the data: totals add up, and partitioning does not matter."""

from pyspark.sql import functions as F

from ledgerline.plans import customers, departments, orders, words
from ledgerline.tables import read_tables
from tests.conftest import rows_of


def test_revenue_laws(spark, data_dir):
    items, products, categories, deps, heads = read_tables(
        spark, data_dir, "order_items", "products", "categories", "departments", "order_headers"
    )
    total = items.agg(F.sum("order_item_subtotal")).collect()[0][0]
    monthly = departments.monthly_department_revenue(items, heads, products, categories, deps)
    assert monthly.agg(F.sum("revenue")).collect()[0][0] == total
    per_category = departments.category_revenue(items, products, categories)
    assert per_category.agg(F.sum("revenue")).collect()[0][0] == total
    spend = customers.customer_spend(items, heads)
    assert spend.agg(F.sum("total_spend")).collect()[0][0] == total


def test_counts_add_up(spark, data_dir):
    items, heads = read_tables(spark, data_dir, "order_items", "order_headers")
    n = heads.count()
    assert customers.customer_order_counts(heads).agg(F.sum("order_count")).collect()[0][0] == n
    assert orders.monthly_order_status_counts(heads).agg(F.sum("order_count")).collect()[0][0] == n
    assert orders.daily_order_revenue(heads, items).agg(F.sum("order_count")).collect()[0][0] == n


def test_word_count_law(spark, data_dir):
    (lines,) = read_tables(spark, data_dir, "log_lines")
    spaces = lines.agg(F.sum(F.length("value") - F.length(F.regexp_replace("value", " ", "")))).collect()[0][0]
    total = words.word_count(lines).agg(F.sum("count")).collect()[0][0]
    assert total == spaces + lines.count()


def test_partitioning_does_not_change_results(spark, data_dir):
    items, products, categories, deps, heads = read_tables(
        spark, data_dir, "order_items", "products", "categories", "departments", "order_headers"
    )
    base = rows_of(departments.department_revenue(items, products, categories, deps))
    spread = rows_of(departments.department_revenue(items.repartition(7), products, categories, deps))
    assert base == spread
    a = sorted(rows_of(customers.customer_order_ids_concat(heads)), key=str)
    b = sorted(rows_of(customers.customer_order_ids_concat(heads.repartition(5))), key=str)
    assert a == b
