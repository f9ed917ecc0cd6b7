"""Plan checks: reports stay inside the JVM, prune columns, and join the catalogue map-side."""

import contextlib
import io

import pytest

from ledgerline.jobs import customers, departments, landing, orders, students, words


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


REPORTS = [
    departments.department_revenue,
    departments.department_summary,
    departments.monthly_department_revenue,
    orders.daily_order_revenue,
    orders.orders_with_dates,
    orders.order_items_denormalized,
    customers.customer_profile,
    customers.customer_order_ids_concat,
    customers.customer_distinct_products_approx,
    words.top_words,
    words.distinct_words_approx,
    landing.landing_validation_summary,
    landing.department_revenue_from_text,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_in_reports(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonUDF"):
        assert marker not in text


def test_catalogue_joins_are_broadcast_and_items_not_shuffled(spark, small_dir):
    report = departments.department_revenue(spark, small_dir)
    simple = plan_text(report, "simple")
    assert simple.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in simple
    # one shuffle for the partial department sums, one for the final order
    assert simple.count("Exchange hashpartitioning") == 1
    text = plan_text(report)
    # only the item columns the report needs are read
    assert "ReadSchema: struct<order_item_product_id:bigint,order_item_subtotal:decimal(18,2)>" in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(students.adult_male_students(spark, small_dir))
    assert "PushedFilters: [IsNotNull(age), IsNotNull(gender), GreaterThan(age,19), EqualTo(gender,男)]" in text


def test_user_function_runs_in_arrow_batches(spark, small_dir):
    from ledgerline.jobs import views

    text = plan_text(views.map_rows_user_function(spark, small_dir))
    assert "MapInArrow" in text


def test_hot_customer_partition_is_split(spark):
    """One made-up customer holds a third of the orders; the listing join splits its partition."""
    from pyspark.sql import functions as F

    from ledgerline.plans import customers

    n = 60000
    orders = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.lit("2022-01-01").alias("order_date"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).cast("long").alias("order_customer_id"),
        F.lit("COMPLETE").alias("order_status"),
    )
    people = spark.range(1, 5003).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("n"), F.col("id").cast("string")).alias("customer_fname")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        listing = customers.order_customer_listing(orders, people)
        rows = listing.collect()
        assert len(rows) == n
        assert rows[0].order_id == n - 1
        assert "Join(skew=true)" in plan_text(listing, "simple")
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
