"""Streams over files written by the tests in two waves, with a stop in between."""

from pyspark.sql import functions as F

from ledgerline.plans import departments as department_plans
from ledgerline.plans import exports as export_plans
from ledgerline.plans import words as word_plans
from ledgerline.sources.text import folder_lines
from ledgerline.streaming import (
    current_department_revenue,
    current_word_counts,
    stream_completed_orders,
    stream_department_revenue,
    stream_word_count,
)
from ledgerline.tables import read_table, read_tables
from tests.conftest import assert_matches_sql, rows_of


def _two_waves(df):
    return df.randomSplit([0.5, 0.5], 5)


def test_word_count_stream_resumes(spark, data_dir, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    for wave in _two_waves(read_table(spark, data_dir, "log_lines")):
        wave.repartition(3).write.mode("append").text(src)
        stream_word_count(spark, src, out, cp, max_files_per_trigger=2).awaitTermination()
    # a restart with nothing new must not change the totals
    stream_word_count(spark, src, out, cp).awaitTermination()
    assert_matches_sql(current_word_counts(spark, out), data_dir, word_plans.WORD_COUNT_SQL)


def test_department_revenue_stream_resumes(spark, data_dir, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    items, products, categories, departments = read_tables(
        spark, data_dir, "order_items", "products", "categories", "departments"
    )
    for wave in _two_waves(items):
        wave.repartition(2).write.mode("append").parquet(src)
        stream_department_revenue(spark, src, products, categories, departments, out, cp).awaitTermination()
    df = current_department_revenue(spark, out)
    assert_matches_sql(df, data_dir, department_plans.DEPARTMENT_REVENUE_SQL, ordered=True)


def test_completed_orders_stream_resumes(spark, data_dir, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    lines = folder_lines(read_table(spark, data_dir, "landing_lines"), "orders").select(F.col("value"))
    for wave in _two_waves(lines):
        wave.repartition(2).write.mode("append").text(src)
        stream_completed_orders(spark, src, out, cp, max_files_per_trigger=1).awaitTermination()
    stream_completed_orders(spark, src, out, cp).awaitTermination()
    df = spark.read.parquet(out)
    assert_matches_sql(df, data_dir, export_plans.COMPLETED_ORDERS_PARQUET_SQL)
    assert len(rows_of(df)) == df.count()
