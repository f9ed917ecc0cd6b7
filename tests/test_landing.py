import pytest

from ledgerline.jobs import landing as jobs
from ledgerline.plans import landing as plans
from ledgerline.sources.delimited import parse_delimited
from ledgerline.tables import CATEGORIES
from tests.conftest import assert_matches_sql


def test_order_lines_parse(spark, data_dir):
    assert_matches_sql(jobs.order_lines_parse(spark, data_dir), data_dir, plans.ORDER_LINES_PARSE_SQL)


def test_order_item_lines_parse(spark, data_dir):
    assert_matches_sql(jobs.order_item_lines_parse(spark, data_dir), data_dir, plans.ORDER_ITEM_LINES_PARSE_SQL)


def test_category_lines_parse(spark, data_dir):
    assert_matches_sql(jobs.category_lines_parse(spark, data_dir), data_dir, plans.CATEGORY_LINES_PARSE_SQL)


def test_malformed_category_lines(spark):
    lines = spark.createDataFrame([("1|2",), ("1|2|",), ("1|2|a|b",), ('x|2|"q"',), (" 7 |+3|b",), ("",)], "value string")
    got = [tuple(r) for r in parse_delimited(lines, CATEGORIES).collect()]
    assert got == [(1, 2, None), (1, 2, ""), (1, 2, "a"), (None, 2, '"q"'), (7, 3, "b"), (None, None, None)]
    with pytest.raises(Exception, match="unconvertible"):
        parse_delimited(lines, CATEGORIES, strict=True).collect()


def test_number_rules(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from ledgerline.functions.numbers import parse_number

    texts = ["12", " -3 ", "+4", "1.5", "12,50", "o123", "99999999999999999999", "", None, "2.25", "7.", "1.234"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        parse_number(F.col("t"), T.LongType()).alias("l"), parse_number(F.col("t"), T.DecimalType(18, 2)).alias("m")
    ).collect()
    assert [r.l for r in out] == [12, -3, 4, None, None, None, None, None, None, None, None, None]
    assert [None if r.m is None else str(r.m) for r in out] == [
        "12.00", "-3.00", "4.00", "1.50", None, None, None, None, None, "2.25", "7.00", None]


def test_legacy_field_extract(spark, data_dir):
    assert_matches_sql(jobs.legacy_field_extract(spark, data_dir), data_dir, plans.LEGACY_FIELD_EXTRACT_SQL)


def test_legacy_examples(spark):
    lines = spark.createDataFrame([("1|2|3",), ("1|2|3|4|5|6|7",), ("",)], "value string")
    landing = lines.selectExpr("'order_items' AS folder", "'part-0' AS file_name", "value")
    got = [tuple(r) for r in plans.legacy_field_extract(landing).collect()]
    assert got == [("1", "2", "3", "3", "3", "3"), ("1", "2", "3", "4", "5", "7"), ("",) * 6]


def test_landing_validation_summary(spark, data_dir):
    df = jobs.landing_validation_summary(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.LANDING_VALIDATION_SUMMARY_SQL)
    for r in df.collect():
        assert r.lines == r.blank_lines + r.good_lines + r.bad_lines


def test_landing_quarantine(spark, data_dir, tmp_path):
    out = str(tmp_path / "landing")
    df = jobs.landing_quarantine(spark, data_dir, out)
    assert_matches_sql(df, data_dir, plans.LANDING_QUARANTINE_SQL)
    summary = {r.folder: r for r in jobs.landing_validation_summary(spark, data_dir).collect()}
    for folder, r in summary.items():
        assert spark.read.parquet(f"{out}/tables/{folder}").count() == r.good_lines


def test_department_revenue_from_text(spark, data_dir):
    df = jobs.department_revenue_from_text(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.DEPARTMENT_REVENUE_FROM_TEXT_SQL, ordered=True)


def test_customer_order_counts_from_text(spark, data_dir):
    df = jobs.customer_order_counts_from_text(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.CUSTOMER_ORDER_COUNTS_FROM_TEXT_SQL)


def test_landing_repeated_lines(spark, data_dir):
    assert_matches_sql(jobs.landing_repeated_lines(spark, data_dir), data_dir, plans.LANDING_REPEATED_LINES_SQL)


def test_strict_parsing_fails_on_bad_ids(spark, data_dir):
    from ledgerline.tables import read_table

    landing = read_table(spark, data_dir, "landing_lines")
    with pytest.raises(Exception, match="unconvertible"):
        plans.order_lines_parse(landing, strict=True).collect()
    with pytest.raises(Exception, match="unconvertible"):
        plans.order_item_lines_parse(landing, strict=True).collect()


def test_strict_parsing_accepts_clean_lines(spark):
    lines = spark.createDataFrame([("1|2014-02-22 00:00:00|7|COMPLETE",), ("2||| ",), ("",)], "value string")
    landing = lines.selectExpr("'orders' AS folder", "'part-0' AS file_name", "value")
    got = [tuple(r) for r in plans.order_lines_parse(landing, strict=True).collect()]
    assert got == [(1, "2014-02-22 00:00:00", 7, "COMPLETE"), (2, "", None, " "), (None, None, None, None)]


def test_no_break_space_lines_are_blank(spark):
    # made-up lines: one holds only a no-break space
    lines = spark.createDataFrame([("orders", "p", v) for v in ("\u00a0", " \t", "1|2022-01-01|7|COMPLETE")], "folder string, file_name string, value string")
    assert lines.where(plans.is_blank(lines.value)).count() == 2


def test_revenue_counts_an_item_once_when_product_lines_disagree(spark):
    # made-up export: product 1 is listed under two categories
    rows = [("departments", "1|A"), ("departments", "2|B"), ("categories", "10|1|X"), ("categories", "20|2|Y"),
            ("products", "1|20|Ball|5.00"), ("products", "1|10|Ball|5.00"), ("order_items", "1|1|1|1|5.00|5.00")]
    lines = spark.createDataFrame([(f, "p", v) for f, v in rows], "folder string, file_name string, value string")
    assert [(r.department_id, float(r.revenue)) for r in plans.department_revenue_from_text(spark, lines).collect()] == [(1, 5.0)]
