import pytest

from ledgerline.jobs import exports as jobs
from ledgerline.plans import exports as plans
from tests.conftest import assert_matches_sql, rows_of


def test_csv_export_round_trip(spark, data_dir, tmp_path):
    out = str(tmp_path / "csv")
    df = jobs.completed_orders_csv_export(spark, data_dir, out)
    assert_matches_sql(df, data_dir, plans.COMPLETED_ORDERS_CSV_EXPORT_SQL)
    n = df.count()
    with pytest.raises(Exception):
        jobs.completed_orders_csv_export(spark, data_dir, out)
    again = jobs.completed_orders_csv_export(spark, data_dir, out, mode="overwrite", single_file=True)
    assert len(spark.read.text(out).inputFiles()) == 1
    assert again.count() == n


def test_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    from ledgerline.sinks.files import write_csv

    # made-up rows with quotes, commas, spaces, empty text and NULL
    rows = [("", None, " a ", 'q"x', 1), ("1,2", "b\\", '\\"', "COMPLETE", 1)]
    df = spark.createDataFrame(rows, plans.FLAT_SCHEMA)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    assert sorted(rows_of(plans.read_exported_csv(spark, out)), key=str) == sorted(rows_of(df), key=str)


def test_csv_readback(spark, data_dir, tmp_path):
    df = jobs.completed_orders_csv_readback(spark, data_dir, str(tmp_path / "csv"))
    assert_matches_sql(df, data_dir, plans.COMPLETED_ORDERS_CSV_READBACK_SQL)


def test_parquet_overwrite_is_idempotent(spark, data_dir, tmp_path):
    out = str(tmp_path / "pq")
    jobs.completed_orders_parquet_overwrite(spark, data_dir, out)
    df = jobs.completed_orders_parquet_overwrite(spark, data_dir, out)
    assert_matches_sql(df, data_dir, plans.COMPLETED_ORDERS_PARQUET_SQL)


def test_parquet_append_accumulates(spark, data_dir, tmp_path):
    out = str(tmp_path / "pq")
    once = jobs.completed_orders_parquet_append(spark, data_dir, out)
    assert_matches_sql(once, data_dir, plans.COMPLETED_ORDERS_PARQUET_SQL)
    n = once.count()
    twice = jobs.completed_orders_parquet_append(spark, data_dir, out)
    assert twice.count() == 2 * n


def test_orders_parquet_conversion(spark, data_dir, tmp_path):
    df = jobs.orders_parquet_conversion(spark, data_dir, str(tmp_path / "pq"))
    assert_matches_sql(df, data_dir, plans.ORDERS_PARQUET_CONVERSION_SQL)


def test_orders_orc_nested(spark, data_dir, tmp_path):
    df = jobs.orders_orc_nested(spark, data_dir, str(tmp_path / "orc"))
    assert df.schema.simpleString() == "struct<_1:struct<_1:string,_2:string,_3:string,_4:string>,_2:int>"
    assert_matches_sql(df, data_dir, plans.ORDERS_NESTED_SQL)


def test_orders_json_nested(spark, data_dir, tmp_path):
    df = jobs.orders_json_nested(spark, data_dir, str(tmp_path / "json"))
    assert_matches_sql(df, data_dir, plans.ORDERS_NESTED_SQL)


def test_orders_json_readback(spark, data_dir, tmp_path):
    df = jobs.orders_json_readback(spark, data_dir, str(tmp_path / "json"))
    assert df.schema.simpleString() == "struct<_1:struct<_1:string,_2:string,_3:string,_4:string>,_2:bigint>"
    assert_matches_sql(df, data_dir, plans.ORDERS_JSON_READBACK_SQL)


def test_csv_keeps_carriage_returns_markers_and_nulls(spark, tmp_path):
    from ledgerline.sinks.files import CSV_OPTIONS, write_csv

    # made-up texts that are easily damaged
    rows = [(1, "a\rb"), (2, "\\N"), (3, ""), (4, None), (5, ' "x", ')]
    path = write_csv(spark.createDataFrame(rows, "id int, value string"), str(tmp_path / "csv"), single_file=True)
    back = spark.read.options(**CSV_OPTIONS).schema("id int, value string").csv(path)
    assert sorted(tuple(r) for r in back.collect()) == rows
