"""Completed-order exports from the orders export lines, each returning its read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import exports as plans
from ledgerline.session import fresh_dir
from ledgerline.sinks.files import write_csv, write_json, write_orc, write_parquet
from ledgerline.tables import read_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def completed_orders_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str = "errorifexists",
    single_file: bool = False,
) -> DataFrame:
    """Completed orders plus the marker 1 as headerless CSV; returns the files read back."""
    target = out_dir or fresh_dir(spark, "completed_orders_csv")
    write_csv(plans.with_marker(plans.completed_orders(_landing(spark, data_dir))), target, mode, single_file)
    return plans.read_exported_csv(spark, target)


def completed_orders_csv_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the CSV export, then read it back untyped and show order id and status."""
    target = out_dir or fresh_dir(spark, "completed_orders_csv")
    write_csv(plans.with_marker(plans.completed_orders(_landing(spark, data_dir))), target)
    return plans.read_csv_untyped(spark, target).select("_c0", "_c3")


def completed_orders_parquet_overwrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the target Parquet folder with the completed orders."""
    target = out_dir or fresh_dir(spark, "completed_orders")
    write_parquet(plans.completed_orders(_landing(spark, data_dir)), target, mode="overwrite")
    return spark.read.parquet(target)


def completed_orders_parquet_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the completed orders to the target Parquet folder, keeping earlier rows."""
    target = out_dir or fresh_dir(spark, "completed_orders")
    write_parquet(plans.completed_orders(_landing(spark, data_dir)), target, mode="append")
    return spark.read.parquet(target)


def orders_parquet_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Every orders line as flat Parquet with the marker 1."""
    target = out_dir or fresh_dir(spark, "orders_parquet")
    write_parquet(plans.with_marker(plans.raw_orders(_landing(spark, data_dir))), target, mode)
    return spark.read.parquet(target)


def orders_orc_nested(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every orders line as a nested record plus 1, in ORC; read back with the stored schema."""
    target = out_dir or fresh_dir(spark, "orders_orc")
    write_orc(plans.nested_orders(plans.raw_orders(_landing(spark, data_dir))), target)
    return spark.read.orc(target)


def orders_json_nested(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every orders line as a nested record plus 1, as JSON Lines; read back with the declared schema."""
    target = out_dir or fresh_dir(spark, "orders_json")
    write_json(plans.nested_orders(plans.raw_orders(_landing(spark, data_dir))), target)
    return spark.read.schema(plans.NESTED_SCHEMA).json(target)


def orders_json_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nested JSON export, then read it back taking the schema from the data."""
    target = out_dir or fresh_dir(spark, "orders_json")
    write_json(plans.nested_orders(plans.raw_orders(_landing(spark, data_dir))), target)
    return spark.read.json(target)
