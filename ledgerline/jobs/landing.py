"""Jobs over the export lines table ``landing_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import landing as plans
from ledgerline.plans.merge import merged_table, table_changes
from ledgerline.session import fresh_dir
from ledgerline.sinks.files import write_parquet
from ledgerline.sources.delimited import parse_delimited
from ledgerline.tables import EXPORT_SCHEMAS, TABLE_FILES, read_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def order_lines_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed order rows from the orders export lines; ``strict`` fails on the first unconvertible number."""
    return plans.order_lines_parse(_landing(spark, data_dir), strict=strict)


def order_item_lines_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed item rows from the order_items export lines; ``strict`` fails on the first unconvertible number."""
    return plans.order_item_lines_parse(_landing(spark, data_dir), strict=strict)


def category_lines_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed category rows from the categories export lines; ``strict`` fails on the first unconvertible number."""
    return plans.category_lines_parse(_landing(spark, data_dir), strict=strict)


def legacy_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item fields by the old nested-substring rule."""
    return plans.legacy_field_extract(_landing(spark, data_dir))


def landing_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, blank, good and bad per export folder."""
    return plans.landing_validation_summary(_landing(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the export lines: bad ones to a quarantine folder, good ones to typed tables.

    The quarantine, under ``quarantine``, holds each bad line with its folder and
    file. The good lines of each folder become a typed Parquet table under
    ``tables/<folder>``; blank lines are dropped. Every line is written at most
    once, by the task that reads it, so no folder is funnelled into one task.
    Returns the quarantined lines.
    """
    target = out_dir or fresh_dir(spark, "landing")
    lines = _landing(spark, data_dir)
    bad = plans.classify_lines(lines).where("status = 'bad'").select("folder", "file_name", "value")
    write_parquet(bad, f"{target}/quarantine")
    for folder, schema in EXPORT_SCHEMAS.items():
        good = plans.classify_lines(lines.where(F.col("folder") == folder)).where("status = 'good'")
        write_parquet(parse_delimited(good, schema, strict=True), f"{target}/tables/{folder}")
    return spark.read.schema(bad.schema).parquet(f"{target}/quarantine")


def department_revenue_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department revenue straight from the export folders, through SQL views."""
    return plans.department_revenue_from_text(spark, _landing(spark, data_dir))


def customer_order_counts_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer id text from the orders export."""
    return plans.customer_order_counts_from_text(spark, _landing(spark, data_dir))


def landing_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated non-blank lines and their extra copies per export folder."""
    return plans.landing_repeated_lines(_landing(spark, data_dir))


def export_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the good export lines into the shop's tables and report every id touched.

    The merged tables go to ``<out_dir>/<table>.parquet``; the source tables stay as they
    are. Returns ``folder``, ``id`` and ``change`` (see
    :func:`ledgerline.plans.merge.table_changes`).
    """
    target = out_dir or fresh_dir(spark, "merged")
    report = None
    for folder, schema in EXPORT_SCHEMAS.items():
        lines = plans.classify_lines(_landing(spark, data_dir).where(F.col("folder") == folder))
        export = parse_delimited(lines.where("status = 'good'"), schema)
        table = read_table(spark, data_dir, folder)
        changes = table_changes(table, export, schema)
        path = f"{target}/changes/{folder}"
        write_parquet(changes, path)
        changes = spark.read.schema(changes.schema).parquet(path)
        write_parquet(merged_table(table, changes), f"{target}/{TABLE_FILES[folder]}.parquet")
        part = changes.select(F.lit(folder).alias("folder"), "id", "change")
        report = part if report is None else report.union(part)
    return report
