"""Naming DataFrames as SQL views and running a caller's SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a session temp view, replacing an earlier one."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Register ``tables`` (if given) under their names, then run ``text``."""
    if tables:
        register_views(tables)
    return spark.sql(text)
