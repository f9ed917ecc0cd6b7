"""Bringing a table up to date with the rows of a new export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _by_id(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``id`` with its least and greatest row; they are equal if the id has just one row, repeated or not."""
    columns = [
        F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    rows = rows.select(F.col(schema.names[0]).alias("id"), F.struct(*columns).alias("row"))
    return rows.where("id IS NOT NULL").groupBy("id").agg(F.min("row").alias("low"), F.max("row").alias("high"))


def table_changes(table: DataFrame, export: DataFrame, schema: T.StructType) -> DataFrame:
    """``id``, ``change`` and the new ``row`` for each id that the export changes; the first column is the id.

    ``conflict``: the export has different rows for the id, which leave the table
    as it is. ``inserted``: the table lacks the id. ``updated``: the table has a
    different row for it. Empty text equals NULL.
    """
    new, old = _by_id(export, schema).alias("new"), _by_id(table, schema).alias("old")
    change = F.expr(
        "CASE WHEN new.low <> new.high THEN 'conflict' WHEN old.id IS NULL THEN 'inserted' "
        "WHEN old.low <> new.low OR old.high <> new.low THEN 'updated' END"
    )
    changes = new.join(old, F.col("new.id") == F.col("old.id"), "left")
    return changes.select("new.id", change.alias("change"), F.col("new.low").alias("row")).where("change IS NOT NULL")


def merged_table(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` after :func:`table_changes`; every inserted or updated id is there once."""
    taken = changes.where("change <> 'conflict'")
    kept = table.join(taken.select("id"), table[table.columns[0]] == F.col("id"), "left_anti")
    return kept.unionByName(taken.select("row.*"))
