"""Column profiles of any table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(dtype: T.DataType) -> bool:
    """Whether Spark can group and order values of this type; maps and variants it can't."""
    if isinstance(dtype, T.ArrayType):
        return _comparable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_comparable(field.dataType) for field in dtype)
    return not isinstance(dtype, (T.MapType, T.VariantType))


def column_profiles(table: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct values, range and most frequent value.

    Values are compared in their own type and returned as text; of equally frequent
    values the least counts as the top one. Columns of types without an order are
    compared as text. Columns without any value, also of an empty table, have NULL for the
    three values and 0 for ``top_count``.

    Each value is counted where it is read before it moves, so a very frequent value
    costs no more than a rare one. Columns of one type share a pass over the table.
    """
    names = table.columns
    by_position = table.toDF(*(f"_{i}" for i in range(len(names))))  # names may repeat or hold dots
    groups: dict[str, list[str]] = {}
    for field in by_position.schema:
        if not _comparable(field.dataType):
            by_position = by_position.withColumn(field.name, F.col(field.name).cast("string"))
        groups.setdefault(by_position.schema[field.name].dataType.simpleString(), []).append(field.name)
    parts = [_profiles_of_type(by_position.select(columns), columns) for columns in groups.values()]
    position = F.expr("int(substring(position, 2))")
    name = F.element_at(F.array(*map(F.lit, names)), position + 1).alias("column_name")
    return reduce(DataFrame.union, parts).select(name, "*").drop("position")


def _profiles_of_type(table: DataFrame, columns: list[str]) -> DataFrame:
    values = table.unpivot([], columns, "position", "value")
    counts = values.groupBy("position", "value").agg(F.count("*").alias("n"))
    # A count of nothing per column, so that columns of empty tables are reported, too.
    nothing = table.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, columns))).alias("position"),
        F.lit(None).cast(counts.schema["value"].dataType).alias("value"),
        F.lit(0).cast("long").alias("n"),
    )
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    profile = counts.union(nothing).groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        top.alias("top"),
    )
    return profile.select(
        "*", F.col("top.value").cast("string").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")
    ).drop("top")


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_profiles` of several tables, each row with its table's name."""
    parts = [column_profiles(table).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()]
    return reduce(DataFrame.union, parts)
