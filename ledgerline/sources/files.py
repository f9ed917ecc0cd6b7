"""Delimited files whose column types are taken from their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import field_at, split_fields
from ledgerline.sources.text import read_lines

# Types to try, narrowest first; text that fits none of them stays text.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def read_delimited_inferred(spark: SparkSession, path: str, sep: str = "|", names: list[str] | None = None) -> DataFrame:
    """Headerless delimited files with column types inferred from their content.

    There are as many columns as the longest line has fields, so short lines,
    wherever they stand, cost no field of the others; what they lack is NULL, and
    so are empty fields. The exports never quote, so quote characters are text. A
    column takes the first type that every value in it converts to; one stray
    ``x61`` or a surrounding space keeps it text. Two passes over the files find
    the fields and the types. ``names`` renames the positional columns.
    """
    fields = read_lines(spark, path).select(split_fields(F.col("value"), sep).alias("fields"))
    width = fields.agg(F.max(F.size("fields"))).first()[0] or 0
    columns = [f"_c{i}" for i in range(width)]
    rows = fields.select(*[F.nullif(field_at(F.col("fields"), i), F.lit("")).alias(c) for i, c in enumerate(columns)])
    if not columns:
        return rows
    misfits = [
        F.count_if(F.col(c).isNotNull() & (F.col(c).try_cast(t).isNull() | (F.trim(c) != F.col(c)))).alias(f"{c}_{t}")
        for c in columns
        for t in INFERRED_TYPES
    ]
    found = rows.agg(*[F.count(c).alias(c) for c in columns], *misfits).first()
    types = {c: next((t for t in INFERRED_TYPES if found[c] and not found[f"{c}_{t}"]), "string") for c in columns}
    typed = rows.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
    return typed.toDF(*names) if names else typed
