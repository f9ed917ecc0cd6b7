"""Writing to a relational database over JDBC, including the bulk load of export folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.landing import is_blank
from ledgerline.sources.delimited import parse_delimited
from ledgerline.tables import EXPORT_SCHEMAS


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "errorifexists") -> None:
    """Create ``table`` and insert the rows; by default fail, writing nothing, if it exists.

    Each partition inserts over its own connection, in batches.
    """
    df.write.jdbc(url, table, mode=mode, properties=properties)


def bulk_load(landing: DataFrame, url: str, properties: dict[str, str], mode: str = "append") -> DataFrame:
    """Append every export folder's non-blank lines to the database table of its name.

    Fields are typed by the folder's declared schema (missing NULL, extras
    ignored, unconvertible numbers NULL). Returns ``(folder, rows_loaded)``,
    counted from the same lines that were appended.
    """
    lines = landing.where(~is_blank(F.col("value")))
    for folder, schema in EXPORT_SCHEMAS.items():
        rows = parse_delimited(lines.where(F.col("folder") == F.lit(folder)), schema)
        rows.write.jdbc(url, folder, mode=mode, properties=properties)
    known = landing.where(F.col("folder").isin(list(EXPORT_SCHEMAS)))
    return known.groupBy("folder").agg(F.count_if(~is_blank(F.col("value"))).alias("rows_loaded"))
