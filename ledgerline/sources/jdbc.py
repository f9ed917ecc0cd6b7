"""Reading tables from a relational database over JDBC.

Address, table and credentials are arguments (``properties`` holds ``user``,
``password`` and ``driver``); nothing is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The whole table with its own column names and types, in one partition."""
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_key_range(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lo: int,
    hi: int,
    properties: dict[str, str],
    num_partitions: int = 2,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows with ``lo <= key <= hi``, read in ``num_partitions`` parallel key slices.

    Spark's bounds only decide where the slices split, not which rows come
    back, so the inclusive range is applied as a filter too; it is pushed down
    into each slice's WHERE clause. The slice count never changes the result.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=properties,
    ).where(F.col(key).between(lo, hi))
    return df.select(*columns) if columns else df
