"""Stored tables that later jobs read or change without moving or touching all of their rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_by_key(df: DataFrame, key: str, path: str, buckets: int = 64, name: str | None = None) -> DataFrame:
    """Write ``df`` in ``buckets`` files by the hash of ``key`` and return the stored table.

    Tables stored with the same number of buckets meet on their keys without an
    exchange, and so do aggregates by key. The layout is known to the session's catalog
    under ``name``; ``path`` must not exist yet. Choose ``buckets`` so that one of them
    fits a task.
    """
    name = name or f"by_{key}_{uuid.uuid4().hex[:12]}"
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def store_by_part(df: DataFrame, part: str, path: str) -> None:
    """Write ``df`` as Parquet with a folder for each value of ``part``."""
    _by_part(df, part).mode("errorifexists").parquet(path)


def replace_parts(df: DataFrame, part: str, path: str) -> None:
    """Replace the folders of those values of ``part`` that ``df`` has; all others keep their files."""
    _by_part(df, part).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _by_part(df: DataFrame, part: str):
    # Files of a sensible size: small parts share no task with others, large ones are split.
    return df.hint("rebalance", F.col(part)).write.partitionBy(part)
