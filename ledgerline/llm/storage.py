"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import fresh_dir

_collecting: list[list[str]] = []


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and continue from that copy.

    A lost executor then costs a re-read instead of a recomputation, columns are
    pruned on every later read, and Spark knows the table's true size when it
    chooses a join.
    """
    path = fresh_dir(df.sparkSession, label)
    for paths in _collecting:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def inner_tables() -> Iterator[list[str]]:
    """Collects the paths of all tables that :func:`saved` writes inside, for :func:`drop_tables`."""
    paths: list[str] = []
    _collecting.append(paths)
    try:
        yield paths
    finally:
        _collecting[:] = [other for other in _collecting if other is not paths]


def drop_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables written by :func:`saved` in this run, once nothing reads them any more; empties ``paths``."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
