"""Reading text: log files and pipe-delimited export folders.

An export root holds one folder per table (``departments``, ``orders``, ...),
each made of part files, possibly beside marker files such as ``_SUCCESS``.
Spark lists the files itself and skips names starting with ``_`` or ``.``, so
every part file is read, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (column ``value``), blank lines kept; a folder reads all its files."""
    return spark.read.option("lineSep", "\n").text(path)


def read_export_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Lines of one export folder as ``(folder, file_name, value)``.

    ``file_name`` is the part file's own name, taken from the file metadata
    column, so rows stay traceable to the file that carried them.
    """
    raw = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{folder}")
    return raw.select(
        F.lit(folder).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value"),
    )


def read_export_root(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Lines of several export folders, in the same shape as :func:`read_export_folder`."""
    frames = [read_export_folder(spark, root, f) for f in folders]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def folder_lines(landing: DataFrame, folder: str) -> DataFrame:
    """The rows of one folder from a ``(folder, file_name, value)`` table of export lines."""
    return landing.where(F.col("folder") == F.lit(folder))
