"""File writers: Parquet, ORC, JSON Lines, CSV and plain text lines.

Every writer takes a save mode. The default, ``errorifexists``, fails when the
folder is already there, so a report is never silently replaced; pass
``overwrite`` or ``append`` to choose otherwise. ``single_file=True`` gathers
the rows in one task that writes one file, so only for results known to be small;
what comes before stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir

# Marker written for NULL in CSV, so that NULL and empty text stay apart. Fields
# that were cut at pipe characters never hold one.
CSV_NULL = "|"

# CSV dialect used for writing and reading back: standard doubled quotes, no
# trimming of surrounding spaces.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "nullValue": CSV_NULL,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _prepared(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Parquet files; ``partition_by`` writes one sub-folder per value of those columns."""
    writer = _prepared(df, single_file).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """ORC keeps nested records (struct columns) as they are."""
    _prepared(df, single_file).write.mode(mode).orc(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """JSON Lines, one object per row; NULL fields are left out of the object."""
    _prepared(df, single_file).write.mode(mode).json(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """Headerless comma-separated files that read back exactly with :data:`CSV_OPTIONS`.

    Spaces around values are kept, empty text is written as ``""`` and NULL as
    a single ``|``. Text may hold carriage returns but no line feeds, and columns
    are flat.
    """
    _prepared(df, single_file).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_text_lines(
    df: DataFrame, line: Column, path: str, mode: str = "errorifexists", single_file: bool = False
) -> str:
    """One text line per row, rendered by the string expression ``line``."""
    _prepared(df.select(line.alias("value")), single_file).write.mode(mode).text(path)
    return path


def count_lines(word_col: str = "word", count_col: str = "count") -> Column:
    """``word, count`` rendering of a word-count row."""
    return F.format_string("%s, %d", F.col(word_col), F.col(count_col))


def write_key_value_text(
    df: DataFrame, key: str, values: Sequence[str], path: str, mode: str = "errorifexists", null_text: str = ""
) -> str:
    """Key, tab, then the value columns tab-separated; NULL renders as ``null_text``.

    Each column is rendered separately, so a NULL never shifts later fields.
    """
    rendered = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in [key, *values]]
    return write_text_lines(df, F.concat_ws("\t", *rendered), path, mode)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder as Parquet, for jobs that read it several times."""
    path = fresh_dir(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
