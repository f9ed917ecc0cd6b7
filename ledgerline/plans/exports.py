"""Exports of the completed orders from the raw orders export lines.

Each orders line splits on ``|`` into its first four fields as text columns
``_1`` (order id) .. ``_4`` (status), exactly as written. A line is completed
when ``_4`` is exactly ``COMPLETE``. The exports write those rows to CSV,
Parquet (overwrite or append), JSON Lines and ORC (as a nested record), and the
jobs return what reads back from the written folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.files import CSV_OPTIONS
from ledgerline.sources.delimited import raw_text_fields
from ledgerline.sources.text import folder_lines

COMPLETE = "COMPLETE"
ORDER_FIELDS = ["_1", "_2", "_3", "_4"]
FLAT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ORDER_FIELDS] + [T.StructField("_5", T.IntegerType(), True)]
)
NESTED_SCHEMA = T.StructType(
    [
        T.StructField("_1", T.StructType([T.StructField(n, T.StringType(), True) for n in ORDER_FIELDS]), True),
        T.StructField("_2", T.IntegerType(), True),
    ]
)


def raw_orders(landing: DataFrame) -> DataFrame:
    """Every orders line as text columns ``_1`` .. ``_4``; blank lines give ``_1 = ''``."""
    return raw_text_fields(folder_lines(landing, "orders"), 4)


def completed_orders(landing: DataFrame) -> DataFrame:
    """Orders lines whose status field is exactly ``COMPLETE`` (repeats kept)."""
    return raw_orders(landing).where(F.col("_4") == F.lit(COMPLETE))


def with_marker(df: DataFrame, name: str = "_5") -> DataFrame:
    """Appends the integer constant 1."""
    return df.withColumn(name, F.lit(1).cast("int"))


def nested_orders(df: DataFrame) -> DataFrame:
    """``(_1: struct of the four text fields, _2: 1)``."""
    return df.select(F.struct(*[F.col(n) for n in ORDER_FIELDS]).alias("_1"), F.lit(1).cast("int").alias("_2"))


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`ledgerline.sinks.files.write_csv` with its flat schema."""
    return spark.read.schema(FLAT_SCHEMA).options(**CSV_OPTIONS).csv(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with no schema: every column text, named ``_c0``, ``_c1``, ..."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


_DUCK_RAW = (
    "SELECT string_split(value, '|')[1] AS _1, string_split(value, '|')[2] AS _2, "
    "string_split(value, '|')[3] AS _3, string_split(value, '|')[4] AS _4 "
    "FROM landing_lines WHERE folder = 'orders'"
)

COMPLETED_ORDERS_CSV_EXPORT_SQL = f"SELECT *, CAST(1 AS INTEGER) AS _5 FROM ({_DUCK_RAW}) WHERE _4 = 'COMPLETE'"
COMPLETED_ORDERS_CSV_READBACK_SQL = f"SELECT _1 AS _c0, _4 AS _c3 FROM ({_DUCK_RAW}) WHERE _4 = 'COMPLETE'"
COMPLETED_ORDERS_PARQUET_SQL = f"SELECT * FROM ({_DUCK_RAW}) WHERE _4 = 'COMPLETE'"
ORDERS_PARQUET_CONVERSION_SQL = f"SELECT *, CAST(1 AS INTEGER) AS _5 FROM ({_DUCK_RAW})"
ORDERS_NESTED_SQL = f"SELECT {{'_1': _1, '_2': _2, '_3': _3, '_4': _4}} AS _1, CAST(1 AS INTEGER) AS _2 FROM ({_DUCK_RAW})"
ORDERS_JSON_READBACK_SQL = f"SELECT {{'_1': _1, '_2': _2, '_3': _3, '_4': _4}} AS _1, CAST(1 AS BIGINT) AS _2 FROM ({_DUCK_RAW})"
