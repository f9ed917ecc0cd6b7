"""The shop's tables: declared schemas and a reader for a folder of Parquet tables.

Chain: ``order_items -> order_headers -> customers`` and
``order_items -> products -> categories -> departments``; each arrow is
many-to-one and never enforced, so every report treats broken links explicitly.
Ids are ``bigint``, money is ``decimal(18,2)``, dates stay text as exported.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


DEPARTMENTS = _schema(("department_id", T.LongType()), ("department_name", T.StringType()))
CATEGORIES = _schema(
    ("category_id", T.LongType()),
    ("category_department_id", T.LongType()),
    ("category_name", T.StringType()),
)
PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_category_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_price", MONEY),
)
CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("customer_fname", T.StringType()),
    ("customer_lname", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)
ORDERS = _schema(
    ("order_id", T.LongType()),
    ("order_date", T.StringType()),
    ("order_customer_id", T.LongType()),
    ("order_status", T.StringType()),
)
ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()),
    ("order_item_order_id", T.LongType()),
    ("order_item_product_id", T.LongType()),
    ("order_item_quantity", T.IntegerType()),
    ("order_item_subtotal", MONEY),
    ("order_item_product_price", MONEY),
)
EVENTS = _schema(
    ("event_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
    ("value", T.DoubleType()),
    ("props", T.StringType()),
)
LINES = _schema(("value", T.StringType()))
EXPORT_LINES = _schema(("folder", T.StringType()), ("file_name", T.StringType()), ("value", T.StringType()))

# Declared field order of each pipe-delimited export folder.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Parquet table name of each retail table. The orders table is stored as
# ``order_headers`` so that it does not clash with other order data.
TABLE_FILES = {
    "departments": "departments",
    "categories": "categories",
    "products": "products",
    "customers": "customers",
    "orders": "order_headers",
    "order_headers": "order_headers",
    "order_items": "order_items",
    "students": "students",
    "log_lines": "log_lines",
    "landing_lines": "landing_lines",
    "events": "events",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; ``name`` may be a retail alias such as ``orders``.

    The shop's tables are read with their declared schema, which spares the
    footer reads of schema inference and pins the column types.
    """
    file_name = TABLE_FILES.get(name, name)
    path = f"{data_dir.rstrip('/')}/{file_name}.parquet"
    schema = TABLE_SCHEMAS.get(file_name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


_PY_TO_SPARK = {
    int: T.LongType(),
    str: T.StringType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
}


def schema_from_record(record_type: type, overrides: dict[str, T.DataType] | None = None) -> T.StructType:
    """Build a schema from a dataclass, keeping its field order (unlike inference).

    ``overrides`` names fields whose Spark type differs from the default mapping,
    e.g. ``{"age": IntegerType()}`` for a 32-bit column.
    """
    overrides = overrides or {}
    out = []
    for f in fields(record_type):
        dtype = overrides.get(f.name)
        if dtype is None:
            base = f.type if isinstance(f.type, type) else _resolve(f.type)
            dtype = _PY_TO_SPARK[base]
        out.append(T.StructField(f.name, dtype, True))
    return T.StructType(out)


def _resolve(annotation: str) -> type:
    name = annotation.replace("| None", "").replace("Optional[", "").replace("]", "").strip()
    return {"int": int, "str": str, "float": float, "bool": bool}[name]


@dataclass
class Student:
    """Record shape of a student row, as the reports declare it."""

    name: str | None
    gender: str | None
    age: int | None


# Students: name and gender text, age a 32-bit integer, all nullable.
STUDENTS = schema_from_record(Student, {"age": T.IntegerType()})

# Declared schema of each stored table, by its Parquet table name.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDERS,
    "order_items": ORDER_ITEMS,
    "students": STUDENTS,
    "log_lines": LINES,
    "landing_lines": EXPORT_LINES,
    "events": EVENTS,
}


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of a data folder, in the order named."""
    return [read_table(spark, data_dir, name) for name in names]
