"""Running a caller's own Python per row, on the Arrow-batched path.

Reports in this library never need this: they are built from native
expressions. It exists for callers whose logic has no Spark equivalent. Rows
travel to Python workers as Arrow record batches through ``mapInArrow``; each
batch is converted once, the function runs per row, and the results go back as
one batch. Arrow keeps integer columns with NULLs as integers (pandas would
turn them into floats).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import Any
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def _in_zone(value: Any, zone: ZoneInfo) -> Any:
    """Times without a zone are the session's, as everywhere in Spark; Arrow would take them as UTC."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=zone)
    if isinstance(value, dict):
        return {k: _in_zone(v, zone) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return type(value)(_in_zone(v, zone) for v in value)
    return value


def map_rows(df: DataFrame, fn: Callable[[dict[str, Any]], Any], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (given as a dict) and return rows of ``schema``.

    ``fn`` returns a tuple or list in schema order, a dict keyed by field name,
    or None to drop the row. Any column type is allowed; a nested record is a dict.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = out_schema.names
    arrow_schema = to_arrow_schema(out_schema)
    zoned = {i for i, f in enumerate(out_schema.fields) if "timestamp" in f.dataType.simpleString().replace("timestamp_ntz", "")}
    zone = ZoneInfo(df.sparkSession.conf.get("spark.sql.session.timeZone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[Any]] = [[] for _ in names]
            for record in batch.to_pylist():
                result = fn(record)
                if result is None:
                    continue
                if isinstance(result, dict):
                    result = [result.get(n) for n in names]
                for i, value in enumerate(result):
                    columns[i].append(_in_zone(value, zone) if i in zoned else value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(col, type=arrow_schema.field(i).type) for i, col in enumerate(columns)],
                schema=arrow_schema,
            )

    return df.mapInArrow(run, out_schema)
