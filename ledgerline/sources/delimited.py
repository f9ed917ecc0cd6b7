"""Parsing pipe-delimited lines into columns by position.

The export has no header and no quoting, so it is not CSV: the CSV reader would
interpret quotes, turn empty strings into NULL and drop blank lines. Each line
is split once; fields fill the declared columns by position, a missing field is
NULL and extra fields are ignored. Text fields are kept exactly (an empty field
stays ``''``); number fields convert under the rule in
:mod:`ledgerline.functions.numbers`, leniently (NULL) or strictly (the job fails).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import number_sql, parse_number
from ledgerline.functions.text import split_fields

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.DecimalType, T.DoubleType, T.FloatType)


def parse_delimited(
    lines: DataFrame,
    schema: T.StructType,
    sep: str = "|",
    strict: bool = False,
    value_col: str = "value",
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed rows of ``schema`` from delimited lines, one row per line.

    ``keep`` names input columns (such as ``folder`` or ``file_name``) to carry
    along in front of the parsed fields.
    """
    split = lines.select(*(keep or []), split_fields(F.col(value_col), sep).alias("_fields"))
    if strict:
        cols = []
        for i, field in enumerate(schema.fields):
            raw = F.get(F.col("_fields"), i)
            if isinstance(field.dataType, NUMERIC):
                cols.append(parse_number(raw, field.dataType, strict, field.name).alias(field.name))
            elif isinstance(field.dataType, T.StringType):
                cols.append(raw.alias(field.name))
            else:
                cols.append(raw.try_cast(field.dataType).alias(field.name))
        return split.select(*(keep or []), *cols)
    # Lenient parsing as SQL expression text: one parse per field, same rule.
    exprs = [f"`{k}`" for k in (keep or [])]
    for i, field in enumerate(schema.fields):
        raw = f"get(_fields, {i})"
        if isinstance(field.dataType, NUMERIC):
            exprs.append(f"{number_sql(raw, field.dataType)} AS `{field.name}`")
        elif isinstance(field.dataType, T.StringType):
            exprs.append(f"{raw} AS `{field.name}`")
        else:
            exprs.append(f"try_cast({raw} AS {field.dataType.simpleString()}) AS `{field.name}`")
    return split.selectExpr(*exprs)


def raw_text_fields(lines: DataFrame, n: int, sep: str = "|", prefix: str = "_", value_col: str = "value") -> DataFrame:
    """The first ``n`` fields as text columns ``_1`` .. ``_n``, exactly as written."""
    split = lines.select(split_fields(F.col(value_col), sep).alias("_fields"))
    return split.select(*[F.get(F.col("_fields"), i).alias(f"{prefix}{i + 1}") for i in range(n)])


def text_schema(names: list[str]) -> T.StructType:
    """A declared record schema of nullable text fields."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])
