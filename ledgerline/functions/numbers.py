"""Lenient and strict conversion of exported number text.

An id or amount field converts only when, without surrounding white space, it is
an optional sign and digits (for money, optionally a point and at most two
decimals) that fit the column type. Otherwise the value is NULL, or, in strict
mode, the job fails on the first such field. Decimal commas, quoted ids and
letters (``o123``) therefore never turn into numbers by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"
MONEY_TEXT = r"^\s*([+-]?\d+(?:\.\d{0,2})?)\s*$"
# White space of any script, no-break spaces included.
BLANK_TEXT = r"(?U)^\s*$"


def number_pattern(dtype: T.DataType) -> str:
    return MONEY_TEXT if isinstance(dtype, T.DecimalType) else INTEGER_TEXT


def parse_number(col: Column, dtype: T.DataType, strict: bool = False, label: str = "field") -> Column:
    """Convert text to ``dtype``; NULL when it does not convert, or fail when strict.

    Empty or blank text is NULL in both modes: it carries no value rather than a
    wrong one.
    """
    # The pattern gates the cast, so only well-formed digits are cast (the cast
    # itself drops the surrounding white space); a failing cast is slow.
    value = F.when(col.rlike(number_pattern(dtype)), col.try_cast(dtype))
    if not strict:
        return value
    unconvertible = value.isNull() & col.isNotNull() & ~col.rlike(BLANK_TEXT)
    return F.when(
        unconvertible,
        F.raise_error(F.concat(F.lit(f"unconvertible {label}: '"), col, F.lit("'"))),
    ).otherwise(value)


def number_sql(field: str, dtype: T.DataType) -> str:
    """The lenient rule as SQL expression text over the SQL expression ``field``.

    Used where many fields are converted at once: one expression string is
    parsed by Spark in a single call instead of being assembled call by call.
    """
    return f"CASE WHEN {field} RLIKE r'{number_pattern(dtype)}' THEN try_cast({field} AS {dtype.simpleString()}) END"
