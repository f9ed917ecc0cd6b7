"""Reading the exported order date text as a calendar day.

The export writes dates as ``yyyy-MM-dd HH:mm:ss`` but also with a trailing
fraction, as a bare date, unpadded (``2022-3-4 5:6:7``), with impossible days
(``02-30``) and as junk. The rule: after surrounding white space, a 4-digit year,
month and day of one or two digits separated by ``-``, optionally one space and a
valid ``hour:minute:second`` time with an optional fraction. Years run from
0001 to 9999. Anything else, and
any impossible calendar day, reads as NULL.

The check is one regular expression and a date cast, both native Spark
expressions, so no Python runs per row. The same expression is registered as a
SQL function for SQL users.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Group 1 captures the date part; the time part is validated but dropped. The
# year is four digits from 0001 (there is no year zero).
ORDER_DATE_PATTERN = (
    r"^\s*((?:[1-9]\d{3}|0[1-9]\d{2}|00[1-9]\d|000[1-9])-\d{1,2}-\d{1,2})"
    r"(?: (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d+)?)?\s*$"
)


def order_day(col: Column | str) -> Column:
    """The calendar day of an order date text, or NULL when it is not a valid day."""
    c = F.col(col) if isinstance(col, str) else col
    date_part = F.regexp_extract(c, ORDER_DATE_PATTERN, 1)
    # The cast validates the calendar (02-30 -> NULL) and accepts 1-digit fields.
    return F.nullif(date_part, F.lit("")).try_cast("date")


def day_text(col: Column | str) -> Column:
    """The order day as zero-padded ``yyyy-MM-dd`` text, NULL when invalid."""
    return F.date_format(order_day(col), "yyyy-MM-dd")


def order_day_sql(arg: str) -> str:
    """The same rule as a SQL expression over the text argument ``arg``."""
    return f"try_cast(nullif(regexp_extract({arg}, r'{ORDER_DATE_PATTERN}', 1), '') AS DATE)"


def order_day_template(arg: str) -> str:
    """:func:`order_day_sql` for a statement run with ``{name}`` placeholders (braces doubled)."""
    return order_day_sql(arg).replace("{", "{{").replace("}", "}}")


def order_day_duckdb(arg: str) -> str:
    """The same rule in DuckDB's SQL dialect, for reference queries in tests."""
    return f"TRY_CAST(NULLIF(regexp_extract({arg}, '{ORDER_DATE_PATTERN}', 1), '') AS DATE)"


def register_date_function(spark: SparkSession, name: str = "my_dt_to_date") -> str:
    """Register ``name(text) -> 'yyyy-MM-dd' text`` as a temporary SQL function.

    The body is a SQL expression, so Spark inlines it into the calling query and
    it stays inside generated code like any built-in function.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(order_date STRING) RETURNS STRING "
        f"RETURN date_format({order_day_sql('order_date')}, 'yyyy-MM-dd')"
    )
    return name
