"""Running a caller's own table function over groups of rows, from SQL."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame


def apply_table_function(df: DataFrame, function: type, **arguments: Any) -> DataFrame:
    """The rows that the table function ``function`` makes of ``df`` and further named ``arguments``.

    ``function`` is a Python table function class. Its ``analyze`` method gets the columns of
    ``df`` and the arguments, and decides on the output columns and on how rows are grouped
    and ordered; each group is then processed by an instance of its own.
    """
    spark = df.sparkSession
    name = f"table_function_{uuid.uuid4().hex[:12]}"
    spark.udtf.register(name, function)
    named = "".join(f", {key} => :{key}" for key in arguments)
    return spark.sql(f"SELECT * FROM {name}(TABLE(SELECT * FROM {{rows}}){named})", args=arguments, rows=df)
