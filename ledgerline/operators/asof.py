"""Joining each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    left: DataFrame, right: DataFrame, key: str, time: str, values: Sequence[str], time_col: str = "last_time"
) -> DataFrame:
    """``left`` with ``time_col`` and ``values`` of the latest ``right`` row of the same ``key`` before its ``time``.

    Strictly before; of several rows at that time the greatest by ``values`` counts.
    Without any, also if ``key`` or ``time`` is NULL, the added columns are NULL.

    Both tables are put in one order per key and hour, so that even a key with a large
    share of all rows is spread over as many tasks as it has hours. Only the last row of
    each hour is carried on to the key's next hours, whose number the calendar bounds.
    """
    found = F.struct(F.col(time), *values)
    empty = F.lit(None).cast(right.select(found.alias("f")).schema["f"].dataType)
    complete = F.col(key).isNotNull() & F.col(time).isNotNull()
    place = [F.col(key).alias("_key"), F.expr(f"unix_date(CAST({time} AS DATE)) * 24L + hour({time})").alias("_hour")]
    row = F.struct(*[left[c] for c in left.columns])

    seekers = left.where(complete).select(*place, F.col(time).alias("_time"), F.lit(1).alias("_side"), empty.alias("_found"), row.alias("_row"))
    nothing = F.lit(None).cast(seekers.schema["_row"].dataType).alias("_row")
    sought = right.where(complete).select(*place, F.col(time).alias("_time"), F.lit(2).alias("_side"), found.alias("_found"), nothing)
    both = seekers.union(sought)

    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_hour").agg(F.max("_found").alias("_found"))
    carried = carried.withColumn("_found", F.last("_found", ignorenulls=True).over(earlier)).select(
        "_key", "_hour", F.col(f"_found.{time}").alias("_time"), F.lit(0).alias("_side"), "_found", nothing
    )
    # At equal times a seeking row comes first, so it sees only what was strictly before.
    in_hour = Window.partitionBy("_key", "_hour").orderBy("_time", "_side", "_found")
    joined = carried.where("_found IS NOT NULL").union(both)
    joined = joined.withColumn("_found", F.last("_found", ignorenulls=True).over(in_hour)).where("_side = 1")
    incomplete = left.where(~complete).select(empty.alias("_found"), row.alias("_row"))
    return joined.select("_found", "_row").union(incomplete).select(
        "_row.*", F.col(f"_found.{time}").alias(time_col), *[F.col(f"_found.{v}").alias(v) for v in values]
    )
