"""Aggregates that need more than one built-in call.

Every aggregate here is partial on the map side (Spark's ``HashAggregate`` pair),
so a hot key, such as a walk-in customer holding a large share of the orders,
reaches the reducer as one partial row per map task, not as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG_FUNCTIONS = {
    "max": F.max,
    "min": F.min,
    "avg": F.avg,
    "mean": F.avg,
    "sum": F.sum,
    "count": F.count,
}


def global_stats(df: DataFrame, spec: Sequence[tuple[str, str]], names: Sequence[str] | None = None) -> DataFrame:
    """Whole-table aggregates chosen by name, e.g. ``[("age", "max"), ("age", "min")]``.

    Takes a list of pairs, not a mapping, so one column may carry several
    functions. Always one row; aggregates of an empty table are NULL (counts 0).
    """
    cols = []
    for i, (column, fn) in enumerate(spec):
        expr = _AGG_FUNCTIONS[fn.lower()](F.col(column))
        cols.append(expr.alias(names[i] if names else f"{fn}({column})"))
    return df.agg(*cols)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best
    k rows), so only k rows per task reach the final merge. The numbering then
    runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col(rank_col).cast("int").alias(rank_col), *[c for c in df.columns])


def concat_sorted_by_key(
    df: DataFrame,
    key: str,
    value: str,
    sep: str = ",",
    bucket_width: int = 1 << 16,
    text_col: str = "values",
    count_col: str = "count",
) -> DataFrame:
    """Per key, all non-NULL integer ``value``s in ascending order joined by ``sep``, and their count.

    A hot key may hold millions of values, so no single group sorts them all.
    Values are first grouped by ``(key, value // bucket_width)``: each such group
    holds at most ``bucket_width`` distinct values and is sorted and joined on its
    own. The second pass only orders the already-joined pieces of each key by
    bucket number and joins them, which is a short list per key.
    """
    bucket = F.floor(F.col(value) / F.lit(bucket_width)).alias("_bucket")
    # Sort the numbers before turning them into text: text would sort 10 before 9.
    pieces = (
        df.where(F.col(value).isNotNull())
        .select(F.col(key), F.col(value), bucket)
        .groupBy(key, "_bucket")
        .agg(F.sort_array(F.collect_list(F.col(value))).alias("_vals"))
        .select(
            key,
            "_bucket",
            F.array_join(F.transform("_vals", lambda v: v.cast("string")), sep).alias("_text"),
            F.size("_vals").cast("long").alias("_n"),
        )
    )
    return pieces.groupBy(key).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col("_bucket"), F.col("_text")))),
                lambda s: s["_text"],
            ),
            sep,
        ).alias(text_col),
        F.sum("_n").cast("long").alias(count_col),
    )
