"""Exact order statistics of a large column without sorting it in one task."""

from __future__ import annotations

from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.files import written


def quantile_bounds(df: DataFrame, value: Column, parts: int, buckets: int = 64) -> list[Any]:
    """The values that end each but the last of ``parts`` equal shares of the sorted column.

    Bound ``k`` is the value at rank ``ceil(k * n / parts)`` of the ``n`` non-NULL
    values; without any, there are no bounds. Approximate quantiles only cut the
    value range into ``buckets``; their exact sizes tell where each rank lies, and
    just those buckets are sorted, each in its own task. Reads ``df`` three times.
    """
    counts = df.select(value.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("copies"))
    splits = counts.agg(F.percentile_approx("value", [i / buckets for i in range(1, buckets)])).first()[0]
    if not splits:
        return []
    edges = F.array(*[F.lit(s) for s in sorted(set(splits))])
    counts = counts.withColumn("bucket", F.size(F.filter(edges, lambda edge: edge < F.col("value"))))
    sizes = sorted(counts.groupBy("bucket").agg(F.sum("copies")).collect())  # one row per bucket
    total = sum(size for _, size in sizes)
    places = []
    for k in range(1, parts):
        rank = -(-k * total // parts)
        for bucket, size in sizes:
            if rank <= size:
                places.append((bucket, rank))
                break
            rank -= size
    through = F.sum("copies").over(Window.partitionBy("bucket").orderBy("value"))
    near = counts.where(F.col("bucket").isin([b for b, _ in places])).withColumn("through", through)
    ends = [F.min(F.expr(f"if(bucket = {b} AND through >= {rank}, value, NULL)")) for b, rank in places]
    return list(near.agg(*[end.alias(f"bound{i}") for i, end in enumerate(ends)]).first())


def totals_from_top(df: DataFrame, value: str, parts: int = 64) -> DataFrame:
    """Per distinct non-NULL decimal ``value``: how many rows have a greater one, and the sum over all rows from it upwards.

    Returns ``value``, ``above``, ``running`` and ``total``, the sum over all rows. The
    values are dealt into ``parts`` ranges, each put in order by a task of its own, which
    then adds what the ranges above it hold. Rows of equal value are counted first, so a
    frequent value costs no more than a rare one.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("n"), F.sum(value).alias("amount"))
    ranged = counts.repartitionByRange(parts, F.col(value).desc()).withColumn("part", F.spark_partition_id())
    ranged = written(ranged, "ranges")  # once, as the ranges follow from a sample
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    before, above, amount = [], 0, Decimal(0)
    for size in sorted(sizes.collect()):  # at most one row per range
        before.append((size.part, above, amount))
        above, amount = above + size.n, amount + size.amount
    money = sizes.schema["amount"].dataType
    schema = T.StructType().add("part", T.IntegerType()).add("n_before", T.LongType()).add("before", money)
    before = df.sparkSession.createDataFrame(before, schema)
    down = Window.partitionBy("part").orderBy(F.col(value).desc())
    return ranged.join(F.broadcast(before), "part").select(
        value,
        (F.col("n_before") + F.sum("n").over(down) - F.col("n")).alias("above"),
        (F.col("before") + F.sum("amount").over(down)).alias("running"),
        F.lit(amount).cast(money).alias("total"),
    )
