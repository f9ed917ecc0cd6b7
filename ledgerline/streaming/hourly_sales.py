"""Purchases and their value per hour while events keep arriving, late ones included.

The state holds the totals of open hours only. An hour closes once the events seen are
newer than its end by more than the allowed delay; its totals are then final and leave
the state. A purchase that arrives later still is written to a table of late purchases,
and readers add it to its hour.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerline.session import rocksdb_state
from ledgerline.streaming.events import arriving_events
from ledgerline.streaming.updates import BATCH_COL

HOUR_MS = 3_600_000
# What passes through pandas does so as text, which keeps NULLs, NaNs and large ids apart.
PURCHASE = {"event_id": "long", "ts": "timestamp_ntz", "user_id": "long", "value": "double"}
COLUMNS = ["late", "hour", "part", "purchases", "total_value", *PURCHASE]
OUTPUT = f"late boolean, hour long, part int, purchases long, total_value string, {', '.join(f'{c} string' for c in PURCHASE)}"


class OpenHours(StatefulProcessor):
    """Totals of one hour and part of its purchases, kept until the watermark has passed the hour's end."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", "purchases long, total_value double")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        end = (key[0] + 1) * HOUR_MS
        if timerValues.getCurrentWatermarkInMs() > end:
            for batch in rows:
                yield batch.assign(late=True, hour=key[0]).reindex(columns=COLUMNS).astype(object)
            return
        opened = self.totals.exists()
        purchases, total = self.totals.get() if opened else (0, None)
        for batch in rows:
            purchases += len(batch)
            values = batch["value"].dropna().astype(float)
            if len(values):
                total = (total or 0.0) + float(values.to_numpy().sum())
        self.totals.update((purchases, total))
        if not opened:
            self.handle.registerTimer(end + 1)
        changed = pd.DataFrame([(False, *key, purchases, None if total is None else str(total))], columns=COLUMNS[:5])
        yield changed.reindex(columns=COLUMNS).astype(object)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self.totals.clear()
        return iter([])

    def close(self) -> None:
        pass


def stream_hourly_sales(
    spark: SparkSession,
    events_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "2 hours",
    parts: int = 4,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; read its results with :func:`current_hourly_sales` and :func:`late_purchases`.

    Each batch writes the new totals of the hours it changed, and its late purchases to
    a table of their own. Most purchases that arrive together belong to the same hour, so
    an hour's purchases are dealt into ``parts`` groups that different tasks add up.
    Purchases without a time are left out.
    """
    purchases = arriving_events(spark, events_dir, "purchase", delay, max_files_per_trigger).select(
        F.expr(f"(unix_millis(clock) - pmod(unix_millis(clock), {HOUR_MS})) DIV {HOUR_MS}").alias("hour"),
        F.pmod(F.xxhash64("event_id", "user_id"), F.lit(parts)).cast("int").alias("part"),
        *[F.col(c).cast("string").alias(c) for c in PURCHASE],
    )
    changes = purchases.groupBy("hour", "part").transformWithStateInPandas(OpenHours(), OUTPUT, "update", "eventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        hours = batch.where("NOT late").select("hour", "part", "purchases", F.col("total_value").cast("double"))
        hours.write.mode("overwrite").parquet(f"{out_dir}/hours/{BATCH_COL}={batch_id}")
        late = batch.where("late").select("hour", *[F.col(c).cast(kind).alias(c) for c, kind in PURCHASE.items()])
        late.write.mode("overwrite").parquet(f"{out_dir}/late/{BATCH_COL}={batch_id}")
        batch.unpersist()

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start()


def late_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Purchases that arrived after their hour was closed, as they arrived."""
    return spark.read.parquet(f"{out_dir}/late").select(*PURCHASE)


def current_hourly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per hour with a purchase: purchases and their value, and how many of them were late."""
    hours = spark.read.parquet(f"{out_dir}/hours").groupBy("hour", "part")
    hours = hours.agg(F.max_by(F.struct("purchases", "total_value"), BATCH_COL).alias("last")).select("hour", "last.*")
    late = spark.read.parquet(f"{out_dir}/late").select("hour", F.lit(1).alias("purchases"), F.col("value").alias("total_value"))
    both = hours.withColumn("late", F.lit(0)).union(late.withColumn("late", F.lit(1)))
    return both.groupBy("hour").agg(
        F.sum("purchases").alias("purchases"), F.sum("total_value").alias("total_value"), F.sum("late").alias("late_purchases")
    ).select(
        F.expr("timestampadd(HOUR, hour, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("hour"),
        "purchases", "total_value", "late_purchases",
    )
