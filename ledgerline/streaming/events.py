"""Event files read as a stream, with a clock that follows the events' own times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import EVENTS

# Watermarks need an absolute time, events carry one without a zone. Counting from the
# epoch keeps every hour apart, also where the session's zone changes its clocks.
CLOCK = "TIMESTAMP'1970-01-01 00:00:00Z' + (ts - TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def event_files(spark: SparkSession, events_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every event of a folder that files keep arriving in."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(events_dir)


def arriving_events(
    spark: SparkSession, events_dir: str, event_type: str, delay: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Events of one type, and ``clock``, the watermarked absolute time of ``ts``.

    Events of every type move the watermark on, and so does :func:`write_heartbeat`.
    Rows without a ``ts`` have no clock and are left out.
    """
    events = event_files(spark, events_dir, max_files_per_trigger)
    events = events.withColumn("clock", F.expr(CLOCK)).withWatermark("clock", delay)
    # A condition on the clock is checked after the watermark has seen the row, not in the scan.
    return events.where(F.coalesce("event_type", F.lit("")) == F.when(F.col("clock").isNotNull(), event_type))


def write_heartbeat(spark: SparkSession, events_dir: str, time: dt.datetime) -> None:
    """Tell a stream that no event before ``time`` is still to come, when no newer event does.

    Adds a file with one row of type ``heartbeat``, which no report counts. Its ids are not
    NULL, because Spark drops rows that cannot join before the watermark sees them.
    """
    row = (0, time, 0, "heartbeat", None, None)
    spark.createDataFrame([row], EVENTS).coalesce(1).write.mode("append").parquet(events_dir)
