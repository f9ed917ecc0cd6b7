"""Completed orders appended to a Parquet folder as raw orders files arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.exports import COMPLETE
from ledgerline.sources.delimited import raw_text_fields


def stream_completed_orders(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: each new orders line with status exactly ``COMPLETE`` is appended.

    The Parquet file sink records committed files in its own log, so readers
    of ``out_dir`` see each line once even after a restart.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = raw_text_fields(reader.text(source_dir), 4).where(F.col("_4") == F.lit(COMPLETE))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
