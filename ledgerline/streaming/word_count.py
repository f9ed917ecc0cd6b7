"""Running word count over log files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.words import word_count
from ledgerline.streaming.updates import batch_writer, latest_values


def stream_word_count(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count; every token of every new line adds to its word's total.

    The totals are streaming state; each micro-batch writes the words it changed.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on new files.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = word_count(reader.text(source_dir))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running ``(word, count)`` totals as of the last finished micro-batch."""
    return latest_values(spark, out_dir, ["word"], ["count"])
