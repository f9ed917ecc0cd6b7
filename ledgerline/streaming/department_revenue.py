"""Department revenue kept up to date as order item files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.joins import with_lineage
from ledgerline.streaming.updates import batch_writer, latest_values
from ledgerline.tables import ORDER_ITEMS


def stream_department_revenue(
    spark: SparkSession,
    items_dir: str,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: arriving Parquet item files join the static catalogue.

    The unrounded sum per department id (NULL for broken chains) is the
    streaming state, one row per department; each micro-batch writes the
    departments it changed.
    """
    reader = spark.readStream.schema(ORDER_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    items = reader.parquet(items_dir).select("order_item_product_id", "order_item_subtotal")
    linked = with_lineage(items, "order_item_product_id", products, categories, departments)
    sums = linked.groupBy("department_id").agg(F.sum("order_item_subtotal").alias("revenue"))
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_department_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per department as of the last finished micro-batch, rounded half up."""
    latest = latest_values(spark, out_dir, ["department_id"], ["revenue"])
    return latest.select(
        "department_id", F.round("revenue", 1).cast("decimal(28,1)").alias("revenue")
    ).orderBy(F.col("department_id").asc_nulls_first())
