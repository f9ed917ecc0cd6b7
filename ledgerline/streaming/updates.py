"""Writing the updated rows of a streaming aggregate so the latest value can be read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's updated rows to its own folder.

    The folder is named after the batch id and overwritten, so a batch replayed
    after a failure replaces its own earlier output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COL}={batch_id}")

    return write


def latest_values(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the most recent batch that updated the key."""
    history = spark.read.parquet(out_dir)
    return history.groupBy(*keys).agg(*[F.max_by(v, BATCH_COL).alias(v) for v in values])
