"""Training corpus from raw documents: five stages, each written and read again.

Documents of low quality go, one document of each near-duplicate group stays,
repeated passages are cut, documents that contain benchmark items go, and what is
left is packed into token sequences.

The first stage gives every row a key of its own, so rows that repeat a ``doc_id`` or
have none are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, near_duplicates, packing, quality_classifier, substring_dedup
from ledgerline.llm.storage import drop_tables, inner_tables, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
KEYED = ["row_key", *COLUMNS]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def stage(function: Stage) -> Stage:
    """Mark a stage. As each result is written before the next stage starts, that one deletes the last one's inner tables."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(spark, _left_over)
        with inner_tables() as paths:
            result = function(spark, docs, sf_dir)
        _left_over.extend(paths)
        return result

    return run_stage


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: the ``doc_id`` in its first row, an unused number in rows that repeat it or have none."""
    rows = docs.select(COLUMNS).withColumn("place", F.monotonically_increasing_id())
    repeated = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeated = saved(repeated.where("n > 1").select("doc_id", "first"), "repeated-ids")
    # Free numbers above the greatest id, or below the least where those would not fit.
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    unused = F.lit(high or 0) + 1 + F.col("place") if (high or 0) < 2**62 else F.lit(low) - 1 - F.col("place")
    own = F.expr("doc_id IS NOT NULL AND (first IS NULL OR place = first)")
    rows = rows.join(repeated, "doc_id", "left").withColumn("row_key", F.when(own, F.col("doc_id")).otherwise(unused))
    return rows.select(KEYED)


def by_key(docs: DataFrame) -> DataFrame:
    """The rows with their key as ``doc_id``."""
    return docs.select(F.col("row_key").alias("doc_id"), "text", "lang", "source", "n_chars")


def without(docs: DataFrame, keys: DataFrame, label: str) -> DataFrame:
    """Drop the rows whose keys are in ``keys(doc_id)``."""
    keys = saved(keys.select(F.col("doc_id").alias("row_key")).distinct(), label)
    return docs.join(keys, "row_key", "left_anti").select(KEYED)


@stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under its threshold."""
    docs = saved(with_row_keys(docs), "keyed")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality_classifier.score_quality(by_key(docs), labels)
    return without(docs, scored.where("predicted = 0"), "rejected")


@stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group; texts without words stay."""
    return without(docs, near_duplicates.near_duplicates(by_key(docs)).where("NOT kept"), "copies")


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before; ``n_chars`` follows the text that is left."""
    rows = docs.select(F.col("row_key").alias("doc_id"), "text", F.col("doc_id").alias("id"), "lang", "source", "n_chars")
    cut = substring_dedup.remove_repeated_passages(rows, ("id", "lang", "source", "n_chars"))
    n_chars = F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.select(
        F.col("doc_id").alias("row_key"), F.col("id").alias("doc_id"), "text", "lang", "source", n_chars.alias("n_chars")
    )


@stage
def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, decontamination.contained_items(by_key(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "leaks")


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before: list[str] = []
    for name, apply in STAGES:
        result = apply(spark, docs, sf_dir)
        with inner_tables() as paths:
            docs = saved(result, name.replace(" ", "-"))
        drop_tables(spark, before)
        before = paths
    drop_tables(spark, _left_over)
    return docs
