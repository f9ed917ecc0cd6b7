"""Entry points ``job(spark, data_dir)`` over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    substring_dedup,
    toxicity,
    warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the rule table for every document."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a quarter of the labels is held out for evaluation."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = quality_classifier.score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through WARC archives."""
    return warc.archived_pages(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the known languages is held out for evaluation."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of fixed-length token sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to those labelled good than to the whole corpus."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the offsets of what was cut."""
    return substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic passages of every document; a fifth of the labels is held out for evaluation."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    found = toxicity.find_toxicity(_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by how hard they are to guess."""
    return secret_scan.secret_report(secret_scan.find_secrets(_table(spark, data_dir, "documents")))
